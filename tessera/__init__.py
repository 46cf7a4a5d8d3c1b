"""tessera: composable PySpark operators and jobs for cleaning raw tables and reporting metrics.

The library is organised by role:

* ``tessera.sources``   - reading tables, raw CSV catalogs held as binary files, and writing snapshots.
* ``tessera.functions`` - Column-level helpers (text, dates, numbers, seeded uniforms).
* ``tessera.operators`` - generic DataFrame -> DataFrame operators (joins, aggregates, windows,
  cleaning, sampling, running balances).
* ``tessera.plans``     - the jobs and reports of the three domains (layoffs, workforce, fitness),
  each a function of ``(spark, data_dir, **parameters)`` returning a DataFrame.
* ``tessera.streaming`` - Structured Streaming jobs (insert propagation, retention sweeps).

* ``tessera.llm``       - optional operators over document corpora.

Tables are handled by built-in Spark SQL expressions; only the document operators run Python in tasks.
"""

__version__ = "0.1.0"
