"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one whole table ``name`` from ``data_dir``.

    Parquet keeps column pruning and predicate pushdown available to every plan built on top.
    """
    return spark.read.parquet(table_path(data_dir, name))


def stream_source_path(data_dir: str, name: str) -> str:
    """A path the file-stream source accepts for table ``name``: a glob matching its Parquet file,
    which also picks up a folder of the same name."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_csv(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """A typed UTF-8 CSV file or folder with a header row."""
    return spark.read.csv(path, header=True, schema=schema, sep=sep, encoding="UTF-8")


def create_table(spark: SparkSession, schema, rows: list[tuple], path: str | None = None) -> DataFrame:
    """Declare a typed table and load literal rows; written as a new snapshot and read back."""
    from tessera.sources.storage import materialize

    return materialize(spark.createDataFrame(rows, schema), "table", path)


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT`` with a column list: columns absent from ``rows`` become NULL; extra ones are an error."""
    extra = set(rows.columns) - set(df.columns)
    if extra:
        raise ValueError(f"unknown columns {sorted(extra)}")
    typed = rows.select(*[rows[c].cast(t).alias(c) for c, t in df.dtypes if c in rows.columns])
    return df.unionByName(typed, allowMissingColumns=True)


def alter_columns(df: DataFrame, retype: dict[str, str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Change column types (safe casts: values that do not convert become NULL) and drop columns."""
    from pyspark.sql import functions as F

    out = df.withColumns({c: F.col(c).try_cast(t) for c, t in (retype or {}).items()}) if retype else df
    return out.drop(*(drop or []))
