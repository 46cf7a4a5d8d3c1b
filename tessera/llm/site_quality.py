"""Document quality from its own text and from the sites it comes from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.quality_rules import RULES, text_measures
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

#: What the classifier sees of a text, as SQL over its measures.
FEATURES = {
    "length": "ln(1 + n_words)",
    "length_squared": "power(ln(1 + n_words), 2) / 10",
    **RULES,
    **{f"any_{name}": f"double({share} > 0.02)" for name, share in RULES.items()},
}


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last for the constant) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_sums(rows: DataFrame, site: list[str]) -> DataFrame:
    """Number, mean and variance of ``text_score`` per ``site``; only sums are shuffled, so a site may be of any size."""
    return rows.groupBy(*site).agg(F.count(F.lit(1)).alias("n"), F.avg("text_score").alias("mean"),
                                   F.coalesce(F.var_samp("text_score"), F.lit(0.0)).alias("within"))


def shrunken_rates(sums: DataFrame) -> DataFrame:
    """The expected ``rate`` of good documents per site, drawn towards its ``prior`` where documents are few.

    Empirical Bayes: how much the sites' means differ beyond what their sizes explain tells how many
    documents the prior is worth. ``sums`` are those of ``site_sums`` with a ``prior``; other columns stay.
    """
    spread = sums.agg(
        (F.sum(F.col("n") * F.pow(F.col("mean") - F.col("prior"), F.lit(2)) - F.col("within")) / F.sum("n")).alias("between"),
        (F.sum(F.col("n") * F.col("within")) / F.sum("n")).alias("noise")).first()
    worth = min(1e6, (spread["noise"] or 0) / max(spread["between"] or 0, 1e-9)) + 1
    return sums.withColumn("rate", (F.col("n") * F.col("mean") + worth * F.col("prior")) / (F.col("n") + worth)).drop(
        "n", "mean", "within", "prior")


def site_aware_quality(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang",
                       max_labelled: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance that each document is good, from a classifier of its text and its site's record.

    The classifier learns from ``labels`` (``doc_id``, ``quality`` 1 or 0); at most about ``max_labelled``
    labelled documents are used, chosen by a hash of their id. Its chances, averaged per host, are
    shrunk towards the global rate, and those per host and path towards the host's. The site's odds against
    the global odds then shift the document's own. Returns ``doc_id, text_score, site_rate, quality``
    and ``kept`` (quality of at least one half). Null hosts and paths are sites of their own. Without labels
    of both kinds every text scores alike.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"),
                       F.coalesce(docs[host_col].cast("string"), F.lit("")).alias("host"),
                       F.coalesce(docs[path_col].cast("string"), F.lit("")).alias("path"))
    measured = materialize(text_measures(rows).select("doc_id", "host", "path", *[F.expr(v).alias(k) for k, v in FEATURES.items()]), "features")
    labelled = measured.join(labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good")), "doc_id")
    share = min(1.0, max_labelled / max(1, labels.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        *FEATURES, F.col("good").cast("double")).toPandas().to_numpy(float)
    known = len(np.unique(sample[:, -1])) == 2 if len(sample) else False
    weights = fit_logistic(sample[:, :-1], sample[:, -1]) if known else np.zeros(len(FEATURES) + 1)
    score = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(float(weights[-1])))
    scored = measured.select("doc_id", "host", "path", (1 / (1 + F.exp(-F.greatest(F.lit(-12.0), F.least(F.lit(12.0), score))))).alias("text_score"))
    overall = float(scored.agg(F.avg("text_score")).first()[0] or 0.5)
    hosts = shrunken_rates(site_sums(scored, ["host"]).withColumn("prior", F.lit(overall)))
    paths = shrunken_rates(site_sums(scored, ["host", "path"]).join(hosts.withColumnRenamed("rate", "prior"), "host"))
    quality = 1 / (1 + F.exp(-(_logit(F.col("text_score")) + _logit(F.col("rate")) - _logit(F.lit(overall)))))
    return scored.join(paths, ["host", "path"]).select(
        "doc_id", "text_score", F.col("rate").alias("site_rate"), quality.alias("quality"), (quality >= 0.5).alias("kept"))


def site_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the corpus; its source is the host, its language the path below."""
    return site_aware_quality(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "labels"))
