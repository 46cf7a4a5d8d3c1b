"""Text quality rules whose cutoffs come with a bound on how many good documents they reject."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

SPACE = r"\x20\x09-\x0D"
WINDOW = 8
STEPS = 100
#: Shares between 0 and 1, as SQL over the measures; a high share speaks against the text.
RULES = {
    "symbols": "coalesce(try_divide(n_symbols, word_chars), 0D)",
    "repeated_lines": "coalesce(try_divide(n_dup_lines, n_lines), 0D)",
    "repeated_words": "coalesce(try_divide(n_repeat_words, n_words), 0D)",
    "long_words": "coalesce(least(1D, try_divide(word_chars, n_words) / 25), 0D)",
}


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts over the whole text to ``docs`` (which must not hold these names or names with ``__``).

    ``n_words, word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` (with a
    word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (words inside a run of eight
    words that occurs twice or more, the first occurrence included). A null text has none of anything.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    base = docs.withColumns({
        "__words": F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
        "__lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
    }).withColumns({
        "__keys": F.transform("__words", lambda x: F.xxhash64(x)),
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    }).drop("__words", "__lines")
    starts = F.sequence(F.lit(0), F.greatest(F.size("__keys") - WINDOW, F.lit(0)))
    runs = F.when(F.size("__keys") >= WINDOW, F.transform(
        starts, lambda i: F.xxhash64(*[F.get("__keys", i + k) for k in range(WINDOW)])))
    marked = base.withColumn("__runs", runs).drop("__keys")
    # Most texts repeat nothing; only the others sort their runs to find which ones recur.
    ordered = F.when(F.size(F.array_distinct("__runs")) < F.size("__runs"),
                     F.sort_array(F.transform("__runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))))
    marked = marked.withColumn("__sorted", ordered).drop("__runs")
    twice = F.filter("__sorted", lambda x, i: (x["run"] == F.get("__sorted", i - 1)["run"])
                     | (x["run"] == F.get("__sorted", i + 1)["run"]))
    places = F.sort_array(F.transform(twice, lambda x: x["at"]))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["n"] + at + WINDOW - F.greatest(a["end"], at)).alias("n"), (at + WINDOW).alias("end")),
        lambda a: a["n"])
    return marked.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__sorted")


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial with ``n`` trials of chance ``p``, summed exactly term by term."""
    odds = math.log(p / (1 - p))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), k), F.struct((n * math.log(1 - p)).alias("log"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["log"] + F.log((n - i) / (i + 1)) + odds).alias("log"), (a["sum"] + F.exp(a["log"])).alias("sum")),
        lambda a: a["sum"])


def safe_cutoffs(good: DataFrame, false_rejections: float = 0.01, confidence: float = 0.95) -> DataFrame:
    """The strictest cutoff of each rule per stratum that is proven to spare good texts.

    ``good`` holds ``stratum`` (not null) and the rules' shares for labelled good documents. Each of 100 cutoffs
    passes when so few rejections would be unlikely if the true rate were above ``false_rejections`` (the
    exact binomial bound). Stricter cutoffs reject more, so testing from the laxest on and stopping at the
    first failure finds the same cutoff and costs no confidence; the error allowed is split evenly over
    all rules and strata, the pool included.

    Strata with too few labels to prove anything are pooled; where the pool has too few as well, or no stratum
    is short of labels, it holds the labels of all strata. Returns ``stratum, rule, cutoff``, with a null
    stratum for the pool and a null cutoff where none is safe. Strata that are not listed go by the pool.
    """
    shares = good.select("stratum", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.ceil(F.col(r) * STEPS).alias("step")) for r in RULES])).alias("x")).select("stratum", "x.*")
    counts = materialize(shares.groupBy("stratum", "rule", "step").agg(F.count(F.lit(1)).alias("n")), "rule-shares")
    labels = counts.where(F.col("rule") == next(iter(RULES))).groupBy("stratum").agg(F.sum("n").alias("labels"))

    def least_labels(strata: int) -> float:
        return math.log((1 - confidence) / (len(RULES) * max(1, strata))) / math.log(1 - false_rejections)

    enough = F.col("labels") >= least_labels(labels.count() + 1)
    able, pooled = labels.select(F.count_if(enough), F.coalesce(F.sum(F.when(~enough, F.col("labels"))), F.lit(0))).first()
    own = counts.join(labels.where(enough), "stratum", "left_semi")
    pool = counts.join(labels.where(~enough), "stratum", "left_semi") if pooled >= least_labels(able + 1) else counts
    grid = own.union(pool.withColumn("stratum", F.lit(None).cast("string"))).groupBy("stratum", "rule", "step").agg(
        F.sum("n").alias("n")).groupBy("stratum", "rule").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("step", "n"))).alias("by_step"))
    limit = (1 - confidence) / (len(RULES) * (able + 1))
    tried = grid.select("stratum", "rule", "total", "by_step",
                        F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("step"))
    lost = F.aggregate(F.map_values(F.map_filter("by_step", lambda step, n: step > F.col("step"))),
                       F.lit(0).cast("long"), lambda a, n: a + n)
    few = F.col("lost") <= false_rejections * F.col("total")
    tail = binomial_tail(F.when(few, F.col("lost")).otherwise(0), F.col("total"), false_rejections)
    return tried.withColumn("lost", lost).groupBy("stratum", "rule").agg(
        (F.min(F.when(few & (tail <= limit), F.col("step"))) / STEPS).alias("cutoff"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = 0.01,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every document by fixed base rules and by cutoffs learned from labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). A text fails the base rules with fewer than 20
    words, or with over 30 percent of its words in repeated runs. It fails a learned rule when its share
    exceeds the cutoff of its ``stratum``; each rule rejects at most ``false_rejections`` of a stratum's good
    documents, with 95 percent confidence for all rules and strata together. Strata with too few labels share
    the cutoffs of a pool, and for them this holds over the pool as a whole, not for each one. Returns
    ``doc_id``, the measures, ``base_failed``, ``kept`` and ``failed_rules``. A null stratum is one of its own.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"),
                       F.coalesce(docs[stratum].cast("string"), F.lit("")).alias("stratum"))
    measured = materialize(text_measures(rows).drop("text").withColumns(
        {name: F.expr(share) for name, share in RULES.items()}), "text-measures")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi").where(~base_failed)
    proven = materialize(safe_cutoffs(good, false_rejections), "cutoffs")
    pool = {r.rule: r.cutoff for r in proven.where("stratum is null").collect()}
    cutoffs = proven.where("stratum is not null").groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    cutoff = {r: F.when(F.col("cutoffs").isNull(), F.lit(pool.get(r)).cast("double")).otherwise(
        F.element_at("cutoffs", F.lit(r))) for r in RULES}
    failed = F.array_compact(F.array(*[F.when(F.col(r) > cutoff[r], F.lit(r)) for r in RULES]))
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"), "stratum")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of the corpus, with cutoffs by language."""
    return apply_quality_rules(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "labels"))
