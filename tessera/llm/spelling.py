"""Spelling variants: words that differ by one character, each led to its most frequent form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: A task counts up to this many distinct words before it passes their counts on.
HELD_WORDS = 400_000


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each run of letters occurs, A-Z in lower case. A null text has none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes lower only A-Z.
                held.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield counts()
                    held.clear()
        yield counts()

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """Every way to leave a place in a word open, as a range of rotations: ``gap, letter, n, first``.

    A word ended by a mark can be turned around any place: ``Y | X`` for the word ``XY``. Words with one more
    letter there, ``XcY``, turn to ``Y | Xc`` and so follow it in sorted order. All of them have the ``gap``
    ``Y | X`` in common, with ``letter`` c, or none for ``XY`` itself. In a run of equal letters any one
    may be the extra one; ``first`` marks the first, so that a pair is counted once.
    """
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    cut = words.select("word", "n", at).select(
        "n", F.expr("left(word, at)").alias("x"), F.expr("substr(word, at + 1)").alias("y"))
    letter = F.when(F.col("x") != "", F.expr("right(x, 1)"))
    whole = F.concat("y", F.lit("|"), "x"), F.lit(""), F.lit(False)
    without_last = F.concat("y", F.lit("|"), F.expr("left(x, length(x) - 1)")), letter, letter != F.expr("substr(x, -2, 1)")
    ways = [F.struct(gap.alias("gap"), x.alias("letter"), first.alias("first")) for gap, x, first in (whole, without_last)]
    return cut.select("n", F.inline(F.array(*ways))).where("letter is not null")


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near``: how many words differ from each by one character, and the most frequent one.

    The rotations of one gap are sorted together and scanned once. They are at most one for every letter
    of the alphabet and one without, whatever the number of words, and each passes on one row.
    """
    turned = rotations(words).withColumn("word", F.concat(F.substring_index("gap", "|", -1), "letter", F.substring_index("gap", "|", 1)))
    gap = Window.partitionBy("gap")
    ranked = gap.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct((-F.col("n")).alias("n"), "word")
    seen = turned.select(
        "word", "letter", "first", F.count(F.lit(1)).over(ranked).alias("size"), F.count_if(F.col("letter") == "").over(ranked).alias("shorter"),
        F.count_if("first").over(ranked).alias("longer"), F.first(one).over(ranked).alias("best"), F.nth_value(one, 2).over(ranked).alias("next"))
    found = seen.where("size > 1").select(
        "word", F.when(F.col("letter") == "", F.col("longer")).otherwise(
            F.col("size") - F.col("shorter") - 1 + F.when(F.col("first"), F.col("shorter")).otherwise(0)).alias("n_near"),
        F.when(F.col("best.word") == F.col("word"), F.col("next")).otherwise(F.col("best")).alias("near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near")).select(
        "word", "n_near", (-F.col("near.n")).alias("near_n"), F.col("near.word").alias("near"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last: ``word, root``. Each round doubles the steps taken."""
    led = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        after = led.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if led.join(after, "root", "left_semi").isEmpty():
            return led
        led = materialize(led.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2,
                      times: int = 10) -> DataFrame:
    """Group the spellings of each word of a corpus: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters, A-Z in lower case, with at least ``least_length`` characters that occur
    ``least_count`` times. ``n_near`` counts the words that differ by one inserted, deleted or replaced
    character. The most frequent of them (of equals the first in code-point order) is the word's ``form``
    if it is at least ``times`` times as frequent. ``root`` is where following the forms ends, the word itself
    without one. ``times`` must be above 1, as forms could lead round in a circle otherwise.
    """
    if times <= 1:
        raise ValueError(f"times must be above 1, got {times}")
    counted = word_counts(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = materialize(counted, "word-counts")
    clear = F.col("near_n") >= times * F.col("n")
    formed = materialize(words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, F.col("near")).alias("form"),
        F.when(clear, F.col("near_n")).alias("form_n")), "word-forms")
    return formed.join(roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
