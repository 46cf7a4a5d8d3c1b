"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

BITS = 7
SYMBOLS = 1 << BITS
DISCOUNT = 0.75
SLICE_CHARS = 1 << 20


@functools.cache
def _symbols() -> np.ndarray:
    """Symbol of every code point: 0 for what is no letter, 1-26 for a-z, 27-127 shared by other letters."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 40503 % (SYMBOLS - 27)
    return table


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of three symbols, and the symbols; each gap between words is one symbol 0."""
    points = np.frombuffer(("  " + text + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _symbols()[points]
    keep = np.ones(len(symbols), bool)
    keep[2:] = (symbols[2:] > 0) | (symbols[1:-1] > 0)
    symbols = symbols[keep]
    return (symbols[:-2] << 2 * BITS) | (symbols[1:-1] << BITS) | symbols[2:], symbols


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that share no characters, so arrays stay small."""
    for at in range(0, max(1, len(text)), SLICE_CHARS):
        yield text[at:at + SLICE_CHARS]


def trigram_counts(docs: DataFrame) -> DataFrame:
    """How often each character trigram occurs per language over all rows of ``lang, text``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = totals.setdefault(lang, np.zeros(SYMBOLS**3, np.int32))
                for part in _parts(text):
                    codes, counts = np.unique(_trigrams(part)[0], return_counts=True)
                    total[codes] += counts.astype(np.int32)
        for lang, total in totals.items():
            codes = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int32)), pa.array(total[codes].astype(np.int64))],
                ["lang", "code", "n"])

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, code int, n long")
    return counted.groupBy("lang", "code").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Per language: sorted trigram codes with their log probability, and what unseen trigrams back off to."""

    lang: str
    codes: np.ndarray
    logs: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    @classmethod
    def fit(cls, lang: str, codes: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """Interpolated Kneser-Ney from trigram counts; lower orders count distinct continuations."""
        context, pair, last = codes >> BITS, codes & (SYMBOLS**2 - 1), codes & (SYMBOLS - 1)
        pairs = np.bincount(pair, minlength=SYMBOLS**2).astype(float).reshape(SYMBOLS, SYMBOLS)
        singles = (pairs > 0).sum(0)
        unigram = (np.maximum(singles - DISCOUNT, 0) + DISCOUNT * (singles > 0).sum() / SYMBOLS) / max(1, singles.sum())
        total = np.maximum(pairs.sum(1, keepdims=True), 1)
        spare = np.where(pairs.any(1, keepdims=True), DISCOUNT * (pairs > 0).sum(1, keepdims=True) / total, 1)
        lower = np.maximum(pairs - DISCOUNT, 0) / total + spare * unigram
        seen = np.bincount(context, counts, SYMBOLS**2)
        kinds = np.bincount(context, minlength=SYMBOLS**2)
        backoff = np.where(seen > 0, DISCOUNT * kinds / np.maximum(seen, 1), 1)
        chance = (counts - DISCOUNT) / seen[context] + backoff[context] * lower.reshape(-1)[pair]
        return cls(lang, codes, np.log2(chance).astype(np.float32), backoff.astype(np.float32), lower.astype(np.float32))

    def table(self) -> np.ndarray:
        """The log probability of every possible trigram."""
        full = np.log2(self.backoff.reshape(SYMBOLS, SYMBOLS, 1) * self.lower[None]).reshape(-1)
        full[self.codes] = self.logs
        return full


def train(docs: DataFrame) -> list[LanguageModel]:
    """Fit one model per language on all rows of ``lang, text``.

    Only counts reach the driver: at most 2,097,152 trigrams for each language, whatever the input.
    """
    counts = trigram_counts(docs).toPandas().sort_values(["lang", "code"])
    return [LanguageModel.fit(lang, own.code.to_numpy(np.int64), own.n.to_numpy(float))
            for lang, own in counts.groupby("lang")]


def score_language(models: list[LanguageModel]):
    """A column function: best language, bits per symbol under its model, symbols, and the runner-up's extra bits."""
    shared = SparkSession.active().sparkContext.broadcast(models)

    built: list[np.ndarray] = []  # filled once in each Python worker

    names = [m.lang for m in models]

    @F.pandas_udf("lang string, bits double, symbols long, margin double")
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        if names and not built:
            built.append(np.stack([m.table() for m in shared.value], 1))
        for text in texts:
            total, n, letters = np.zeros(len(names)), 0, False
            for part in _parts(text or ""):
                codes, symbols = _trigrams(part)
                if names and symbols.any():
                    letters = True
                    total -= built[0][codes].sum(0, dtype=float)
                    n += len(codes)
            if letters:
                best, *others = np.argsort(total, kind="stable")
                rows.append((names[best], total[best] / n, n, (total[others[0]] - total[best]) if others else np.inf))
            else:
                rows.append(("und", None, 0, None))
        return pd.DataFrame(rows, columns=["lang", "bits", "symbols", "margin"])

    return score


def identify_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", spread: float = 8.0) -> DataFrame:
    """Predict each text's language by the lowest cross-entropy per character.

    Models learn from the rows where ``learn`` holds and the language is not null. Returns ``doc_id``,
    ``lang_pred`` (``und`` when the text is null or has no letter), ``score`` (0 to 1, how clearly the
    best language leads the next, per 100 characters at most), ``bits`` (the cross-entropy) and ``rejected``:
    true for ``und`` and for texts that read like none of the languages. That limit is calibrated on the
    learning rows, by language and text length: their median plus ``spread`` interquartile ranges (of 0.15 bits at least).
    """
    scored, _, limits = _scores_and_limits(docs, learn, id_col, text_col, lang_col, spread)
    lead = F.least("margin", F.col("margin") * 100 / F.col("symbols"))
    return scored.join(F.broadcast(limits), ["lang", "length_class"], "left").select(
        "doc_id", F.col("lang").alias("lang_pred"),
        F.coalesce(1 / (1 + F.pow(F.lit(2.0), -lead)), F.lit(0.0)).alias("score"), "bits", (~_accepted()).alias("rejected"))


def _length_class() -> Column:
    return F.floor(F.log2(F.col("symbols") + 1)).alias("length_class")


def _accepted() -> Column:
    """Whether a text reads like its language, from ``bits`` and ``limit``; languages without a limit take every text."""
    return F.coalesce(F.col("bits") <= F.col("limit"), F.col("bits").isNotNull())


def _scores_and_limits(docs: DataFrame, learn: Column, id_col: str, text_col: str, lang_col: str, spread: float):
    """The stored scores of all texts, the function that gave them, and the most bits by language and length."""
    learning = docs.where(learn & docs[lang_col].isNotNull())
    models = train(learning.select(docs[lang_col].alias("lang"), F.coalesce(docs[text_col], F.lit("")).alias("text")))
    score = score_language(models)
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       docs[text_col].alias("text"))
    scored = materialize(rows.select("doc_id", "learn", score("text").alias("s")).select("doc_id", "learn", "s.*")
                         .select("*", _length_class()), "language-scores")
    limits = scored.where("learn and lang <> 'und'").groupBy("lang", "length_class").agg(
        F.percentile_approx("bits", [0.25, 0.5, 0.75], 1000).alias("q")).select(
        "lang", "length_class", (F.col("q")[1] + spread * F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(0.15))).alias("limit"))
    return scored, score, limits


def keep_known_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", spread: float = 8.0) -> DataFrame:
    """The rows of ``docs`` that ``identify_languages`` does not reject, with the recognised language in ``lang_col``.

    Rows with one id share their fate: all stay if one does, under the first of their languages. Rows without id go.
    Each text is scored a second time where it lies, once the limits are known: that takes less than to move all texts
    to their stored scores.
    """
    scored, score, limits = _scores_and_limits(docs, learn, id_col, text_col, lang_col, spread)
    limits = F.broadcast(materialize(limits, "language-limits"))
    known = F.when(_accepted(), F.col("lang"))
    # Only ids whose rows were judged differently need to be looked up.
    mixed = materialize(scored.join(limits, ["lang", "length_class"], "left").select("doc_id", known.alias("known")).groupBy("doc_id").agg(
        F.min("known").alias("shared"), F.max("known").alias("last"), F.count("known").alias("n"), F.count(F.lit(1)).alias("rows")).where(
        "shared <> last or n between 1 and rows - 1").select("doc_id", "shared"), "languages-of-repeated-ids")
    rows = docs.where(docs[id_col].isNotNull()).select(F.struct(*docs.columns).alias("row"), score(docs[text_col]).alias("s")).select(
        "row", "s.*").select("*", _length_class()).join(limits, ["lang", "length_class"], "left").select("row", known.alias("known"))
    if not mixed.isEmpty():
        rows = rows.join(mixed, F.col(f"row.{id_col}") == mixed["doc_id"], "left").select(
            "row", F.coalesce("shared", "known").alias("known"))
    return rows.where("known is not null").select(
        *[F.col("known").alias(c) if c == lang_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents by id, kept out of learning to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by models that never saw the held-out quarter."""
    docs = scan_table(spark, data_dir, "documents")
    predicted = identify_languages(docs, ~held_out())
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits", "rejected")
