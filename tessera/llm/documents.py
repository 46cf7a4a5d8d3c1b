"""Reading document texts inside Arrow tasks: bounded slices, word hashes and word shingles.

Word hashing works on the UTF-8 bytes of many texts at once. A word is a run of bytes other than
``[\\x20\\x09-\\x0D]``; the hash ignores the case of A-Z. Every function here uses fixed constants, so
hashes agree between tasks, retries and jobs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS = np.cumprod(np.full(SLICE_BYTES, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(SLICE_BYTES, pow(_BASE, -1, 2**64), np.uint64))
_STEP_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names; a null text becomes the empty text."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def memory_returned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; before each, Arrow gives back what earlier batches and steps no longer use.

    Python processes outlive their tasks, and Arrow would keep about 100 MB in each of them.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows holding about ``max_bytes`` together.

    Yields the first row, the rows' byte boundaries (one more than rows) and their bytes. A text
    longer than ``max_bytes`` comes alone and whole.
    """
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1 + texts.offset)[texts.offset:]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1)
        yield first, bounds[first:last + 1] - bounds[first], data[bounds[first]:bounds[last]]
        first = last


def word_hashes(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the index of its first word (one more than texts)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = _IS_WORD[data]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    cuts = bounds[1:-1]
    before[cuts[cuts < len(data)]] = False
    after[cuts[cuts > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right"))
        if j <= i:  # one word longer than a slice
            word = data[starts[i]:ends[i]].tobytes().lower()
            hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        low = starts[i]
        part = data[low:ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * _POWERS[:len(part)], out=sums[1:])
        hashes[i:j] = mix((sums[ends[i:j] - low] - sums[starts[i:j] - low]) * _INVERSES[starts[i:j] - low])
        i = j
    return hashes, np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words; empty when there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += words[k:k + n] * _STEP_CODES[k]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; fewer words than ``size`` make one shingle, none make none."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
