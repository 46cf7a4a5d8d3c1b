"""Documents that hold benchmark passages, found by greedy string tiling."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import id_and_text, text_slices, window_hashes, word_hashes
from tessera.sources.tables import scan_table

BLOCK_BYTES = 16 << 20
FILTER_BITS = 22


@dataclass
class ItemBlock:
    """Some benchmark items as word hashes, with an index of all their runs of ``length`` words."""

    ids: list
    words: list[np.ndarray]
    length: int

    def __post_init__(self):
        keys, item, place = [], [], []
        for i, words in enumerate(self.words):
            runs = window_hashes(words, min(self.length, len(words))) if len(words) else words
            keys.append(runs)
            item.append(np.full(len(runs), i))
            place.append(np.arange(len(runs)))
        keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item, self.place = (np.concatenate(x)[order] if x else np.empty(0, np.int64) for x in (item, place))
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def seeds(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``runs`` and in the index that hold the same words, for every such pair."""
        maybe = np.flatnonzero(self.filter[runs >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, runs[maybe], side) for side in ("left", "right"))
        n = high - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum()) if len(n) else low
        return np.repeat(maybe, n), at


def tile(text_at: np.ndarray, item_at: np.ndarray, length: int, text_words: int, item_words: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling from matching runs of ``length`` words: non-overlapping ``(text, item, words)``.

    Runs on one diagonal join into maximal matches. The longest match is marked first; what marks cut
    from a later match leaves shorter ones, which count while they have ``length`` words.
    """
    order = np.lexsort((text_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    new = np.concatenate(([True], (np.diff(text_at) != 1) | (np.diff(text_at - item_at) != 0)))
    first = np.flatnonzero(new)
    size = np.diff(np.concatenate((first, [len(text_at)]))) + length - 1
    heap = list(zip((-size).tolist(), text_at[first].tolist(), item_at[first].tolist()))
    heapq.heapify(heap)
    text_used, item_used, tiles = np.zeros(text_words, bool), np.zeros(item_words, bool), []
    while heap:
        size, i, j = heapq.heappop(heap)
        used = text_used[i:i - size] | item_used[j:j - size]
        if not used.any():
            text_used[i:i - size] = item_used[j:j - size] = True
            tiles.append((i, j, -size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], used, [True])).astype(np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= length:
                heapq.heappush(heap, (start - end, i + start, j + start))
    return tiles


def _find(block: ItemBlock, bounds: np.ndarray, data: np.ndarray, coverage: float) -> Iterator[tuple]:
    words, firsts = word_hashes(bounds, data)
    sizes = [min(block.length, n) for n in sorted({len(w) for w in block.words if 0 < len(w) < block.length})]
    for length in dict.fromkeys([*sizes, block.length]):
        runs_at, at = block.seeds(window_hashes(words, length))
        row = np.searchsorted(firsts, runs_at, "right") - 1
        full = np.array([len(w) for w in block.words], np.int64)
        whole = (runs_at + length <= firsts[row + 1]) & (np.minimum(full[block.item[at]], block.length) == length)
        runs_at, at, row = runs_at[whole], at[whole], row[whole]
        pair = row * len(block.ids) + block.item[at]
        order = np.argsort(pair, kind="stable")
        _, starts = np.unique(pair[order], return_index=True)
        for own in np.split(order, starts[1:]) if len(order) else []:
            r, i = int(row[own[0]]), int(block.item[at[own[0]]])
            if len(np.unique(block.place[at[own]])) * length < coverage * full[i]:
                continue  # not even all its runs apart could cover enough
            tiles = tile(runs_at[own] - firsts[r], block.place[at[own]], length, int(firsts[r + 1] - firsts[r]), int(full[i]))
            covered = sum(t[2] for t in tiles)
            if covered >= coverage * full[i]:
                yield r, i, covered, int(full[i]), tiles


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, coverage: float = 0.75,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which the document holds at least ``coverage``.

    Words compare without the case of A-Z. Tiles have ``min_words`` words or more, in any order, so
    passages that were cut up and reordered count too; a shorter item must occur whole. Items without
    words match nothing. Returns ``doc_id, item_id, coverage, matched_words`` and ``tiles`` (where each
    tile starts in the document and in the item, and its words).

    The benchmark is the query set: it is taken in blocks of about 16 MB of text, each held by every task
    while the documents stream past.
    """
    docs = id_and_text(docs, id_col, text_col)
    items = benchmark.select(benchmark[item_col].alias("item_id"), F.coalesce(benchmark[item_text_col], F.lit("")).alias("text"))
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    schema = (f"doc_id {id_type}, item_id {item_type.simpleString()}, coverage double, matched_words long, "
              "tiles array<struct<doc_word:long,item_word:long,words:long>>")
    tile_type = pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))

    def finder(shared):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = shared.value
            block = ItemBlock(table.column("item_id").to_pylist(), [
                words[a:b] for _, bounds, data in text_slices(table.column("text"))
                for words, firsts in [word_hashes(bounds, data)] for a, b in zip(firsts[:-1], firsts[1:])], min_words)
            item_ids = table.column("item_id").combine_chunks()
            for batch in batches:
                for first, bounds, data in text_slices(batch.column(1)):
                    found = list(_find(block, bounds, data, coverage))
                    if found:
                        row, item, covered, size, tiles = zip(*found)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(np.array(row) + first)), item_ids.take(pa.array(item)),
                            pa.array(np.array(covered) / np.array(size)), pa.array(covered, pa.int64()),
                            pa.array([[dict(zip(("doc_word", "item_word", "words"), t)) for t in x] for x in tiles], tile_type)],
                            ["doc_id", "item_id", "coverage", "matched_words", "tiles"])
        return run

    out = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        part = docs.mapInArrow(finder(docs.sparkSession.sparkContext.broadcast(block)), schema)
        out = part if out is None else out.unionByName(part)
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds most of a benchmark item, with the item and how much of it."""
    return benchmark_matches(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "benchmark"))
