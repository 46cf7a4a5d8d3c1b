"""Removal of passages that already occurred earlier in the corpus, by sorting text suffixes.

Every string of ``LENGTH`` bytes owns one anchor: the place of its least hashed ``SEED``-byte string. Equal
strings have equal anchors, so only suffixes that start at anchors need sorting, about one byte in 39,
and only those whose seed occurs in different surroundings. Of equal surroundings the earliest stands for all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.documents import _INVERSES, _POWERS, id_and_text, mix, text_slices
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

LENGTH = 100
SEED = 24
OFFSETS = LENGTH - SEED + 1
SHALLOW = 32
CHUNK_ROWS = 100_000
BATCH_ANCHORS = 500_000
HOT_CONTEXTS = 20_000

_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_BITS = np.uint64(21)


def _anchors(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, seed, context, at, first, last``: anchors and the starts of the first and last string that each one owns.

    ``seed`` is the hash at the anchor, ``context`` that of all bytes of its strings and of the anchor's place there.
    """
    step = len(_POWERS) - LENGTH
    for low in range(0, len(data) - LENGTH + 1, step):
        part = data[low:low + step + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * _POWERS[:len(part)], out=sums[1:])
        n = len(part) - SEED + 1
        hashes = mix((sums[SEED:] - sums[:-SEED]) * _INVERSES[:n])
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
        width = 1
        while width < OFFSETS:  # minima over ever wider windows
            shift = min(width, OFFSETS - width)
            least = np.minimum(least[:-shift], least[shift:])
            width += shift
        at = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        start = np.arange(len(at))
        row = np.searchsorted(bounds, start + low, "right") - 1
        inside = start + low + LENGTH <= bounds[row + 1]
        at, start, row = at[inside], start[inside], row[inside]
        if len(at):
            new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (row[1:] != row[:-1]))))
            end = np.concatenate((new[1:], [len(at)])) - 1
            own, at, first, last = bounds[row[new]] - low, at[new], start[new], start[end]
            place = ((at - first) << 7 | at - last).astype(np.uint64)
            context = mix((sums[last + LENGTH] - sums[first]) * _INVERSES[first] + mix(place + np.uint64(1)))
            yield row[new], hashes[at].view(np.int64), context.view(np.int64), at - own, first - own, last - own


def anchor_rows(docs: DataFrame) -> DataFrame:
    """The anchors of all documents: ``doc_id, seed, context, place``.

    ``place`` packs the anchor's byte with how far before it the first and the last string start, since
    there is one such row for every 39 bytes of text. Of anchors with equal surroundings in one batch, all but the
    earliest repeat it as a whole. They leave as joined passages without a context, whose place packs start and stop
    and whose seed only spreads them, so a passage that most documents share meets itself once per batch.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def combine(ids: pa.Array, parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        row, seed, context, at, first, last = (np.concatenate(c) for c in zip(*parts))
        rank = np.empty(len(ids), np.int64)
        rank[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        order = np.lexsort((at, rank[row], context, seed))
        again = np.zeros(len(order), bool)
        again[order[1:]] = (seed[order][1:] == seed[order][:-1]) & (context[order][1:] == context[order][:-1])
        new = ~again
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(row[new])), pa.array(seed[new]), pa.array(context[new]),
             pa.array((at << 14 | at - first << 7 | at - last)[new])], ["doc_id", "seed", "context", "place"])
        row, first, stop = row[again], first[again], last[again] + LENGTH
        if len(row):
            begin = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (first[1:] > stop[:-1]))))
            end = np.concatenate((begin[1:], [len(row)])) - 1
            place = first[begin] << 32 | stop[end]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row[begin])), pa.array(mix((place + row[begin]).astype(np.uint64)).view(np.int64)),
                 pa.nulls(len(begin), pa.int64()), pa.array(place)], ["doc_id", "seed", "context", "place"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[tuple[np.ndarray, ...]] = []
            for begin, bounds, data in text_slices(batch.column(1)):
                held += [(row + begin, *rest) for row, *rest in _anchors(data, bounds)]
                if sum(len(part[0]) for part in held) >= BATCH_ANCHORS:
                    yield from combine(batch.column(0), held)
                    held = []
            if held:
                yield from combine(batch.column(0), held)

    return docs.mapInArrow(run, f"doc_id {id_type}, seed long, context long, place long")


def _blind_trie(strings: list[bytes], members: list[int], out: list[int]) -> None:
    """Append ``members`` to ``out`` in the order of their strings.

    Each node of the trie knows only at which byte its strings part ways; they are told apart by that byte.
    """
    todo = [members]
    while todo:
        group = todo.pop()
        low, high = min(strings[i] for i in group), max(strings[i] for i in group)
        if low == high:
            out += group
            continue
        depth = next(k for k, (a, b) in enumerate(zip(low, high)) if a != b)
        branches: dict[int, list[int]] = {}
        for i in group:
            branches.setdefault(strings[i][depth], []).append(i)
        todo += [branches[k] for k in sorted(branches, reverse=True)]


def suffix_order(rows: np.ndarray) -> np.ndarray:
    """Order equally long byte strings (the rows of a matrix) by deep-shallow sorting.

    The first 32 bytes are compared eight at a time over all rows. Rows still equal there are few or have
    long common prefixes; each such group is put in order by a blind trie.
    """
    shallow = np.ascontiguousarray(rows[:, :SHALLOW]).view(">u8").astype(np.uint64)
    order = np.lexsort(shallow.T[::-1])
    new = np.concatenate(([True], (shallow[order][1:] != shallow[order][:-1]).any(1)))
    starts = np.flatnonzero(new)
    sizes = np.diff(np.concatenate((starts, [len(rows)])))
    deep = np.ascontiguousarray(rows[:, SHALLOW:])
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        members, out = order[start:start + size].tolist(), []
        strings = {i: deep[i].tobytes() for i in members}
        _blind_trie(strings, members, out)
        order[start:start + size] = out
    return order


def _classes(rows: np.ndarray):
    """A function of a depth that numbers the rows so that equal numbers mean equal strings to that depth."""
    order = suffix_order(rows)
    differ = rows[order][1:] != rows[order][:-1]
    common = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return lambda depth: np.concatenate(([0], np.cumsum(common < depth)))[rank]


def repeated_strings(contexts: list[bytes], anchor: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which strings occurred in an earlier context: a row per context, a column per distance to the anchor.

    ``anchor`` is the anchor's place in its context, ``last`` the place of the last string.
    """
    n = len(contexts)
    right, left = np.zeros((n, 104), np.uint8), np.zeros((n, 80), np.uint8)
    for i, (text, at) in enumerate(zip(contexts, anchor.tolist())):
        own = np.frombuffer(text, np.uint8)
        right[i, :len(own) - at] = own[at:at + 104]
        left[i, :at] = own[:at][::-1]
    after, before = _classes(right), _classes(left)
    seen = np.zeros((n, OFFSETS), bool)
    for distance in range(OFFSETS):
        owners = np.flatnonzero((anchor >= distance) & (anchor - last <= distance))
        if len(owners):
            same = after(LENGTH - distance)[owners] * n + before(distance)[owners]
            seen[owners, distance] = True
            seen[owners[np.unique(same, return_index=True)[1]], distance] = False
    return seen


def _judged_anchors(docs: DataFrame) -> DataFrame:
    """Anchors that repeat something, or may: ``doc_id, seed, start, stop, at, contexts``.

    Where ``contexts`` is null, the bytes from ``start`` to ``stop`` occurred earlier. Otherwise the anchor is the
    first with its surroundings, and its seed has that many different ones, whose texts must be compared.
    """
    same = Window.partitionBy("seed", "context").orderBy("doc_id", "place")
    place = F.col("place")
    at = F.shiftright(place, 14)
    rows = anchor_rows(docs).repartition("seed").withColumn("first", F.col("context").isNotNull() & (F.row_number().over(same) == 1))
    rows = rows.withColumn("contexts", F.count_if("first").over(Window.partitionBy("seed"))).where("not first or contexts > 1")
    known = F.col("context").isNull()
    return rows.select(
        "doc_id", "seed",
        F.when(known, F.shiftright(place, 32)).otherwise(at - F.shiftright(place, 7).bitwiseAND(F.lit(127))).alias("start"),
        F.when(known, place.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(at - place.bitwiseAND(F.lit(127)) + LENGTH).alias("stop"),
        at.alias("at"), F.when(F.col("first"), F.col("contexts")).alias("contexts"))


def _pieces() -> Column:
    """The strings of anchor ``a`` in groups by their distance to it: ``low`` and ``high``, the group's bounds.

    All strings of a group share the bytes between its outermost ones, so these can part the work on a seed.
    A seed with very many surroundings has a group for each distance: there the shared bytes are the whole string, and
    one context is all that a task must remember.
    """
    width = F.when(F.col("a.contexts") > HOT_CONTEXTS, 1).otherwise(-(-OFFSETS // 2))
    groups = F.transform(F.sequence(F.lit(0), F.lit(OFFSETS - 1), width),
                         lambda low: F.struct(low.alias("low"), F.least(low + width - 1, F.lit(OFFSETS - 1)).alias("high")))
    nearest, farthest = F.col("a.at") - F.col("a.stop") + LENGTH, F.col("a.at") - F.col("a.start")
    return F.filter(groups, lambda g: (g["low"] <= farthest) & (g["high"] >= nearest))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes covered by a 100-byte string that starts earlier in the corpus: ``doc_id, start, stop``, overlapping."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    judged = materialize(_judged_anchors(docs), "anchors")
    places = judged.where("contexts is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("seed", "start", "stop", "at", "contexts")).alias("anchors"))
    # Outer, like the join that removes the spans, so that both share one shuffle of the texts.
    anchored = docs.join(places, "doc_id", "left").select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.explode_outer("anchors").alias("a")).where("a.seed is not null")
    at, low, high = F.col("a.at"), F.col("g.low"), F.col("g.high")
    first, last = F.greatest("a.start", at - high), F.least(F.col("a.stop") - LENGTH, at - low)
    contexts = anchored.select("doc_id", "text", "a", F.explode(_pieces()).alias("g")).select(
        "doc_id", F.xxhash64("a.seed", low, F.substring("text", at - low + 1, low - high + LENGTH)).alias("seed"),
        at.alias("at"), first.alias("first"), last.alias("last"),
        F.substring("text", first + 1, last - first + LENGTH).alias("context"))

    def spans(table: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
        at, first, last = (table.column(c).to_numpy() for c in ("at", "first", "last"))
        seen = repeated_strings(table.column("context").to_pylist(), at - first, last - first)
        row, distance = np.nonzero(seen)
        new = np.concatenate(([True], (np.diff(row) != 0) | (np.diff(distance) != 1))) if len(row) else np.empty(0, bool)
        begin = np.flatnonzero(new)
        end = np.concatenate((begin[1:], [len(row)])) - 1 if len(row) else begin
        found = pa.RecordBatch.from_arrays(
            [table.column("doc_id").combine_chunks().take(pa.array(row[begin])), pa.array(at[row[begin]] - distance[end]),
             pa.array(at[row[begin]] - distance[begin] + LENGTH)], ["doc_id", "start", "stop"])
        return found, seen.sum(1) < last - first + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_ROWS:
                table = pa.Table.from_batches(held)
                found, fresh = spans(table)
                yield found
                # What the last seed showed first must be known to its later rows.
                held = table.filter(pa.array(fresh & (table.column("seed").to_numpy() == table.column("seed")[-1].as_py()))).to_batches()
        if held:
            yield spans(pa.Table.from_batches(held))[0]

    compared = contexts.repartition("seed").sortWithinPartitions("seed", "doc_id", "at").mapInArrow(
        run, f"doc_id {id_type}, start long, stop long")
    return judged.where("contexts is null").select("doc_id", "start", "stop").unionByName(compared)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document of smaller id, or before in the same one; overlapping occurrences count,
    and strings are judged on the texts as given. Returns ``doc_id, n_bytes, n_removed, n_spans`` and ``kept``,
    the remaining UTF-8 bytes (a cut may part a character). A null text is empty. Ids should be unique.
    """
    docs = id_and_text(docs, id_col, text_col)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = repeated_spans(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                rows = []
                for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                    kept, end, cuts = [], 0, 0
                    for span in spans or ():
                        if span["start"] > end or not cuts:
                            kept.append(text[end:span["start"]])
                            cuts += 1
                        end = max(end, span["stop"])
                    kept = b"".join([*kept, text[end:]])
                    rows.append((len(text), len(text) - len(kept), cuts, kept))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])]],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(found, "doc_id", "left").mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text of the corpus, and the checksum of what remains."""
    return drop_repeated_passages(scan_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
