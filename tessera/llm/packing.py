"""Token sequences of fixed capacity, filled by hierarchical best-fit packing."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.documents import id_and_text, memory_returned
from tessera.sources.storage import materialize
from tessera.sources.tables import scan_table

CACHED_BYTES = 120 << 20
ENTRY_BYTES = 200
WORDS_A_CALL = 32
GROUP_ROWS = 50_000


# A mark that ends a word and stands alone: the tokenizer makes it a run of its own.
_CLOSING_MARK = re.compile(r"[.,;:!?](?<=[^\W_].)(?= )")


class WordTokenizer:
    """Ids of whole texts by a tokenizer that drops white space, ignores case and never looks across words.

    Each distinct word is encoded once and kept while it is in use: when the words held exceed half of
    ``CACHED_BYTES``, they make way for a new generation, which takes over those still met. Both together
    stay within that limit, but for the words of the texts that end a generation.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        words = self._split(text)
        new = set(words).difference(self.words)
        if new:
            if self.held > CACHED_BYTES // 2:
                self.words, self.older, self.held = {"": b""}, self.words, 0
                new = {*words} - {""}
            self._learn(new)
        return b"".join(map(self.words.__getitem__, words))

    @staticmethod
    def _split(text: str) -> list[str]:
        """Words in as few spellings as the tokenizer's result allows."""
        text = text.replace("\n", " ").replace("\t", " ") + " "
        if "<|" not in text:  # special tokens do heed case
            lower = text.encode().lower().decode()
            # Some small letters merge with a following accent where their capitals do not, and the other way round.
            if lower.isascii() or (is_normalized("NFC", text) and is_normalized("NFC", lower)):
                text = lower
        return _CLOSING_MARK.sub(r" \g<0>", text).split(" ")

    def _learn(self, words: set[str]) -> None:
        known = {w: self.older[w] for w in words if w in self.older}
        new = words.difference(known)
        # A run of letters is one word to the tokenizer, so many share a call.
        plain = [w for w in new if w.lower().isalpha()]
        lines = [plain[i:i + WORDS_A_CALL] for i in range(0, len(plain), WORDS_A_CALL)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)
        for line, ids in zip(lines, encoded):
            ids = np.array(ids.ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(line, (np.flatnonzero(self.ends_word[ids]) * 4 + 4).tolist(), strict=True):
                known[word] = data[start:end]
                start = end
        others = list(new.difference(plain))
        for word, ids in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = np.array(ids.ids, "<u4").tobytes()
        self.words.update(known)
        self.held += sum(map(len, known)) + sum(map(len, known.values())) + ENTRY_BYTES * len(known)


_tokenizers: dict[str, WordTokenizer] = {}


def tokenize_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every document, each closed by id 0, cut into pieces of ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). Only the last piece of a document
    may be shorter than ``capacity``. A null or empty text has the closing id alone.
    """
    source = id_and_text(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        encode, step = _tokenizers[tokenizer_path].encode, 4 * capacity
        for whole in memory_returned(batches):
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows, pieces = [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    ids = encode(text) + b"\0\0\0\0"
                    for at in range(0, len(ids), step):
                        rows.append((row, at // step, at // 4))
                        pieces.append(ids[at:at + step])
                row, piece, start = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                    pa.array([len(x) // 4 for x in pieces], pa.int64()), pa.array(pieces, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return source.mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, longest first: each item's bin and offset there, and each bin's final fill."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []  # bit r of rooms: some bin has room r
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(free)
            free.append(0)
        bins[i], offsets[i] = at, capacity - room
        room -= size
        free[at] = room
        if room:
            by_room[room].append(at)
            rooms |= 1 << room
    return bins, offsets, capacity - np.array(free, np.int64)


def pack_sequences(pieces: DataFrame, capacity: int = 2048, length_col: str = "length",
                   nearly_full: float = 0.99) -> DataFrame:
    """Place items of 1 to ``capacity`` tokens into as few sequences of ``capacity`` as possible.

    Groups of up to 50,000 items are packed by best fit where they lie. Sequences filled to
    ``nearly_full`` are done; the others, each now one item, meet those of other groups in the next
    round. Rounds end when one group held all that was left, or when meeting others no longer
    saves sequences. Adds ``sequence_id`` and ``offset`` (replacing columns of these names); the items
    of a sequence leave no gap. Every round is stored, so a lost executor repeats only its own tasks
    and ids stay the same.
    """
    spark = pieces.sparkSession
    items = pieces.drop("sequence_id", "offset", "fill")
    schema = items.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                          F.lit(0).cast("long").alias("fill")).schema
    full = int(capacity * nearly_full)

    def packer(level: int):
        def pack(table: pa.Table, made: int) -> tuple[pa.Table, int]:
            if level == 0:
                item, within = np.arange(table.num_rows), 0
                sizes = table.column(length_col).to_numpy().astype(np.int64)
            else:
                _, first, item = np.unique(table.column("sequence_id").to_numpy(), return_index=True, return_inverse=True)
                within, sizes = table.column("offset").to_numpy(), table.column("fill").to_numpy()[first]
            bins, offsets, fills = best_fit(sizes, capacity)
            name = (level << 56) + (TaskContext.get().partitionId() << 32) + made
            new = {"sequence_id": name + bins[item], "offset": offsets[item] + within, "fill": fills[bins[item]]}
            columns = [pa.array(new[c]) if c in new else table.column(c) for c in schema.names]
            return pa.table(columns, schema.names), made + len(fills)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, made = [], 0
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) < GROUP_ROWS:
                    continue
                table = pa.Table.from_batches(held)
                cut = table.num_rows
                if level:  # the rows of the last sequence may go on in the next batch
                    names = table.column("sequence_id").to_numpy()
                    cut = int(np.flatnonzero(names != names[-1])[-1]) + 1 if names[0] != names[-1] else 0
                if cut:
                    packed, made = pack(table.slice(0, cut), made)
                    yield from packed.to_batches()
                held = table.slice(cut).to_batches()
            if held:
                packed, made = pack(pa.Table.from_batches(held), made)
                yield from packed.to_batches()

        return run

    packed = materialize(items.mapInArrow(packer(0), schema), "packed")
    done, level = [packed.where(F.col("fill") >= full)], 0
    count = F.count_if(F.col("offset") == 0)
    rest = packed.where(F.col("fill") < full)
    rows, sequences = rest.agg(F.count(F.lit(1)), count).first()
    while sequences > 1:
        groups, level = -(-rows // GROUP_ROWS), level + 1
        met = rest.repartition(groups, F.xxhash64("sequence_id", F.lit(level))).sortWithinPartitions("sequence_id", "offset")
        packed = materialize(met.mapInArrow(packer(level), schema), "packed")
        before, (made,) = sequences, packed.agg(count).first()
        rest = packed.where(F.col("fill") < full)
        if groups == 1 or made > 0.99 * before:
            rest = packed
            break
        done.append(packed.where(F.col("fill") >= full))
        rows, sequences = rest.agg(F.count(F.lit(1)), count).first()
    out = rest
    for part in done:
        out = out.unionByName(part)
    return out.drop("fill")


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                   capacity: int = 2048) -> DataFrame:
    """Pack the whole corpus into training sequences and say where every piece of a document went.

    ``ids_crc32`` is the checksum of the piece's ids, to verify sequences once they are written.
    ``tokenizer_dir`` holds ``word_bpe_49k.json`` and defaults to the environment's TOKENIZER_DIR.
    """
    return placed_pieces(scan_table(spark, data_dir, "documents"), tokenizer_dir, capacity)


def placed_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack ``docs``; ids give way to their checksum before rows are moved.

    The pieces are stored before they are packed: in one stage the two steps would keep two Python processes for every
    core, and the executor would go on holding the memory of both.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize_documents(docs, path, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_sequences(materialize(pieces, "token-pieces"), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
