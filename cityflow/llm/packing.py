"""Best-fit packing of tokenised documents into training sequences of fixed length.

Documents are tokenised, closed with an end id and, where longer than a
sequence, cut into pieces. Packing is hierarchical: every task packs its own
pieces best-fit and lets nearly full sequences go; sequences with room left
become items of the next round, which packs them best-fit in fewer tasks, until
one task holds what is left or merging no longer helps. Only lengths travel
between rounds, never token ids.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.workers import worker_state
from cityflow.llm.workspace import beside_others, Workspace, bounded_text_batches

SEQUENCE_LENGTH = 2048
END_ID = 0
# Room (tokens) with which a sequence counts as nearly full and leaves the rounds.
FULL_SLACK = 2
# Items one task packs at a time: about 100 bytes each.
ITEMS_PER_TASK = 1_000_000
# Words whose ids a Python worker remembers: about 200 bytes each.
MEMO_WORDS = 500_000


class WordTokenizer(dict):
    """Token ids of texts, each distinct word tokenised once; the dictionary maps words to ids.

    The vocabulary's pre-tokenizer never joins characters across white space,
    so a text's ids are those of its words in a row. Texts are normalised as
    its normalizer does; those with strings of special tokens or control
    characters take the whole tokenizer.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.tokenize = self.whole.model.tokenize
        self.unusual = regex.compile(r"<\||[\x00-\x08\x0e-\x1f\x7f]").search
        self.parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = (b for b in range(256) if b not in shown)
        self.byte_letters = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, word: str) -> bytes:
        parts = [word] if word.isalpha() else self.parts(word)
        if parts == [word]:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.byte_letters)
            ids = array("I", [t.id for t in self.tokenize(letters)]).tobytes()
        else:
            ids = b"".join([self[part] for part in parts])
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if self.unusual(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > MEMO_WORDS:
            self.clear()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final-sigma rule
        return b"".join(map(self.__getitem__, text.lower().split()))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces (id, piece, start, length, ids): ids is binary, little-endian unsigned 32-bit.

    Every document ends with end_id; a null or empty text is the end id alone.
    """
    bounded_text_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_state(("word tokenizer", tokenizer_file), lambda: WordTokenizer(tokenizer_file))
        step = 4 * length
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys, pieces, starts, lengths, parts, held = [], [], [], [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    keys.append(key)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    parts.append(part)
                held += len(ids)
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                         pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())], names)
                    keys, pieces, starts, lengths, parts, held = [], [], [], [], [], 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())], names)

    names = [id_column, "piece", "start", "length", "ids"]
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        cut, f"`{id_column}` long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item and the fill of each bin, items taken from long to short.

    Each goes where it leaves the least room. Bins are kept by room, and a bit
    mask of the rooms in use finds the tightest one.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    fills: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = chosen, fills[chosen]
        fills[chosen] += size
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fills, np.int64)


def _pack_tasks(items: DataFrame, capacity: int, level: int) -> DataFrame:
    """Adds bin, offset and fill to the items (key, length) of each task."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = (level << 56) | (TaskContext.get().partitionId() << 32)
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("length", pa.int64())]))
        table = table.sort_by([("length", "descending"), ("key", "ascending")])  # same bins if the task runs again
        if len(table):
            bins, offsets, fills = best_fit(table["length"].to_numpy(), capacity)
            for name, values in (("bin", bins + first), ("offset", offsets), ("fill", fills[bins])):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches(max_chunksize=100_000)

    return items.select("key", "length").mapInArrow(pack, "key long, length long, bin long, offset long, fill long")


def pack_pieces(pieces: DataFrame, work: Workspace, capacity: int = SEQUENCE_LENGTH,
                items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Adds sequence_id and offset to pieces (any columns, among them length, from 1 to capacity).

    Pieces of one sequence lie side by side from offset 0. An empty table gives
    an empty one.
    """
    return beside_others(pieces, ["length"], lambda rows: _pack_pieces(rows, work, capacity, items_per_task))


def _pack_pieces(pieces: DataFrame, work: Workspace, capacity: int, items_per_task: int) -> DataFrame:
    pieces = work.save(pieces.withColumn("key", F.monotonically_increasing_id()), "pieces")
    level = 0
    items = pieces.select("key", "length")
    placed, before = None, None
    while True:
        packed = work.save(_pack_tasks(items, capacity, level), f"round{level}")
        step = packed.select("key", "bin", "offset")
        if placed is None:
            placed = step
        else:
            up = step.select(F.col("key").alias("bin"), F.col("bin").alias("above"), F.col("offset").alias("shift"))
            placed = placed.join(up, "bin", "left").select(
                "key", F.coalesce("above", "bin").alias("bin"),
                (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
        open_bins = packed.filter((F.col("offset") == 0) & (F.col("fill") < capacity - FULL_SLACK))
        left = open_bins.count()
        tasks = -(-left // items_per_task)
        if left < 2 or (before is not None and (before[1] == 1 or left > 0.99 * before[0])):
            break
        before, level = (left, tasks), level + 1
        items = open_bins.select(F.col("bin").alias("key"), F.col("fill").alias("length")).repartition(tasks, "key")
    return pieces.join(placed.withColumnRenamed("bin", "sequence_id"), "key").drop("key")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """Packed pieces with their token ids: doc_id, piece, start, length, ids, sequence_id, offset."""
    work = Workspace(docs.sparkSession, "packing")
    return pack_pieces(tokenized_pieces(docs, tokenizer_file, capacity, end_id), work, capacity)


def pack_layout(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH,
                end_id: int = END_ID) -> DataFrame:
    """As pack_documents, with a checksum of each piece's ids (ids_crc32) instead of the ids."""
    work = Workspace(docs.sparkSession, "packing")
    pieces = tokenized_pieces(docs, tokenizer_file, capacity, end_id)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                       work, capacity)
