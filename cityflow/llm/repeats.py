"""Removal of byte strings that occur earlier in the corpus, by hash-compared suffix sorting.

Every 100-byte string has an anchor: the 32-byte string inside it with the least
hash. Equal strings have equal anchors, so suffixes need sorting only among those
with one anchor, and neighbouring strings with the same anchor form a segment.
Segments seen before as a whole, by a 128-bit digest of their bytes, are
duplicates at once. Where segments share an
anchor but differ, their suffixes are merge-sorted. Two suffixes are compared by
binary search for their common extension over prefix hashes, and equal ones are
verified byte by byte.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityflow.llm.hashing import PrefixHashes, mix
from cityflow.llm.workspace import Workspace, beside_others, bounded_text_batches

LENGTH = 100
ANCHOR = 32
# Bytes of text hashed at a time; places within them take 24 bits.
CHUNK = 512 << 10
# A segment's place: start (31 bits), anchor and last string from there (7 bits each), text mark (18 bits).
_MARK_BITS = 18


def _place(start: np.ndarray, anchor: np.ndarray, last: np.ndarray, mark: np.ndarray) -> np.ndarray:
    return (start << 32) | (anchor << 25) | (last << 18) | mark


def _unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """start, anchor and last string of packed places."""
    return place >> 32, (place >> 25) & 127, (place >> 18) & 127


def text_mark(text: Column) -> Column:
    """Tells texts apart that share an id."""
    return F.crc32(text).bitwiseAND((1 << _MARK_BITS) - 1)


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Texts of 100 bytes and more side by side: text number, its offset, end of each part, and the bytes."""
    numbers, offsets, parts, held = [], [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), CHUNK):
            parts.append(text[at:at + CHUNK + LENGTH - 1])
            numbers.append(number)
            offsets.append(at)
            held += len(parts[-1])
            if held >= CHUNK:
                yield np.array(numbers), np.array(offsets), np.cumsum([len(p) for p in parts]), b"".join(parts)
                numbers, offsets, parts, held = [], [], [], 0
    if parts:
        yield np.array(numbers), np.array(offsets), np.cumsum([len(p) for p in parts]), b"".join(parts)


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, anchor hash, digest (two columns), start, anchor and last string (both from the start) of all segments."""
    window = LENGTH - ANCHOR + 1
    for numbers, offsets, ends, joined in _chunks(texts):
        data = np.frombuffer(joined, np.uint8)
        hashes, at = PrefixHashes(data), np.arange(len(data) - ANCHOR + 1)
        grams = mix(hashes.of(at, at + ANCHOR))
        least, width = (grams >> np.uint64(24) << np.uint64(24)) | at.astype(np.uint64), 1
        while 2 * width <= window:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < window:
            least = np.minimum(least[:len(least) - (window - width)], least[window - width:])
        start = np.arange(len(least))
        part = np.searchsorted(ends, start, side="right")
        inside = start + LENGTH <= ends[part]
        start, part = start[inside], part[inside]
        anchor = (least[inside] & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))))
        last = np.append(first[1:], len(start)) - 1
        begin, end, anchor, part = start[first], start[last], anchor[first], part[first]
        whole = np.frombuffer(b"".join(
            hashlib.blake2b(joined[a:b], digest_size=16).digest()
            for a, b in zip(begin.tolist(), (end + LENGTH).tolist())), np.int64).reshape(-1, 2)
        before = np.concatenate(([0], ends))[part]
        yield numbers[part], grams[anchor], whole, begin - before + offsets[part], anchor - begin, end - begin


def _find_segments(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() for t in batch.column(1)]
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            marks = np.array([zlib.crc32(t) & ((1 << _MARK_BITS) - 1) for t in texts])
            for number, anchor, whole, start, to_anchor, to_last in segments(texts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                     pa.array(ids[number]), pa.array(_place(start, to_anchor, to_last, marks[number]))],
                    ["anchor", "whole", "whole2", "doc_id", "place"])

    return docs.select("doc_id", "data").mapInArrow(find, "anchor long, whole long, whole2 long, doc_id long, place long")


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments sorted by anchor, content and place to those seen before (repeated) and those to compare.

    The first segment of a content is to compare if another content has its anchor. Only the last such row
    waits for what follows, so a frequent anchor takes no memory.
    """
    names = ["anchor", "doc_id", "place", "repeated"]
    carried, carried_shares = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(i).to_numpy() for i in range(5)]
        if carried:
            rows = [np.concatenate(([c], r)) for c, r in zip(carried, rows)]
        anchor, whole, whole2, doc, place = rows
        new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
                              | (whole2[1:] != whole2[:-1])))
        first = np.flatnonzero(new)
        own = first[np.cumsum(new) - 1]
        repeated = (doc != doc[own]) | (place >> 32 != place[own] >> 32)
        beside = anchor[first[1:]] == anchor[first[:-1]]
        shares = np.concatenate(([carried_shares], beside)) | np.concatenate((beside, [False]))
        given = ~new  # a row that is neither repeated nor first has the place of the first, under a repeated id
        given[first] = shares
        last = first[-1]
        given[last] = False
        yield pa.RecordBatch.from_arrays([pa.array(x[given]) for x in (anchor, doc, place, repeated)], names)
        carried, carried_shares = [x[last] for x in rows], bool(shares[-1])
    if carried and carried_shares:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (carried[0], carried[3], carried[4], False)], names)


def common_extension(hashes: PrefixHashes, left: np.ndarray, right: np.ndarray, limit: int = LENGTH) -> np.ndarray:
    """Length up to limit on which suffixes agree, by binary search over prefix hashes."""
    low, high = np.zeros(len(left), np.int64), np.full(len(left), limit)
    for _ in range(limit.bit_length()):
        middle = (low + high + 1) // 2
        same = hashes.of(left, left + middle) == hashes.of(right, right + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Order of suffixes by group and first 100 bytes; equal ones keep their order.

    groups ascends. All groups are merge-sorted at once: in every round each
    suffix finds its rank in the sibling run by binary search.
    """
    order, n = np.arange(len(starts)), len(starts)
    begin = np.searchsorted(groups, groups, side="left")
    size = np.searchsorted(groups, groups, side="right") - begin
    width = 1
    while n and width < size.max():
        at = np.flatnonzero(size > width)
        inside = at - begin[at]
        run = inside // width
        sibling = begin[at] + (run ^ 1) * width
        low = np.minimum(sibling, begin[at] + size[at])
        first, high = low.copy(), np.minimum(sibling + width, begin[at] + size[at])
        later = run & 1 == 1  # on equal strings the earlier run goes first
        mine = starts[order[at]]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            other = starts[order[middle]]
            common = common_extension(hashes, mine[open_], other)
            end = common == LENGTH
            safe = np.minimum(common, LENGTH - 1)
            before = np.where(end, later[open_], data[other + safe] < data[mine[open_] + safe])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = begin[at] + (run & ~1) * width + inside % width + low - first
        merged = order.copy()
        merged[target] = order[at]
        order, width = merged, 2 * width
    return order


def repeated_strings(contexts: list[bytes], anchor: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment number and string number of every 100-byte string that an earlier segment of its anchor holds.

    Segments come sorted by anchor, document and place.
    """
    start, to_anchor, to_last = _unpacked(place)
    data = np.frombuffer(b"".join(contexts), np.uint8)
    bases = np.cumsum([0, *map(len, contexts)])[:-1]
    count = to_last + 1
    owner = np.repeat(np.arange(len(contexts)), count)
    string = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    # Equal strings have their anchor at the same distance.
    number = np.cumsum(np.concatenate(([False], anchor[1:] != anchor[:-1])))
    group = number[owner] * 128 + to_anchor[owner] - string
    by_group = np.argsort(group, kind="stable")
    owner, string, group = owner[by_group], string[by_group], group[by_group]
    starts = bases[owner] + string
    order = sort_suffixes(data, PrefixHashes(data), starts, group)
    owner, string, group, starts = owner[order], string[order], group[order], starts[order]
    same = np.concatenate(([False], group[1:] == group[:-1]))
    for at in range(0, len(starts), 200_000):  # verification by bytes
        check = at + np.flatnonzero(same[at:at + 200_000])
        around = np.arange(LENGTH)
        same[check] = (data[starts[check][:, None] + around] == data[starts[check - 1][:, None] + around]).all(1)
    head = np.flatnonzero(~same)[np.cumsum(~same) - 1] if len(same) else owner
    position = start[owner] + string
    again = (doc[owner] != doc[owner[head]]) | (position != position[head])
    return owner[again], string[again]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted segments with their bytes (anchor, doc_id, place, context) to repeated spans (doc_id, mark, start, end)."""
    held = None
    names = ["doc_id", "mark", "start", "end"]

    def settle(table: pa.Table) -> pa.RecordBatch:
        anchor, doc, place = (table.column(i).to_numpy() for i in range(3))
        owner, string = repeated_strings(table.column(3).to_pylist(), anchor, doc, place)
        order = np.lexsort((string, owner))
        owner, string = owner[order], string[order]
        new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (string[1:] != string[:-1] + 1)))[:len(owner)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner))[:len(first)] - 1
        begin = (place >> 32)[owner[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[owner[first]]), pa.array(place[owner[first]] & ((1 << _MARK_BITS) - 1)),
             pa.array(begin + string[first]), pa.array(begin + string[last] + LENGTH)], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        anchor = table.column(0).to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
        if cut > 8_000:
            yield settle(table.slice(0, cut))
            table = table.slice(cut)
        held = table
    if held is not None:
        yield settle(held)


def find_repeats(docs: DataFrame, work: Workspace) -> DataFrame:
    """doc_id, mark and repeated spans (start, end) of rows (doc_id, data); spans may overlap."""
    found = work.save(
        _find_segments(docs).repartition("anchor").sortWithinPartitions("anchor", "whole", "whole2", "doc_id", "place")
        .mapInArrow(_classify, "anchor long, doc_id long, place long, repeated boolean"), "segments")
    start = F.shiftright("place", 32)
    mark = F.col("place").bitwiseAND((1 << _MARK_BITS) - 1)
    known = found.filter("repeated").select(
        "doc_id", mark.alias("mark"), start.alias("start"),
        (start + F.shiftright("place", 18).bitwiseAND(127) + LENGTH).alias("end"))

    wanted = found.filter("not repeated").groupBy("doc_id", mark.alias("mark")).agg(
        F.collect_list(F.struct("place", "anchor")).alias("wanted"))
    texts = docs.join(wanted, (docs["doc_id"] == wanted["doc_id"]) & (text_mark(F.col("data")) == wanted["mark"])).select(
        docs["doc_id"], "data", F.explode("wanted").alias("s"))
    at = F.shiftright("s.place", 32)
    contexts = texts.select(
        "s.anchor", "doc_id", "s.place", F.substring(
            "data", (at + 1).cast("int"), (F.shiftright("s.place", 18).bitwiseAND(127) + LENGTH).cast("int")).alias("context"))
    compared = contexts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place").mapInArrow(
        _compare, "doc_id long, mark long, start long, end long")
    return known.unionByName(compared)


def remove_repeats(docs: DataFrame, text: str = "text", as_text: bool = False) -> DataFrame:
    """Adds removed (maximal repeated spans in bytes, end exclusive) and kept (the other bytes) to docs.

    With as_text, kept is a string without the characters that a span cuts.

    Repeated is every byte within a 100-byte string that also starts earlier: in
    a document with a smaller id, or before in the same one. Texts are UTF-8
    bytes, null counting as empty; matches do not cross documents. Rows without
    an id lose nothing and count for no other. Rows that repeat an id and a text
    get the same result.
    """
    return beside_others(docs, ["doc_id", text], lambda rows: _remove_repeats(rows, text, as_text))


def _remove_repeats(docs: DataFrame, text: str, as_text: bool) -> DataFrame:
    bounded_text_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession, "repeats")
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    long_enough = docs.select(F.col("doc_id").cast("long"), data.alias("data")).filter(
        f"doc_id is not null and octet_length(data) >= {LENGTH}")
    spans = work.save(find_repeats(long_enough, work).groupBy("doc_id", "mark").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")), "spans")
    work.drop("segments")
    marked = docs.withColumn("data", data).withColumn("mark", text_mark(F.col("data")))
    places = {c: i for i, c in enumerate(docs.columns)}
    kept_type = pa.string() if as_text else pa.binary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for whole, spans in zip(batch.column(len(places)), batch.column(len(places) + 1).to_pylist()):
                whole, merged, rest, at = whole.as_buffer().to_pybytes(), [], [], 0
                for span in spans or ():
                    if merged and span["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span["end"])
                    else:
                        merged.append([span["start"], span["end"]])
                for start, end in merged:
                    rest.append(whole[at:start])
                    at = end
                removed.append(merged)
                kept.append(b"".join([*rest, whole[at:]]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(places)], pa.array(removed, pa.list_(pa.list_(pa.int64()))),
                 pa.array([k.decode("utf-8", "ignore") for k in kept] if as_text else kept, kept_type)],
                [*places, "removed", "kept"])

    joined = marked.join(spans.withColumnRenamed("doc_id", "_id").withColumnRenamed("mark", "_mark"),
                         (F.col("doc_id") == F.col("_id")) & (F.col("mark") == F.col("_mark")), "left")
    schema = T.StructType([*docs.schema.fields]).add("removed", T.ArrayType(T.ArrayType(T.LongType()))).add(
        "kept", T.StringType() if as_text else T.BinaryType())
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], "data", "spans").mapInArrow(cut, schema)
