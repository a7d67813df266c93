"""Near duplicates: sets of word shingles with a high Jaccard similarity, linked into components.

Texts with the same shingle set are one class. Each class has a signature by
one-permutation hashing: one hash value per shingle, the least value in each of
128 bins, and empty bins filled from others by a fixed random order (optimal
densification). Bands of the signature are buckets. In every bucket the members
are compared with one centre only, the class that meets most others: a star
instead of all pairs. Links are confirmed on the full sets. Where the
members of a bucket still lie in different components, all of them are compared
in blocks, so no link is lost to the choice of centres.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.components import connected_components
from cityflow.llm.hashing import LOWER, hashed_words, mix
from cityflow.llm.workspace import Workspace, bounded_text_batches

BINS = 128
# Rows per band: a pair with similarity 0.8 misses all 32 bands with a chance of 5 in 10^8.
ROWS = 4
# A pair of large sets with similarity 0.8 differs in 13 of 128 signature bits, give or take 3.4.
MAX_BITS_APART = 30
LARGE_SET = 256
BROADCAST_IDS = 1_000_000
# Members of a bucket compared at a time when its components are settled.
BLOCK = 1000


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `words` words; a shorter text is one run."""
    hashes, counts = hashed_words([t.encode("utf-8", "surrogatepass").translate(LOWER) for t in texts])
    runs = hashes * np.uint64(0xD1B54A32D192ED03)
    for i in range(1, words):
        runs[:-i] = mix(runs[:-i]) + hashes[i:]
    runs, out, start = mix(runs), [], 0
    for n in counts.tolist():
        if n >= words:
            out.append(np.unique(runs[start:start + n - words + 1]))
        else:
            whole = np.uint64(n)
            for h in hashes[start:start + n]:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole] if n else [], np.uint64))
        start += n
    return out


_ORDER = np.array([[b, *(x for x in np.argsort(mix(np.arange(BINS, dtype=np.uint64) + np.uint64(1000 * (b + 1))))
                         if x != b)] for b in range(BINS)])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Least hash in each bin for every non-empty set; empty bins copy the first filled one in their own order."""
    out = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for i, hashes in enumerate(sets):
        bins, first = np.unique(hashes >> np.uint64(64 - BINS.bit_length() + 1), return_index=True)
        out[i, bins.astype(int)] = hashes[first]
        filled[i, bins.astype(int)] = True
    for i in np.flatnonzero(~filled.all(1)):
        out[i] = out[i, _ORDER[np.arange(BINS), filled[i][_ORDER].argmax(1)]]
    return out


def _key(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, mark, n_shingles, key of the shingle set, bands and two words of signature bits."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                sets = shingle_sets([t or "" for t in batch.column(1).to_pylist()], words)
                minima = signatures(sets)
                bands = np.repeat(np.arange(1, BINS // ROWS + 1, dtype=np.uint64)[None], len(sets), 0)
                for i in range(ROWS):
                    bands = mix(bands ^ minima[:, i::ROWS])
                bits = np.packbits(mix(minima) & np.uint64(1), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_key(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32)),
                                              pa.array(bands.view(np.int64).ravel())),
                     pa.array(bits[:, 0]), pa.array(bits[:, 1])],
                    ["doc_id", "mark", "n_shingles", "key", "bands", "bits0", "bits1"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(
        sign, "doc_id long, mark long, n_shingles long, key binary, bands array<long>, bits0 long, bits1 long")


def _full_sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """node and shingle hashes of the given classes, from the text of one document each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                sets = shingle_sets([t or "" for t in batch.column(2).to_pylist()], words)
                same = [_key(s) == k for s, k in zip(sets, batch.column(1).to_pylist())]  # ids may repeat
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).filter(pa.array(same)),
                     pa.array([s.tobytes() for s, x in zip(sets, same) if x], pa.binary())], ["node", "hashes"])

    ids = classes.select(F.col("least_id").alias("doc_id"), "node", "key")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id").select("node", "key", "text").mapInArrow(
        build, "node long, hashes binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least the given similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).filter(pa.array(linked, pa.bool_())) for i in (0, 1)], ["a", "b"])

    return pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("hashes").alias("y")), "b").select("a", "b", "x", "y").mapInArrow(
        compare, "a long, b long")


def _possible(left: str, right: str, percent: int) -> Column:
    """Whether sizes and signature bits of two classes allow the similarity."""
    n = [F.col(f"{side}.n_shingles") for side in (left, right)]
    apart = sum(F.bit_count(F.col(f"{left}.bits{i}").bitwiseXOR(F.col(f"{right}.bits{i}"))) for i in (0, 1))
    return (100 * F.least(*n) >= percent * F.greatest(*n)) & ((F.least(*n) < LARGE_SET) | (apart <= MAX_BITS_APART))


def _star_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Possible pairs (a > b) of every class with the centre of its bucket, the class that meets most others."""
    centre = F.max(F.struct("met", "node"))["node"]
    right = shared.join(shared.groupBy("bucket").agg(centre.alias("node")), ["bucket", "node"])
    return shared.alias("l").join(right.alias("r"), (F.col("l.bucket") == F.col("r.bucket")) & (
        F.col("l.node") != F.col("r.node")) & _possible("l", "r", percent)).select(
        F.greatest("l.node", "r.node").alias("a"), F.least("l.node", "r.node").alias("b")).distinct()


def _overlaps(hashes: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by matrix products over the shared hashes, a slice at a time."""
    sizes = np.array([len(h) for h in hashes])
    owner, joined = np.repeat(np.arange(len(hashes)), sizes), np.concatenate(hashes)
    order = np.argsort(joined, kind="stable")
    owner, joined = owner[order], joined[order]
    new = np.concatenate(([True], joined[1:] != joined[:-1]))[:len(joined)]
    column = np.cumsum(new) - 1
    several = np.bincount(column, minlength=1) > 1
    keep = several[column] if len(column) else column.astype(bool)
    owner, column = owner[keep], (np.cumsum(several) - 1)[column[keep]]
    both = np.zeros((len(hashes), len(hashes)), np.float32)
    for at in range(0, int(several.sum()), 8192):
        inside = slice(*np.searchsorted(column, (at, at + 8192)))
        marks = np.zeros((len(hashes), 8192), np.float32)
        marks[owner[inside], column[inside] - at] = 1
        both += marks @ marks.T
    return both


def _pairs_apart(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a > b) of similar classes that share a bucket but lie in different components.

    All members of a bucket are compared, in blocks, and only similar pairs become rows. A bucket beyond
    BLOCK members is dealt to one group for every two of its blocks.
    """
    blocks = placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = placed.join(blocks, "bucket").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "node", "root")

    def settle(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, root = rows["node"].to_numpy(), rows["root"].to_numpy()
        if len(node) < 2 or (root == root[0]).all():
            return node[:0], node[:0]
        hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
        both, sizes = _overlaps(hashes), np.array([len(h) for h in hashes])
        similar = 100 * both >= percent * (sizes[:, None] + sizes - both)
        return tuple(node[i] for i in np.nonzero(similar & (root[:, None] != root) & (node[:, None] > node)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _ended(batches):
            table = held if batch is None else pa.Table.from_batches([batch])
            if batch is not None and held is not None:
                table = pa.concat_tables([held, table])
            if table is None or not len(table):
                continue
            part = table["part"].to_numpy()
            cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), *([len(part)] if batch is None else [])]
            found = [settle(table.slice(x, y - x)) for x, y in zip(cuts, cuts[1:])]
            held = table.slice(cuts[-1])
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1)], ["a", "b"])

    return rows.join(sets, "node").select("part", "node", "root", "hashes").repartition("part").sortWithinPartitions(
        "part").mapInArrow(compare, "a long, b long").distinct()


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and mark (a hash of the text) for every document.

    Documents are linked where their sets of `words`-word shingles overlap in at
    least `percent` of their union; component_id is the smallest id reachable,
    and the document that has it is kept. A text without words is linked with
    nothing, as is a row without an id. Rows that repeat an id are linked by
    their own texts.
    """
    bounded_text_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession, "duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = work.save(_signed(docs, words), "signed")
    classes = work.save(
        signed.filter("n_shingles > 0 and doc_id is not null").groupBy("key").agg(
            F.min("doc_id").alias("least_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "bits0", "bits1")])
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    sketch = classes.select("node", "n_shingles", "bits0", "bits1")
    members = classes.select("node", F.explode("bands").alias("bucket"))

    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = members.join(sizes, "bucket")
    # The original of many edited copies meets most of them, while two copies may be too far apart.
    met = shared.groupBy("node").agg(F.sum("n").alias("met"))
    shared = work.save(shared.join(met, "node").join(sketch, "node").drop("n"), "shared")
    sets = work.save(_full_sets(docs, classes.join(met, "node", "left_semi"), words), "sets")

    links = _confirmed(work.save(_star_pairs(shared, percent), "stars"), sets, percent)
    first = connected_components(links, work, "first")
    placed = work.save(shared.select("bucket", "node").join(first, "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "placed")
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    late = work.save(_pairs_apart(placed.join(mixed.select("bucket"), "bucket"), sets, percent), "late")
    roots = placed.select("node", "root").distinct()
    second = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(late),
                                  work, "second")

    rooted = classes.select("key", "node", "least_id").join(second, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = rooted.join(smallest, "root").select("key", "component_id")
    result = signed.select("doc_id", "mark", "n_shingles", "key").join(found, "key", "left").select(
        "doc_id", "mark", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
    return work.finish(result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """docs with one row of every component: the smallest id, and of rows that repeat it the least text hash.

    Rows without an id or without a word all stay.
    """
    linked = link_near_duplicates(docs, words, percent)
    free = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    chosen = linked.filter(~free).groupBy("component_id").agg(F.min(F.struct("doc_id", "mark")).alias("c")).select(
        F.col("c.doc_id").alias("_id"), F.col("c.mark").alias("_mark"), F.lit(True).alias("_linked")).unionByName(
        linked.filter(free).select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), F.lit(False).alias("_linked"))
        .distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col("text").cast("string")) == F.col("_mark"))
    copy = Window.partitionBy("_id", "_mark").orderBy(F.lit(0))
    return docs.join(chosen, same).withColumn("_copy", F.row_number().over(copy)).filter(
        "_copy = 1 or not _linked").select(*[F.col(f"`{c}`") for c in docs.columns])
