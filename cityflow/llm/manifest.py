"""Merkle manifest of a document table, and a proof for every document.

A document's leaf is the SHA-256 of its fields. Leaves of a source, in order of
doc_id, are hashed in runs of 16, those digests again in runs of 16, and so on
up to one digest, the subroot; subroots in order of source give the root in the
same way. Every inner node is stored under its digest with the digests of its
children.

A proof is what a holder of one document needs to compute the root again: the
digests beside its path. Requests for leaves start at the root and follow the
digits of their rank from record to record, collecting the children they pass
by. Requests travel together as long as they share their path, so a step has a
sixteenth of the rows of the next one, and no digest is a heavy join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.workspace import Workspace

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_ROW_BITS = (1 << 33) - 1  # the part of a monotonically increasing id that counts within a partition
_NO_SEGMENTS = "cast(array() as array<struct<before: string, after: string>>)"


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of the fields, each written as its length in bytes, a colon and its value, or as - if null."""
    texts = [f.cast("string") for f in fields]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                              for t in texts]))


def _ranked(rows: DataFrame, order: list[str], work: Workspace, name: str) -> DataFrame:
    """Adds rank, a row's place within its tree from 0, and size, the number of rows of the tree.

    Rows are sorted across partitions, so a large tree is spread over many of
    them; only one row per tree and partition is counted together.
    """
    placed = work.save(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("part", F.spark_partition_id())
                       .withColumn("place", F.monotonically_increasing_id().bitwiseAND(_ROW_BITS)), f"{name}_placed")
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = work.save(parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                                   F.sum("n").over(tree).alias("size")), f"{name}_parts")
    return placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop(
        "part", "place", "shift")


class HashForest:
    """Hash trees over the digests of items, one tree for every value of `tree`.

    items: tree (not null), digest and the columns that order them. After
    building, `records[k]` maps the digest of every node k levels above the
    leaves to its children, and `roots` has tree, digest and level of each root.
    """

    def __init__(self, items: DataFrame, order: list[str], work: Workspace, name: str):
        self.leaves = work.save(_ranked(items, order, work, name), f"{name}_leaves")
        self.records: dict[int, DataFrame] = {}
        node = ["tree", "rank", "size", "digest"]
        nodes, level = self.leaves.select(*node), 0
        roots = [nodes.filter("size = 1").withColumn("level", F.lit(0))]
        most = self.leaves.agg(F.max("size")).first()[0] or 0
        while most > 1:
            level, most = level + 1, -(-most // FANOUT)
            children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
            built = nodes.filter("size > 1").groupBy(
                "tree", F.floor(F.col("rank") / FANOUT).alias("up"), F.ceil(F.col("size") / FANOUT).alias("width")
            ).agg(children.alias("children"))
            built = work.save(built.select("tree", F.col("up").alias("rank"), F.col("width").alias("size"),
                                           _digest(F.array_join("children", "")).alias("digest"), "children"),
                              f"{name}_level{level}")
            self.records[level] = built.select("digest", "children").dropDuplicates(["digest"])
            nodes = built.select(*node)
            roots.append(nodes.filter("size = 1").withColumn("level", F.lit(level)))
        self.roots = roots[0]
        for more in roots[1:]:
            self.roots = self.roots.unionByName(more)

    def descend(self, start: DataFrame, end: int) -> DataFrame:
        """Paths from the roots to the nodes `end` levels above the leaves (to the root itself in lower trees).

        start: tree, digest, level and path of each root, and any other columns,
        which every node inherits. A path has, from the top, the digests before
        and after the chosen child in every record.
        """
        arrived = start.filter(F.col("level") <= end).withColumn("rank", F.lit(0).cast("long"))
        moving = None
        for level in sorted((k for k in self.records if k > end), reverse=True):
            here = start.filter(F.col("level") == level).withColumn("rank", F.lit(0).cast("long"))
            moving = here if moving is None else moving.unionByName(here)
            kept = [c for c in moving.columns if c not in ("digest", "path", "rank", "level")]
            moving = moving.join(self.records[level], "digest").select(
                *kept, "path", "rank", "children", F.posexplode("children").alias("digit", "child")
            ).select(*kept, F.col("child").alias("digest"), F.lit(level - 1).alias("level"),
                     (F.col("rank") * FANOUT + F.col("digit")).alias("rank"),
                     F.concat("path", F.array(_segment(F.col("children"), F.col("digit")))).alias("path"))
        return arrived if moving is None else arrived.unionByName(moving)


def _segment(children: Column, digit: Column) -> Column:
    """The digests before and after one child, each joined to one text."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, F.lit(FANOUT)), "").alias("after"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the digests beside its path (from the leaf upwards)."""
    return F.aggregate(path, leaf, lambda digest, beside: _digest(F.concat(beside["before"], digest, beside["after"])))


def prove_documents(docs: DataFrame, shown_text: Column | None = None) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified of every document.

    proof_sha256 is the digest of the proof: all digests beside the path, from the leaf up. folded_root is computed from the proof and the document as shown: with
    shown_text instead of its text, where that is given. verified says whether
    it is the root.

    docs needs doc_id, source, lang, n_chars and text, each of which may be
    null; other columns are ignored. Sources sort by their bytes, null first.
    Documents without an id come first in their source, and equal ids are
    ordered by their leaf. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "manifest")
    leaf = leaf_digest(*[F.col(f) for f in FIELDS])
    shown = leaf if shown_text is None else leaf_digest(*[shown_text if f == "text" else F.col(f) for f in FIELDS])
    tree = F.coalesce(F.concat(F.lit(":"), F.col("source").cast("string")), F.lit(""))
    leaves = work.save(docs.select("doc_id", tree.alias("tree"), leaf.alias("digest"), shown.alias("shown")), "digests")

    sources = HashForest(leaves, ["doc_id", "digest"], work, "sources")
    subroots = work.save(sources.roots, "subroots")
    whole = HashForest(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("source"), "level"),
                       ["source"], work, "whole")

    top = whole.roots.select("tree", "level", "digest", F.col("digest").alias("root"), F.expr(_NO_SEGMENTS).alias("path"))
    paths = whole.descend(top, 0).select("rank", "root", "path")
    start = whole.leaves.select("rank", F.col("source").alias("tree"), "digest", F.col("digest").alias("subroot"), "level")
    runs = sources.descend(start.join(paths, "rank").drop("rank"), 1)

    # the last step takes the documents of a run together
    asked = sources.leaves.groupBy("tree", F.floor(F.col("rank") / FANOUT).alias("rank")).agg(
        F.collect_list(F.struct((F.col("rank") % FANOUT).cast("int").alias("digit"), "doc_id",
                                F.col("digest").alias("leaf"), "shown")).alias("asked"))
    lowest = sources.records.get(1)
    runs = runs.withColumn("children", F.lit(None).cast("array<string>")) if lowest is None else runs.join(
        lowest, "digest", "left")
    found = runs.join(asked, ["tree", "rank"]).select("subroot", "root", "path", "children", F.inline("asked"))
    last = F.when(F.col("children").isNull(), F.expr(_NO_SEGMENTS)).otherwise(
        F.array(_segment(F.col("children"), F.col("digit"))))
    proved = found.withColumn("path", F.reverse(F.concat("path", last)))
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    proved = proved.select("doc_id", "leaf", "subroot", "root", _digest(beside).alias("proof_sha256"),
                           fold(F.col("shown"), F.col("path")).alias("folded_root"))
    return work.finish(proved.withColumn("verified", F.col("folded_root") == F.col("root")))
