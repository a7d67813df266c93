"""Exact top-k search by inner product, with no random access to the candidates' scores.

A block of candidates is a set of lists, one per dimension, sorted by value.
The lists are read from the end that favours the query, all to the same depth.
What a candidate's unread entries can still add lies between the value at that
depth and the list's far end, which bounds its score from below and above.
Reading stops when no candidate outside the best k can still reach them; the
few that remain get their final scores. Bounds of a whole block are matrix
products over lists clipped at the depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.llm.workspace import Workspace

BLOCK_ROWS = 8192
QUERY_ROWS = 4096
# Shares of the lists read before each test of the bounds.
DEPTHS = (0.8, 0.9, 0.95)
# Share of candidates below which the rest are scored one by one.
FEW = 0.02


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products of rows: by floating-point kernels where their precision allows it."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    return np.partition(values, values.shape[1] - k, axis=1)[:, values.shape[1] - k]


def can_qualify(queries: np.ndarray, block: np.ndarray, k: int) -> np.ndarray:
    """Marks (query, row) pairs whose upper bound reaches the k-th best lower bound when reading stops."""
    n = len(block)
    lists = np.sort(block, axis=0)
    upward, downward = np.maximum(queries, 0), np.minimum(queries, 0)
    alive = np.ones((len(queries), n), bool)
    for depth in DEPTHS:
        read = max(1, int(depth * n))
        high, low = lists[n - read], lists[read - 1]  # last values read from the top and from the bottom
        seen_high, seen_low = block >= high, block <= low
        upper = _dot(upward, np.where(seen_high, block, high)) + _dot(downward, np.where(seen_low, block, low))
        lower = _dot(upward, np.where(seen_high, block, lists[0])) + _dot(downward, np.where(seen_low, block, lists[-1]))
        alive = upper >= _kth_largest(lower, k)[:, None]
        if alive.mean() < FEW:
            break
    return alive


def top_k_of_block(queries: np.ndarray, block: np.ndarray, own: np.ndarray,
                   k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places in the block and scores of each query's k best; earlier places win ties.

    own: place of the query's own row in the block, or -1.
    """
    wanted = min(k + 1, len(block))  # one more, as the query's own row may be among the best
    alive = can_qualify(queries, block, wanted)
    final = _dot(queries, block) if alive.mean() >= FEW else None
    out = []
    for i, query in enumerate(queries):
        places = np.flatnonzero(alive[i])
        scores = _dot(query[None], block[places])[0] if final is None else final[i, places]
        if len(places) > wanted:
            least = np.partition(scores, len(scores) - wanted)[len(scores) - wanted]
            places, scores = places[scores >= least], scores[scores >= least]
        other = places != own[i]
        places, scores = places[other], scores[other].astype(np.int64)
        best = np.lexsort((places, -scores))[:k]
        out.append((places[best], scores[best]))
    return out


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(table), -1)


def search_top_k(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k rows with the largest inner product for every query row.

    vectors: vec_id and embedding; is_query: SQL condition on them. Components
    count as floor(scale * x). Vectors that are null or hold a null or
    non-finite component take no part; only vectors of one length are compared.
    Ties go to the smaller vec_id (null last). A row is no candidate for itself,
    but another row with the same id or the same vector is.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < 'inf')"
    work = Workspace(vectors.sparkSession, "topk")
    rows = work.save(
        vectors.filter(f"{finite} and size(embedding) > 0").select(
            F.monotonically_increasing_id().alias("uid"), "vec_id", F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
            F.size("embedding").alias("d"), F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("v")),
        "vectors")
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    blocks, groups = max(1, -(-counts["n"] // BLOCK_ROWS)), max(1, -(-counts["q"] // QUERY_ROWS))

    def own_part(parts: int):
        return F.pmod(F.xxhash64("uid"), F.lit(parts)).cast("int")

    def each_part(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    queries = rows.filter("asks").select("uid", "vec_id", "v", "d", own_part(groups).alias("g"), each_part(blocks).alias("b"))
    candidates = rows.select("uid", "vec_id", "v", "d", own_part(blocks).alias("b"), each_part(groups).alias("g"))
    schema = pa.schema([("quid", pa.int64()), ("query_id", pa.int64()), ("uid", pa.int64()), ("vec_id", pa.int64()),
                        ("score", pa.int64())])

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        if not len(asking) or not len(block):
            return schema.empty_table()
        block = block.sort_by([("vec_id", "ascending"), ("uid", "ascending")])
        place = {u: i for i, u in enumerate(block["uid"].to_pylist())}
        own = np.array([place.get(u, -1) for u in asking["uid"].to_pylist()])
        found = []
        matrix = _matrix(block)
        for at in range(0, len(asking), 256):  # bounds the score matrices to 256 x BLOCK_ROWS
            found += top_k_of_block(_matrix(asking.slice(at, 256)), matrix, own[at:at + 256], k)
        asked = pa.array(np.repeat(np.arange(len(asking)), [len(p) for p, _ in found]))
        hits = pa.array(np.concatenate([p for p, _ in found]))
        return pa.Table.from_arrays(
            [asking["uid"].take(asked), asking["vec_id"].take(asked), block["uid"].take(hits),
             block["vec_id"].take(hits), pa.array(np.concatenate([s for _, s in found]))], schema=schema)

    best = queries.groupBy("d", "g", "b").cogroup(candidates.groupBy("d", "g", "b")).applyInArrow(
        search, "quid long, query_id long, uid long, vec_id long, score long")
    order = Window.partitionBy("quid").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "uid")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
