"""Shortest paths over a road graph of any size.

The graph is cut into parts of neighbouring nodes. A path alternates between ways inside a part and roads from
one part to the next, so the ways between the gates of each part are searched once, by tasks that hold one part,
and joins chain them from gate to gate. A last search in the part of the destination completes the path. A graph
that fits in one part needs only that last search.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.operators.ordered import bucketed
from cityflow.operators.roads import shortest_edges
from cityflow.session import cut_lineage

PART_NODES = 20_000
SEARCHES_PER_TASK = 64
MAX_TASKS = 10_000
NEAR_GATES = 8  # gates by which the greatest useful length of a path is estimated
UNITS_PER_M = 1_000_000  # whole micrometres: sums are exact, so equal lengths are equal
_CURVE_BITS = 16

_FOUND = pa.schema([("search", pa.int64()), ("goal", pa.int64()), ("length", pa.int64()), ("path", pa.list_(pa.int64()))])
_START = "array<struct<node: bigint, length: bigint, path: array<bigint>>>"


def least_paths(ways: dict, starts: dict, goals: set, enough: int | None = None) -> dict:
    """{goal: (length, path)} for the goals in reach, nearest first; the `enough` nearest when given.

    ways: {node: [(next node, length)]} with positive whole lengths. starts: {node: (length, path)} of what was
    travelled up to each start, itself included. Of equally long paths the smallest sequence of node ids counts.
    """
    best = {node: length for node, (length, _) in starts.items()}
    came: dict = {}

    def path(node: int) -> list:
        tail = []
        while node in came:
            tail.append(node)
            node = came[node]
        return [*starts[node][1], *reversed(tail)]

    queue = [(length, node) for node, length in best.items()]
    heapq.heapify(queue)
    settled: set = set()
    found: dict = {}
    needed = len(goals) if enough is None else min(enough, len(goals))
    while queue and len(found) < needed:
        length, node = heapq.heappop(queue)
        if node in settled:
            continue
        settled.add(node)
        if node in goals:
            found[node] = (length, path(node))
        for after, step in ways.get(node, ()):
            if after in settled:
                continue
            total = length + step
            if after not in best or total < best[after]:
                best[after], came[after] = total, node
                heapq.heappush(queue, (total, after))
            elif total == best[after] and [*path(node), after] < path(after):
                came[after] = node
    return found


class Roads:
    """The roads of one part, for many searches at once.

    All lengths from a group of starting places spread together, road by road, until none gets shorter. Places close
    to each other reach the same roads at about the same time, so a group costs little more than one search.
    """

    FAR = np.int64(1) << 61

    def __init__(self, src: np.ndarray, dst: np.ndarray, length: np.ndarray, other_nodes: np.ndarray):
        self.nodes = np.unique(np.concatenate([src, dst, other_nodes]))
        order = np.argsort(dst, kind="stable")
        self.src, self.length = np.searchsorted(self.nodes, src[order]), length[order]
        self.first = np.searchsorted(dst[order], np.append(self.nodes, np.iinfo(np.int64).max))  # roads into each node
        out = np.argsort(self.src, kind="stable")
        self.after = np.searchsorted(self.nodes, dst[order])[out]
        self.first_out = np.searchsorted(self.src[out], np.arange(len(self.nodes) + 1))

    @staticmethod
    def _ranges(first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the roads of the nodes `at`, and where those of each node begin."""
        counts = first[at + 1] - first[at]
        begin = np.cumsum(counts) - counts
        return np.arange(counts.sum()) + np.repeat(first[at] - begin, counts), begin

    def lengths(self, starts: list[dict]) -> np.ndarray:
        """Least length to every node (rows) from every group of starts (columns); FAR where there is no way."""
        best = np.full((len(self.nodes), len(starts)), self.FAR)
        for column, group in enumerate(starts):
            best[np.searchsorted(self.nodes, list(group)), column] = [length for length, _ in group.values()]
        # Per node the least length that came since its roads were followed. The nearest nodes go first, so that few
        # lengths are found before a shorter way is known.
        fresh = best.min(axis=1, initial=self.FAR)
        width = int(self.length.mean()) if len(self.length) else 0
        while (least := fresh.min(initial=self.FAR)) < self.FAR:
            near = np.flatnonzero(fresh <= least + width)
            fresh[near] = self.FAR
            reached = np.zeros(len(self.nodes), bool)
            reached[self.after[self._ranges(self.first_out, near)[0]]] = True
            nodes = np.flatnonzero(reached)
            if not len(nodes):
                continue
            roads, begin = self._ranges(self.first, nodes)
            shortest = np.minimum.reduceat(best[self.src[roads]] + self.length[roads, None], begin, axis=0)
            shorter = shortest < best[nodes]
            best[nodes] = np.where(shorter, shortest, best[nodes])
            fresh[nodes] = np.minimum(fresh[nodes], np.where(shorter, shortest, self.FAR).min(axis=1))
        return best

    def paths(self, starts: list[dict], goals: list, enough: int | None = None) -> list[dict]:
        """What least_paths finds, for every group of starts and its goals."""
        best = self.lengths(starts)
        return [self._paths(best[:, i], group, ends, enough) for i, (group, ends) in enumerate(zip(starts, goals))]

    def _paths(self, best: np.ndarray, starts: dict, goals: set, enough: int | None) -> dict:
        ends = np.array(sorted(goals), np.int64)
        at = np.minimum(np.searchsorted(self.nodes, ends), len(self.nodes) - 1)
        at = at[(self.nodes[at] == ends) & (best[at] < self.FAR)]
        at = at[np.lexsort((at, best[at]))][:enough]
        # Roads that lie on a shortest way. Only these are followed back from the goals.
        before: dict[int, list[int]] = {}
        todo = at.tolist()
        while todo:
            node = todo.pop()
            if node not in before:
                roads = slice(self.first[node], self.first[node + 1])
                src = self.src[roads]
                before[node] = list(set(src[best[src] + self.length[roads] == best[node]].tolist()))
                todo += before[node]
        paths: dict[int, list] = {}
        for node in sorted(before, key=lambda n: best[n]):
            name = int(self.nodes[node])
            ways = [[*paths[b], name] for b in before[node]]
            if name in starts and starts[name][0] == best[node]:
                ways.append(starts[name][1])
            paths[node] = min(ways)
        return {int(self.nodes[n]): (int(best[n]), paths[n]) for n in at.tolist()}


def _search_parts(searches: DataFrame, roads: DataFrame, places: DataFrame, enough: int | None = None) -> DataFrame:
    """search, goal, length and path for searches inside one part each.

    searches: part, search (a node), starts and goals (null: all gates of the part). roads: part, src, dst and
    length; a row without dst names a gate. A part with many searches is sent to several tasks, neighbours
    together (places: node and its position at).
    """

    def run(asked: pa.Table, around: pa.Table) -> pa.Table:
        road = around.filter(pc.is_valid(around["dst"]))
        gates = set(around.filter(pc.is_null(around["dst"]))["src"].drop_null().to_pylist())
        found = asked.to_pylist()
        starts = [{s["node"]: (s["length"], s["path"]) for s in row["starts"]} for row in found]
        goals = [gates if row["goals"] is None else set(row["goals"]) for row in found]
        graph = Roads(*(road[c].to_numpy() for c in ("src", "dst", "length")),
                      np.array([node for group in starts for node in group], np.int64))
        rows = [{"search": row["search"], "goal": goal, "length": length, "path": path}
                for row, paths in zip(found, graph.paths(starts, goals, enough)) for goal, (length, path) in paths.items()]
        return pa.Table.from_pylist(rows, _FOUND)

    searches = cut_lineage(searches)
    near = Window.partitionBy("part").orderBy("at", "search")
    dealt = searches.join(searches.select("part", "search").join(
        places.select(F.col("node").alias("search"), "at"), "search", "left").select(
        "part", "search", F.floor((F.row_number().over(near) - 1) / SEARCHES_PER_TASK).alias("block")), ["part", "search"])
    blocks = dealt.groupBy(F.col("part").alias("in_part"), F.col("block").alias("in_block")).agg(F.count(F.lit(1)))
    # A fixed number of tasks: the rows are few but take long, so they must not be merged by their size.
    tasks = min(max(blocks.count(), 1), MAX_TASKS)
    left = dealt.repartition(tasks, "part", "block").groupBy("part", "block")
    around = blocks.join(roads, F.col("in_part") == F.col("part"), "left").select("in_part", "in_block", "src", "dst", "length")
    right = around.repartition(tasks, "in_part", "in_block").groupBy("in_part", "in_block")
    return left.cogroup(right).applyInArrow(run, "search bigint, goal bigint, length bigint, path array<bigint>")


def _curve_position(nodes: DataFrame) -> DataFrame:
    """node and its position on a curve through the plane that keeps neighbours together (interleaved bits)."""
    box = nodes.agg(F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat")).first()

    def scaled(c: str, low: float | None, high: float | None) -> Column:
        wide = (high or 0.0) - (low or 0.0)
        return F.floor((F.col(c) - low) / wide * ((1 << _CURVE_BITS) - 1)).cast("long") if wide else F.lit(0).cast("long")

    at = F.lit(0).cast("long")
    for bit in range(_CURVE_BITS):
        for side, c in enumerate(("x", "y")):
            at = at + F.shiftleft(F.shiftright(c, bit).bitwiseAND(1), 2 * bit + side)
    return nodes.select(F.col("node_id").alias("node"), scaled("lon", box[0], box[1]).alias("x"),
                        scaled("lat", box[2], box[3]).alias("y")).groupBy("node").agg(F.min(at).alias("at"))


def _with_part(df: DataFrame, parts: DataFrame, node: str, out: str = "part") -> DataFrame:
    """Adds the part of a node. Nodes without a known place are dealt by their id to parts of their own."""
    known = parts.select(F.col("node").alias(node), F.col("part").alias("_part"))
    return df.join(known, node, "left").withColumn(
        out, F.coalesce("_part", -1 - F.pmod(F.xxhash64(node), F.lit(1000)))).drop("_part")


def _from_node(nodes: DataFrame) -> DataFrame:
    """Searches (part, node) from single nodes to all gates of their part."""
    start = F.array(F.struct("node", F.lit(0).cast("long").alias("length"), F.array("node").alias("path")))
    return nodes.select("part", F.col("node").alias("search"), start.cast(_START).alias("starts"),
                        F.lit(None).cast("array<bigint>").alias("goals"))


def _reach_gates(want: DataFrame, origins: DataFrame, inner: DataFrame, cross: DataFrame, places: DataFrame) -> DataFrame:
    """origin, node, length and path: how the searched origins come into other parts, by the roads between parts."""
    none = F.lit(None).cast("long")
    exits = cross.select(F.col("src_part").alias("part"), "src", none.alias("dst"), none.alias("length")).distinct()
    entries = cross.select(F.col("dst_part").alias("part"), F.col("dst").alias("src"), none.alias("dst"),
                           none.alias("length")).distinct()
    sources = entries.select("part", F.col("src").alias("node")).union(origins.select("part", "node")).distinct()
    ways = cut_lineage(_search_parts(_from_node(sources), inner.unionByName(exits), places))
    roads = cross.select(F.col("src").alias("gate"), F.col("dst").alias("search"), F.col("length").alias("road"))
    hops = cut_lineage(roads.join(ways, "search").select(
        "gate", F.col("goal").alias("next"), (F.col("road") + F.col("length")).alias("more"), F.col("path").alias("then")))

    # From the gates nearest to a destination follows how long a path to it can be at most.
    backwards = inner.select("part", F.col("dst").alias("src"), F.col("src").alias("dst"), "length").unionByName(entries)
    goals = want.select("part", F.col("dest_node").alias("node")).distinct()
    near = _search_parts(_from_node(goals), backwards, places, NEAR_GATES)
    ends = cut_lineage(near.select(F.col("search").alias("dest_node"), F.col("goal").alias("search"), "length").join(
        roads, "search").groupBy("dest_node", "gate").agg(F.min(F.col("length") + F.col("road")).alias("rest")))

    reached = cut_lineage(ways.join(origins.select(F.col("node").alias("search")), "search").select(
        F.col("search").alias("origin"), F.col("goal").alias("gate"), F.struct("length", "path").alias("best")))
    frontier = reached
    while not frontier.isEmpty():
        further = frontier.join(hops, "gate").select("origin", F.col("next").alias("gate"), F.struct(
            (F.col("best.length") + F.col("more")).alias("length"), F.concat("best.path", "then").alias("path")).alias("best"))
        both = reached.select("origin", "gate", "best", F.col("best").alias("old")).unionByName(
            further, allowMissingColumns=True)
        merged = cut_lineage(both.groupBy("origin", "gate").agg(F.min("best").alias("best"), F.min("old").alias("old")))
        reached = merged.drop("old")
        known = want.join(ends, "dest_node").join(reached, ["origin", "gate"]).groupBy("origin", "dest_node").agg(
            F.min(F.col("best.length") + F.col("rest")).alias("most"))
        limits = want.join(known, ["origin", "dest_node"], "left").groupBy("origin").agg(
            F.when(F.count("most") == F.count(F.lit(1)), F.max("most")).alias("limit"))
        useful = F.col("limit").isNull() | (F.col("best.length") <= F.col("limit"))
        frontier = cut_lineage(merged.where(F.col("old").isNull() | (F.col("best") != F.col("old"))).join(limits, "origin")
                               .where(useful).select("origin", "gate", "best"))
    into = cross.select(F.col("src").alias("gate"), F.col("dst").alias("node"), F.col("dst_part").alias("part"), "length")
    arrivals = reached.join(into, "gate").where("node != origin")  # a way back to the start is no use
    return arrivals.join(want.select("origin", "part").distinct(), ["origin", "part"]).groupBy(
        "origin", "part", "node").agg(F.min(F.struct((F.col("best.length") + F.col("length")).alias("length"), F.concat(
            "best.path", F.array("node")).alias("path"))).alias("b")).select("origin", "part", "node", "b.length", "b.path")


def route_pairs(pairs: DataFrame, nodes: DataFrame, edges: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """origin_node, dest_node, route_m, n_nodes and path: the shortest directed route of each distinct pair.

    Of equally long routes the one with the smallest sequence of node ids counts. Same node at both ends, or no
    path: nulls. Pairs with a null end are left out. Roads count as a micrometre long at least; those without a
    length or an end are no roads.
    """
    distinct = pairs.select("origin_node", "dest_node").where("origin_node is not null and dest_node is not null").distinct()
    placed = _curve_position(nodes.where("node_id is not null and lon is not null and lat is not null"))
    parts = cut_lineage(bucketed(placed, "at", placed, part_nodes).select("node", "at", F.col("_bucket").alias("part")))
    length = F.greatest(F.round(F.col("length_m") * UNITS_PER_M).cast("long"), F.lit(1).cast("long"))
    streets = shortest_edges(edges.where("src is not null and dst is not null and length_m is not null"))
    streets = _with_part(streets.select("src", "dst", length.alias("length")), parts, "src", "src_part")
    streets = cut_lineage(_with_part(streets, parts, "dst", "dst_part"))
    inner = streets.where("src_part = dst_part").select(F.col("src_part").alias("part"), "src", "dst", "length")
    cross = streets.where("src_part != dst_part")

    want = cut_lineage(_with_part(distinct.where("origin_node != dest_node"), parts, "dest_node").withColumnRenamed(
        "origin_node", "origin"))
    origins = _with_part(want.select(F.col("origin").alias("node")).distinct(), parts, "node")
    starts = origins.select(F.col("node").alias("origin"), "part", "node", F.lit(0).cast("long").alias("length"),
                            F.array("node").alias("path"))
    if not cross.isEmpty():
        starts = starts.unionByName(_reach_gates(want, origins, inner, cross, parts))
    starts = starts.groupBy("origin", "part").agg(F.collect_list(F.struct("node", "length", "path")).alias("starts"))
    searches = want.groupBy("origin", "part").agg(F.collect_list("dest_node").alias("goals")).join(starts, ["origin", "part"])
    found = _search_parts(searches.select("part", F.col("origin").alias("search"), "starts", "goals"), inner, parts)
    return distinct.join(found.select(
        F.col("search").alias("origin_node"), F.col("goal").alias("dest_node"), (F.col("length") / UNITS_PER_M).alias("route_m"),
        F.size("path").alias("n_nodes"), "path"), ["origin_node", "dest_node"], "left")
