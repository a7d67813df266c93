"""Shortest paths against plain relaxation, with the graph whole and in many parts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityflow.operators.routing import Roads, least_paths, route_pairs
from cityflow.plans import city

EDGES = "src long, dst long, edge_key int, length_m double, geometry array<array<double>>"
NODES = "node_id long, lon double, lat double"
PAIRS = "origin_node long, dest_node long"


def _all_paths(edges, origin):
    """(length in whole micrometres, path) of every node in reach, by relaxing all edges until nothing changes."""
    best = {origin: (0, [origin])}
    changed = True
    while changed:
        changed = False
        for src, dst, _, metres, _ in edges:
            if src in best:
                way = (best[src][0] + max(round(metres * 1e6), 1), [*best[src][1], dst])
                if dst not in best or way < best[dst]:
                    best[dst], changed = way, True
    return best


def test_equal_lengths_take_the_smallest_sequence():
    ways = {1: [(3, 1), (2, 1)], 2: [(4, 1)], 3: [(4, 1)]}
    assert least_paths(ways, {1: (0, [1])}, {4}) == {4: (2, [1, 2, 4])}
    assert least_paths(ways, {2: (5, [9, 2]), 3: (5, [8, 3])}, {4, 7}) == {4: (6, [8, 3, 4])}


def test_searches_in_a_group_find_what_single_ones_find():
    rng = random.Random(5)
    for _ in range(300):
        n = rng.randint(2, 12)
        roads = [(rng.randrange(n), rng.randrange(n), rng.randint(1, 3)) for _ in range(rng.randint(0, 40))]
        ways = {a: [(dst, length) for src, dst, length in roads if src == a] for a in range(n)}
        starts = [{s: (rng.randint(0, 3), [99, s]) for s in rng.sample(range(n), rng.randint(1, 2))} for _ in range(3)]
        goals = [set(rng.sample(range(n + 2), rng.randint(1, n))) for _ in starts]
        graph = Roads(*np.array(roads, np.int64).reshape(-1, 3).T, np.arange(n))
        for enough in (None, 2):
            assert graph.paths(starts, goals, enough) == [least_paths(ways, s, g, enough) for s, g in zip(starts, goals)]


@pytest.mark.parametrize("part_nodes", [20, 1000])
def test_routes_on_a_street_grid(spark, part_nodes):
    # a made-up town: blocks of few different lengths give many ties, a third of the streets are one-way
    rng = random.Random(5)
    ids = rng.sample(range(1000), 81)
    nodes = [(ids[9 * x + y], x / 100, y / 100) for x in range(9) for y in range(9)] + [(2000, None, None), (ids[0], 0.0, 0.0)]
    edges = []
    for x in range(9):
        for y in range(9):
            for u, v in ((x + 1, y), (x, y + 1)):
                if u < 9 and v < 9:
                    ends = [ids[9 * x + y], ids[9 * u + v]]
                    rng.shuffle(ends)
                    edges.append((*ends, 0, rng.choice([0.1, 0.2, 0.3]), None))
                    if rng.random() < 0.67:
                        edges.append((*ends[::-1], 0, rng.choice([0.1, 0.2, 0.3]), None))
    edges += [(ids[3], 2000, 0, 1.5, None), (2000, ids[70], 0, 0.0, None), (ids[5], ids[6], 7, 0.1, None), (3000, ids[1], 0, 1.0, None)]
    ends = [*ids, 2000, 3000, 4000]
    pairs = [(rng.choice(ends), rng.choice(ends)) for _ in range(300)] + [(ids[0], 4000), (3000, ids[9]), (None, 1), (1, None), (ids[2], ids[2])]
    got = route_pairs(spark.createDataFrame(pairs, PAIRS), spark.createDataFrame(nodes, NODES),
                      spark.createDataFrame(edges, EDGES), part_nodes).collect()
    assert sorted((r["origin_node"], r["dest_node"]) for r in got) == sorted({p for p in pairs if None not in p})
    known = {o: _all_paths(edges, o) for o in {r["origin_node"] for r in got}}
    for r in got:
        length, path = known[r["origin_node"]].get(r["dest_node"], (0, None))
        if r["origin_node"] == r["dest_node"] or path is None:
            assert (r["route_m"], r["n_nodes"], r["path"]) == (None, None, None)
        else:
            assert (r["route_m"], r["n_nodes"], r["path"]) == (length / 1e6, len(path), path)


def test_parts_do_not_change_routes(spark, sf0001):
    m = city.CityModel(spark, sf0001)
    whole = route_pairs(m.trip_nodes, m.nodes, m.edges)
    parts = route_pairs(m.trip_nodes, m.nodes, m.edges, part_nodes=100)
    assert whole.where(F.col("path").isNotNull()).count() > 20
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))


def test_no_pairs_and_no_roads(spark):
    nodes, edges = spark.createDataFrame([], NODES), spark.createDataFrame([], EDGES)
    assert route_pairs(spark.createDataFrame([], PAIRS), nodes, edges).collect() == []
    assert [tuple(r) for r in route_pairs(spark.createDataFrame([(1, 2)], PAIRS), nodes, edges).collect()] == [(1, 2, None, None, None)]
