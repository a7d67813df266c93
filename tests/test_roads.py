"""Nearest-node snapping and shortest paths against brute force; geometry chaining and districts."""

import math

from pyspark.sql import functions as F

from cityflow.operators import roads as rd
from cityflow.operators.districts import assign_district, district_cover, with_area_centroid
from cityflow.plans import city


def test_snap_matches_brute_force(spark, sf001):
    nodes = spark.read.parquet(f"{sf001}/road_nodes.parquet").collect()
    pts = spark.range(400).select(F.col("id"), (F.lit(-7.80) + F.rand(11) * 0.4).alias("lon"),
                                  (F.lit(33.45) + F.rand(12) * 0.25).alias("lat"))
    got = {r["id"]: r["node_id"] for r in rd.snap_to_nodes(pts, spark.createDataFrame(nodes)).collect()}
    for p in pts.collect():
        best = min(nodes, key=lambda n: ((n["lon"] - p["lon"]) ** 2 + (n["lat"] - p["lat"]) ** 2, n["node_id"]))
        assert got[p["id"]] == best["node_id"]


def test_far_points_find_their_nearest_node(spark):
    import random
    rng = random.Random(8)
    # two towns far apart and one lonely node; points anywhere between and around them
    nodes = [(n, x + rng.random() / 50, y + rng.random() / 50) for n, (x, y) in enumerate([(0, 0), (3, -2)] * 40)] + [(99, 9.0, 9.0)]
    points = [(i, rng.uniform(-30, 30), rng.uniform(-30, 30)) for i in range(200)] + [(200, None, 1.0)]
    got = rd.snap_to_nodes(spark.createDataFrame(points, "id long, lon double, lat double"),
                           spark.createDataFrame(nodes, "node_id long, lon double, lat double")).collect()
    want = {i: min(nodes, key=lambda n: ((n[1] - x) ** 2 + (n[2] - y) ** 2, n[0]))[0] for i, x, y in points[:-1]}
    assert {r["id"]: r["node_id"] for r in got} == {**want, 200: None}


def _bellman_ford(edges, origin):
    dist = {origin: 0.0}
    for _ in range(len(edges)):
        changed = False
        for (a, b), w in edges.items():
            if a in dist and dist[a] + w < dist.get(b, math.inf) - 1e-9:
                dist[b] = dist[a] + w
                changed = True
        if not changed:
            break
    return dist


def test_routes_are_shortest(spark, sf001):
    routes = city.shortest_path_routes(spark, sf001).where(F.col("route_m").isNotNull()).limit(40).collect()
    raw = spark.read.parquet(f"{sf001}/road_edges.parquet").collect()
    edges = {}
    for e in raw:
        k = (e["src"], e["dst"])
        edges[k] = min(edges.get(k, math.inf), e["length_m"])
    for r in routes:
        d = _bellman_ford(edges, r["origin_node"])
        assert math.isclose(r["route_m"], d[r["dest_node"]], rel_tol=1e-9)
        path = r["path"]
        assert path[0] == r["origin_node"] and path[-1] == r["dest_node"] and r["n_nodes"] == len(path)
        assert math.isclose(sum(edges[(a, b)] for a, b in zip(path, path[1:])), r["route_m"], rel_tol=1e-9)


def test_geometry_chains_and_flips(spark):
    nodes = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 2.0, 0.0)], "node_id long, lon double, lat double")
    edges = spark.createDataFrame([(1, 2, 0, 1.0, [[0.0, 0.0], [0.5, 0.1], [1.0, 0.0]]),
                                   (2, 3, 0, 1.0, [[2.0, 0.0], [1.5, 0.1], [1.0, 0.0]]),
                                   (2, 3, 1, 5.0, None)],
                                  "src long, dst long, edge_key int, length_m double, geometry array<array<double>>")
    routes = spark.createDataFrame([(1, 3, 2.0, 3, [1, 2, 3])],
                                   "origin_node long, dest_node long, route_m double, n_nodes int, path array<long>")
    g = rd.route_geometry(routes, nodes, edges).first()
    assert g["geometry"] == [[0.0, 0.0], [0.5, 0.1], [1.0, 0.0], [1.5, 0.1], [2.0, 0.0]]
    assert g["n_segments"] == 3


def test_district_inside_edge_and_nearest(spark):
    # a concave "L" polygon and a square to its right (made-up shapes)
    shapes = spark.createDataFrame([
        (1, "L", [[0.0, 0.0], [2.0, 0.0], [2.0, 1.0], [1.0, 1.0], [1.0, 2.0], [0.0, 2.0], [0.0, 0.0]]),
        (2, "S", [[2.0, 0.0], [3.0, 0.0], [3.0, 1.0], [2.0, 1.0], [2.0, 0.0]])],
        "district_id int, district_name string, ring array<array<double>>")
    pts = spark.createDataFrame([("a", 0.5, 1.5), ("b", 1.5, 1.5), ("c", 2.0, 0.5), ("d", 2.5, 0.5), ("e", 9.0, 0.5)],
                                "trip_id string, lon double, lat double")
    out = {r["trip_id"]: (r["district_id"], r["method"]) for r in assign_district(pts, shapes, "lon", "lat").collect()}
    assert out["a"] == (1, "inside") and out["c"] == (1, "inside") and out["d"] == (2, "inside")
    assert out["e"] == (2, "nearest") and out["b"][1] == "nearest"
    c = {r["district_id"]: (r["cx"], r["cy"]) for r in with_area_centroid(shapes).collect()}
    assert math.isclose(c[2][0], 2.5) and math.isclose(c[2][1], 0.5)


def _inside(ring, x, y):
    """Ray casting, edges included."""
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) <= 1e-12 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        odd ^= (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1
    return odd


def test_districts_match_a_test_of_every_polygon(spark, sf001):
    shapes = spark.read.parquet(f"{sf001}/district_shapes.parquet")
    rings = {r["district_id"]: r["ring"] for r in shapes.collect()}
    centre = {r["district_id"]: (r["cx"], r["cy"]) for r in with_area_centroid(shapes).collect()}
    corners = [tuple(p) for ring in rings.values() for p in ring]
    pts = spark.range(3000).select((F.lit(-7.85) + F.rand(5) * 0.5).alias("lon"), (F.lit(33.35) + F.rand(6) * 0.4).alias("lat"))
    pts = pts.unionByName(spark.createDataFrame(corners, "lon double, lat double"))
    covered = 0
    for r in assign_district(pts, shapes, "lon", "lat").collect():
        x, y = r["lon"], r["lat"]
        inside = sorted(d for d, ring in rings.items() if _inside(ring, x, y))
        want = (inside[0], "inside") if inside else (
            min(centre, key=lambda d: ((centre[d][0] - x) ** 2 + (centre[d][1] - y) ** 2, d)), "nearest")
        assert (r["district_id"], r["method"]) == want, (x, y)
        covered += bool(inside)
    cover = district_cover(shapes).select(F.explode("_districts").alias("d")).select(F.col("d.edges").isNull().alias("inner"))
    assert covered > 400 and cover.where("inner").count() > cover.where("not inner").count()
