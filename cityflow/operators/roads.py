"""Road graph operators: nearest-node snapping, segment load and route geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geo import haversine_km
from cityflow.operators.nearest import with_nearest_site
from cityflow.session import BROADCAST_MAX_ROWS, bounded_broadcast

SNAP_CELL_DEG = 0.005


def node_extent(nodes: DataFrame) -> DataFrame:
    return nodes.agg(F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
                     F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"))


def snap_to_nodes(points: DataFrame, nodes: DataFrame, lon: str = "lon", lat: str = "lat",
                  cell: float = SNAP_CELL_DEG, prefix: str = "") -> DataFrame:
    """Nearest road node (Euclidean degrees, ties by smallest id) for every point: {prefix}node_id, {prefix}snap_m."""
    sites = nodes.select(F.col("node_id").alias("site_id"), F.col("lon").alias("x"), F.col("lat").alias("y"))
    x = with_nearest_site(points, sites, lon, lat, cell, "_node")
    metres = haversine_km(F.col(lon), F.col(lat), F.col("_node.x"), F.col("_node.y")) * 1000.0
    return x.withColumn(f"{prefix}node_id", F.col("_node.site_id")).withColumn(f"{prefix}snap_m", metres).drop("_node")


def shortest_edges(edges: DataFrame) -> DataFrame:
    """One directed edge per (src, dst): the shortest parallel segment, ties by lowest edge_key."""
    return edges.groupBy("src", "dst").agg(F.min_by(F.struct("edge_key", "length_m", "geometry"),
                                                    F.struct("length_m", "edge_key")).alias("e")) \
                .select("src", "dst", "e.edge_key", "e.length_m", "e.geometry")


def both_ways(edges: DataFrame) -> DataFrame:
    """The road graph as if every street could be driven in both directions."""
    columns = ["src", "dst", "edge_key", "length_m", "geometry"]
    return edges.select(*columns).union(edges.select("dst", "src", "edge_key", "length_m", F.reverse("geometry")))


def segment_load(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Routed trips on every driven segment (src, dst) by the hour of their start, with the segment's length.

    routes: path and start_time; trips without a path are left out.
    """
    n = F.size("path")
    steps = F.arrays_zip(F.slice("path", 1, n - 1).alias("src"), F.slice("path", 2, n - 1).alias("dst"))
    load = routes.where("path is not null").select(F.hour("start_time").alias("hour"), F.inline(steps)) \
                 .groupBy("src", "dst", "hour").agg(F.count(F.lit(1)).alias("n_trips"))
    return load.join(shortest_edges(edges).select("src", "dst", "length_m"), ["src", "dst"]).select(
        "src", "dst", "hour", "n_trips", "length_m")


def route_geometry(routes: DataFrame, nodes: DataFrame, edges: DataFrame, tol: float = 1e-4) -> DataFrame:
    """One line per routed pair: edge shapes chained along the path (reversed when drawn from the far end)."""
    r = routes.where(F.col("path").isNotNull())
    n = F.size("path")
    segs = r.select("origin_node", "dest_node", F.posexplode(F.arrays_zip(
        F.slice("path", 1, n - 1).alias("a"), F.slice("path", 2, n - 1).alias("b"))).alias("i", "s"))
    segs = segs.select("origin_node", "dest_node", "i", F.col("s.a").alias("a"), F.col("s.b").alias("b"))
    e = shortest_edges(edges).select(F.col("src").alias("a"), F.col("dst").alias("b"), "geometry")
    na = nodes.select(F.col("node_id").alias("a"), F.col("lon").alias("a_lon"), F.col("lat").alias("a_lat"))
    nb = nodes.select(F.col("node_id").alias("b"), F.col("lon").alias("b_lon"), F.col("lat").alias("b_lat"))
    j = segs.join(bounded_broadcast(e, BROADCAST_MAX_ROWS), ["a", "b"], "left") \
            .join(bounded_broadcast(na), "a", "left").join(bounded_broadcast(nb), "b", "left")
    first = F.get("geometry", 0)
    near_b = (F.abs(first[0] - F.col("b_lon")) + F.abs(first[1] - F.col("b_lat"))) < tol
    shape = F.when(F.col("geometry").isNull(),
                   F.array(F.array("a_lon", "a_lat"), F.array("b_lon", "b_lat"))) \
             .when(near_b, F.reverse("geometry")).otherwise(F.col("geometry"))
    shape = F.when(F.col("i") > 0, F.slice(shape, 2, F.size(shape))).otherwise(shape)
    g = j.groupBy("origin_node", "dest_node").agg(F.array_sort(F.collect_list(F.struct("i", shape.alias("sh")))).alias("parts"))
    geom = F.flatten(F.transform("parts", lambda p: p["sh"]))
    return g.select("origin_node", "dest_node", geom.alias("geometry")) \
            .join(routes.select("origin_node", "dest_node", "n_nodes"), ["origin_node", "dest_node"]) \
            .select("origin_node", "dest_node", "geometry", F.col("n_nodes").alias("n_segments"))
