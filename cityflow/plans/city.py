"""Zone traits, districts, the road graph and routed trip estimates: queries over (spark, data_dir)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import analytics as an
from cityflow.operators import roads as rd
from cityflow.operators import trips as tp
from cityflow.operators import zones as zn
from cityflow.operators.districts import assign_district as _assign_district
from cityflow.operators.routing import route_pairs
from cityflow.plans.history import TripHistory
from cityflow.session import cut_lineage


class CityModel:
    """Curated trips plus the city's dimensions (zones, facts, places, districts, roads)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.history = TripHistory(spark, data_dir)
        self.tables = self.history.tables
        self.spark = spark

    @property
    def zones(self) -> DataFrame:
        return self.history.zones

    @property
    def curated(self) -> DataFrame:
        return self.history.curated

    @cached_property
    def attributes(self) -> DataFrame:
        return zn.zone_attributes(self.zones, self.tables("zone_facts"))

    @cached_property
    def attractiveness(self) -> DataFrame:
        return zn.zone_attractiveness(self.zones, self.attributes, self.tables("places"))

    @cached_property
    def nodes(self) -> DataFrame:
        return self.tables("road_nodes")

    @cached_property
    def edges(self) -> DataFrame:
        return self.tables("road_edges")

    @cached_property
    def trips(self) -> DataFrame:
        """Curated trips with straight km, inbound flag and both ends snapped to road nodes.

        One lineage; it is checkpointed because routes, estimates and the routed
        table all read it.
        """
        c = tp.with_trip_km(self.history.curated_full.drop("pts"))
        c = c.withColumn("inbound", tp.inbound_column())
        c = rd.snap_to_nodes(c, self.nodes, "origin_lon", "origin_lat", prefix="origin_")
        c = rd.snap_to_nodes(c, self.nodes, "dest_lon", "dest_lat", prefix="dest_")
        return cut_lineage(c)

    @cached_property
    def snapped(self) -> DataFrame:
        """(trip_id, end, node_id, snap_m) for both ends of every curated trip."""
        e = F.explode(F.array(
            F.struct(F.lit("origin").alias("end"), F.col("origin_node_id").alias("node_id"),
                     F.col("origin_snap_m").alias("snap_m")),
            F.struct(F.lit("dest").alias("end"), F.col("dest_node_id").alias("node_id"),
                     F.col("dest_snap_m").alias("snap_m"))))
        return self.trips.select("trip_id", e.alias("e")).select("trip_id", "e.*")

    @cached_property
    def trip_nodes(self) -> DataFrame:
        return self.trips.select("trip_id", F.col("origin_node_id").alias("origin_node"),
                                 F.col("dest_node_id").alias("dest_node"))

    @cached_property
    def pair_routes(self) -> DataFrame:
        """Shortest route per distinct (origin node, dest node); checkpointed as three branches read it."""
        return cut_lineage(route_pairs(self.trip_nodes, self.nodes, self.edges))

    @cached_property
    def routes(self) -> DataFrame:
        """One route row per trip (nulls when same node or no path)."""
        return self.trip_nodes.join(self.pair_routes, ["origin_node", "dest_node"], "left") \
                   .select("trip_id", "origin_node", "dest_node", "route_m", "n_nodes", "path")

    def driven(self, routes: DataFrame) -> DataFrame:
        """Trips with what is known of the route between their ends, and with distance, duration and fare."""
        t = self.trips.withColumnsRenamed({"origin_node_id": "origin_node", "dest_node_id": "dest_node"})
        return tp.with_fare(tp.with_duration(t.join(routes, ["origin_node", "dest_node"], "left")))

    @cached_property
    def estimates(self) -> DataFrame:
        return self.driven(self.pair_routes.select("origin_node", "dest_node", "route_m"))


def zone_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityModel(spark, data_dir).attributes


def zone_attractiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityModel(spark, data_dir).attractiveness


def gravity_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    m = CityModel(spark, data_dir)
    beta = an.distance_decay_fit(m.curated)
    return an.gravity_shares(m.zones, m.attributes, m.attractiveness, beta)


def assign_district(spark: SparkSession, data_dir: str) -> DataFrame:
    m = CityModel(spark, data_dir)
    pts = m.curated.select("trip_id", "origin_lon", "origin_lat")
    return _assign_district(pts, m.tables("district_shapes"), "origin_lon", "origin_lat") \
        .select("trip_id", "district_id", "method")


def road_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    m = CityModel(spark, data_dir)
    return rd.node_extent(m.nodes).select(F.lit("road_nodes").alias("source"), "*") \
        .unionByName(zn.zone_extent(m.zones).select(F.lit("zones").alias("source"), "*"))


def snap_to_road_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityModel(spark, data_dir).snapped


def shortest_path_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityModel(spark, data_dir).routes


def route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    m = CityModel(spark, data_dir)
    g = rd.route_geometry(m.pair_routes, m.nodes, m.edges)
    return m.trip_nodes.join(g, ["origin_node", "dest_node"]).select("trip_id", "geometry", "n_segments")


def estimate_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityModel(spark, data_dir).estimates.select("trip_id", "km", "routed", "hour", "speed_kmh", "duration_s")


def price_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityModel(spark, data_dir).estimates.select("trip_id", "is_night", "fare")


def road_segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed trips on every road segment by hour of day."""
    m = CityModel(spark, data_dir)
    return rd.segment_load(m.routes.join(m.trips.select("trip_id", "start_time"), "trip_id"), m.edges)


def one_way_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far one-way streets lengthen each trip or cut it off."""
    m = CityModel(spark, data_dir)
    open_ways = route_pairs(m.trip_nodes, m.nodes, rd.both_ways(m.edges)).where("route_m is not null").select(
        "origin_node", "dest_node", F.col("route_m").alias("open_m"))
    both = open_ways.join(m.pair_routes.select("origin_node", "dest_node", "route_m"), ["origin_node", "dest_node"], "left")
    return m.trip_nodes.join(both, ["origin_node", "dest_node"]).select(
        "trip_id", "route_m", "open_m", F.try_divide("route_m", "open_m").alias("detour_factor"),
        F.col("route_m").isNull().alias("cut_off"))


def weekly_taxi_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips, distance, driving time and fares of each taxi, the basis of its commission."""
    return tp.weekly_revenue(CityModel(spark, data_dir).estimates)


def routed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips with snapped nodes, route, geometry, distance, duration and fare (the routing job's table)."""
    m = CityModel(spark, data_dir)
    shapes = rd.route_geometry(m.pair_routes, m.nodes, m.edges).select("origin_node", "dest_node", "geometry")
    return m.driven(m.pair_routes.join(shapes, ["origin_node", "dest_node"], "left")).drop(
        "origin_clamped", "dest_clamped", "hour")


def run_route_matching(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Route every curated trip and overwrite the routed-trip table partitioned by day type."""
    df = routed_trips(spark, data_dir)
    df.write.mode("overwrite").partitionBy("day_type").parquet(out_dir)
    return spark.read.parquet(out_dir).count()


def trip_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail report over the routed trips."""
    from cityflow.operators.quality import check_trips
    return check_trips(routed_trips(spark, data_dir))
