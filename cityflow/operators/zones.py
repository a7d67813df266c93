"""Zone file loading, point-in-zone assignment and zone-level traits.

Zones are a small dimension (tens to thousands of rectangles). Points are
assigned through a grid-cell index: every cell touched by a zone lists the
candidate zones sorted by id, the point side computes its cell and does an
equi-join (broadcast when the index is small), then the first candidate that
contains the point wins. No nested-loop join and no shuffle of the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.config import EARTH_RADIUS_KM
from cityflow.functions.geo import haversine_km
from cityflow.functions.text import strip, to_int, to_number
from cityflow.session import bounded_broadcast

ZONE_CELL_DEG = 0.01
OUT_OF_BOUNDS_NAME = "Out-of-bounds"

ZONE_CATALOG_COLUMNS = ["zone_id", "zone_name", "lon_min", "lon_max", "lat_min", "lat_max",
                        "centroid_lon", "centroid_lat"]


def load_zones(zone_rows: DataFrame) -> DataFrame:
    """Clean rectangles from the zone file rows (all fields text).

    A line is used when zone_id is an integer and the four bounds are numbers
    (after trimming); headers, short and non-numeric lines are skipped. Swapped
    bounds are reordered, names trimmed, the centroid is the midpoint. When a
    zone id repeats, the lowest line number wins. Keeps line_no for file order.
    """
    z = zone_rows.select(
        "line_no",
        to_int("zone_id").alias("zone_id"),
        strip("zone_name").alias("zone_name"),
        to_number("lon_min").alias("a_lon"), to_number("lon_max").alias("b_lon"),
        to_number("lat_min").alias("a_lat"), to_number("lat_max").alias("b_lat"),
    ).where(F.col("zone_id").isNotNull() & F.col("a_lon").isNotNull() & F.col("b_lon").isNotNull()
            & F.col("a_lat").isNotNull() & F.col("b_lat").isNotNull())
    first = Window.partitionBy("zone_id").orderBy("line_no")
    z = z.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    return z.select(
        "line_no", "zone_id", "zone_name",
        F.least("a_lon", "b_lon").alias("lon_min"), F.greatest("a_lon", "b_lon").alias("lon_max"),
        F.least("a_lat", "b_lat").alias("lat_min"), F.greatest("a_lat", "b_lat").alias("lat_max"),
    ).withColumn("centroid_lon", (F.col("lon_min") + F.col("lon_max")) / 2) \
     .withColumn("centroid_lat", (F.col("lat_min") + F.col("lat_max")) / 2)


def zone_catalog(zone_rows: DataFrame) -> DataFrame:
    """One clean row per zone (the zone_catalog columns)."""
    return load_zones(zone_rows).select(*ZONE_CATALOG_COLUMNS)


def zone_index(zones: DataFrame, cell_deg: float = ZONE_CELL_DEG) -> DataFrame:
    """Grid-cell index: (cx, cy) -> candidate zones sorted by zone_id."""
    c = F.lit(cell_deg)
    z = zones.select(
        F.struct("zone_id", "zone_name", "lon_min", "lon_max", "lat_min", "lat_max",
                 "centroid_lon", "centroid_lat").alias("zone"),
        F.floor(F.col("lon_min") / c).alias("x0"), F.floor(F.col("lon_max") / c).alias("x1"),
        F.floor(F.col("lat_min") / c).alias("y0"), F.floor(F.col("lat_max") / c).alias("y1"),
    )
    z = z.withColumn("cx", F.explode(F.sequence("x0", "x1"))).withColumn("cy", F.explode(F.sequence("y0", "y1")))
    return z.groupBy("cx", "cy").agg(F.array_sort(F.collect_list("zone")).alias("candidates"))


def _probe(df: DataFrame, index: DataFrame, lon: str, lat: str, cell_deg: float) -> DataFrame:
    c = F.lit(cell_deg)
    p = df.withColumn("_cx", F.floor(F.col(lon) / c)).withColumn("_cy", F.floor(F.col(lat) / c))
    idx = bounded_broadcast(index.withColumnRenamed("cx", "_cx").withColumnRenamed("cy", "_cy"))
    return p.join(idx, ["_cx", "_cy"], "left").drop("_cx", "_cy")


def _contains(z, lon, lat, strict: bool = False):
    if strict:
        return (lon > z["lon_min"]) & (lon < z["lon_max"]) & (lat > z["lat_min"]) & (lat < z["lat_max"])
    return (lon >= z["lon_min"]) & (lon <= z["lon_max"]) & (lat >= z["lat_min"]) & (lat <= z["lat_max"])


def assign_zone(df: DataFrame, index: DataFrame, lon: str = "lon", lat: str = "lat", prefix: str = "",
                out_of_bounds: bool = False, cell_deg: float = ZONE_CELL_DEG) -> DataFrame:
    """Tag each row with the lowest-id zone containing (lon, lat), edges inclusive.

    Adds {prefix}zone_id, {prefix}zone_name, {prefix}centroid_lon, {prefix}centroid_lat.
    A miss gives nulls, or zone 0 named 'Out-of-bounds' when out_of_bounds=True.
    """
    lon_c, lat_c = F.col(lon), F.col(lat)
    j = _probe(df, index, lon, lat, cell_deg)
    hit = F.get(F.filter("candidates", lambda z: _contains(z, lon_c, lat_c)), 0)
    j = j.withColumn("_hit", hit).drop("candidates")
    zid = F.col("_hit.zone_id")
    name = F.col("_hit.zone_name")
    if out_of_bounds:
        zid = F.coalesce(zid, F.lit(0))
        name = F.coalesce(name, F.lit(OUT_OF_BOUNDS_NAME))
    return j.withColumn(f"{prefix}zone_id", zid).withColumn(f"{prefix}zone_name", name) \
            .withColumn(f"{prefix}centroid_lon", F.col("_hit.centroid_lon")) \
            .withColumn(f"{prefix}centroid_lat", F.col("_hit.centroid_lat")).drop("_hit")


def containing_zones(df: DataFrame, index: DataFrame, lon: str, lat: str, miss_id: int = -1,
                     cell_deg: float = ZONE_CELL_DEG) -> DataFrame:
    """One row per (input row, zone containing the point), overlaps included; a miss gets zone miss_id."""
    lon_c, lat_c = F.col(lon), F.col(lat)
    j = _probe(df, index, lon, lat, cell_deg)
    ids = F.transform(F.filter("candidates", lambda z: _contains(z, lon_c, lat_c)), lambda z: z["zone_id"])
    ids = F.when(F.size(F.coalesce(ids, F.array())) > 0, ids).otherwise(F.array(F.lit(miss_id)))
    return j.withColumn("zone_id", F.explode(ids)).drop("candidates")


def zone_proximity(zones: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every other zone ranked by centroid distance; ties keep file order (line_no)."""
    a = zones.select(F.col("zone_id"), F.col("centroid_lon").alias("a_lon"), F.col("centroid_lat").alias("a_lat"),
                     F.lit(1).alias("_city"))
    b = zones.select(F.col("zone_id").alias("other_zone_id"), F.col("line_no").alias("other_line"),
                     F.col("centroid_lon").alias("b_lon"), F.col("centroid_lat").alias("b_lat"),
                     F.lit(1).alias("_city"))
    # zones pair up within their city: a dimension-sized self-join
    pairs = a.join(F.broadcast(b), "_city").where(F.col("zone_id") != F.col("other_zone_id"))
    pairs = pairs.withColumn("distance_km", haversine_km("a_lon", "a_lat", "b_lon", "b_lat", radius_km))
    w = Window.partitionBy("zone_id").orderBy("distance_km", "other_line")
    return pairs.withColumn("rank", F.row_number().over(w)) \
                .select("zone_id", "other_zone_id", "distance_km", "rank")


def zone_attributes(zones: DataFrame, zone_facts: DataFrame) -> DataFrame:
    """Type class and one-hots, area, population with median fill, density per zone."""
    z = zones.select("zone_id", "lon_min", "lon_max", "lat_min", "lat_max")
    ztype = F.when(F.col("zone_id") <= 5, "commercial").when(F.col("zone_id") <= 10, "residential") \
             .otherwise("transit_hub")
    dlon = (F.col("lon_max") - F.col("lon_min")) * 111.32 * F.cos(F.radians((F.col("lat_min") + F.col("lat_max")) / 2))
    dlat = (F.col("lat_max") - F.col("lat_min")) * 111.32
    facts = zone_facts.select("zone_id", F.col("population").cast("double").alias("population"))
    # median of the known populations (mean of the two middle values when even)
    med = facts.where(F.col("population").isNotNull()) \
               .agg(F.median("population").alias("_median"), F.lit(1).alias("_k"))
    out = z.join(facts, "zone_id", "left").withColumn("_k", F.lit(1)).join(F.broadcast(med), "_k", "left")
    out = out.withColumn("zone_type", ztype) \
             .withColumn("area_km2", F.greatest(dlon * dlat, F.lit(0.01))) \
             .withColumn("population", F.coalesce("population", "_median"))
    return out.select(
        "zone_id", "zone_type",
        (F.col("zone_type") == "commercial").cast("int").alias("zone_type_commercial"),
        (F.col("zone_type") == "residential").cast("int").alias("zone_type_residential"),
        (F.col("zone_type") == "transit_hub").cast("int").alias("zone_type_transit_hub"),
        "area_km2", "population", (F.col("population") / F.col("area_km2")).alias("density"),
    )


def zone_attractiveness(zones: DataFrame, attributes: DataFrame, places: DataFrame,
                        cell_deg: float = ZONE_CELL_DEG) -> DataFrame:
    """Places strictly inside each zone and score = 0.30 x population + 3 x places."""
    index = zone_index(zones, cell_deg)
    p = places.select("place_id", "lon", "lat")
    lon_c, lat_c = F.col("lon"), F.col("lat")
    j = _probe(p, index, "lon", "lat", cell_deg)
    ids = F.transform(F.filter("candidates", lambda z: _contains(z, lon_c, lat_c, strict=True)),
                      lambda z: z["zone_id"])
    hits = j.select(F.explode(ids).alias("zone_id")).groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_places"))
    out = attributes.select("zone_id", "population").join(hits, "zone_id", "left") \
                    .withColumn("n_places", F.coalesce("n_places", F.lit(0)).cast("bigint"))
    return out.select("zone_id", "n_places",
                      (F.lit(0.30) * F.col("population") + F.lit(3.0) * F.col("n_places")).alias("score"))


def zone_extent(zones: DataFrame) -> DataFrame:
    """Bounding box of all zones."""
    return zones.agg(F.min("lon_min").alias("min_lon"), F.max("lon_max").alias("max_lon"),
                     F.min("lat_min").alias("min_lat"), F.max("lat_max").alias("max_lat"))
