"""Taximeter trips: plausibility filter, projection onto synthetic city coordinates, grid cells, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.config import METERED_BOX, METERED_GRID, Box
from cityflow.functions.geo import destination_point
from cityflow.operators.stats import interpolated_quantiles
from cityflow.session import cut_lineage

KM_PER_MILE = 1.60934
METERED_COLUMNS = ["pickup_at", "dropoff_at", "trip_distance", "fare_amount", "passenger_count", "pu_location_id",
                   "do_location_id"]
ETL_COLUMNS = ["pickup_at", "dropoff_at", "trip_km", "fare_amount", "duration_s", "pickup_lon", "pickup_lat",
               "dropoff_lon", "dropoff_lat", "grid_cell", "hour", "day_of_week"]


def plausible_trips(metered: DataFrame, min_miles: float = 0.1, min_fare: float = 2.5, min_s: int = 60,
                    max_s: int = 10_800, max_kmh: float = 100.0) -> DataFrame:
    """Trips with plausible distance, fare, duration and speed, plus trip_km, duration_s and speed_kmh."""
    dur = (F.unix_seconds("dropoff_at") - F.unix_seconds("pickup_at")).cast("bigint")
    x = metered.select(*METERED_COLUMNS, (F.col("trip_distance") * KM_PER_MILE).alias("trip_km"),
                       dur.alias("duration_s"))
    x = x.withColumn("speed_kmh", F.try_divide(F.col("trip_km"), F.col("duration_s") / 3600.0))
    return x.where((F.col("trip_distance") > min_miles) & (F.col("fare_amount") > min_fare)
                   & F.col("duration_s").between(min_s, max_s) & (F.col("speed_kmh") <= max_kmh))


def _unit_hash(seed: int, *cols) -> F.Column:
    """Deterministic value in [0, 1) from the row's own values."""
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))


def project_trips(plausible: DataFrame, box: Box = METERED_BOX, grid: int = METERED_GRID,
                  slope: float = 0.3, intercept: float = 35.88, drop_lon=(-7.75, -7.45)) -> DataFrame:
    """Pickup in the location id's grid cell, dropoff at trip_km along a bearing; land mask; grid cell label.

    Jitter and bearing are hashed from the row's values, so reruns give the same coordinates.
    """
    w, h = box.lon_span / grid, box.lat_span / grid
    pid = F.col("pu_location_id")
    cx, cy = F.pmod(pid, F.lit(grid)), F.pmod(F.floor(pid / grid), F.lit(grid))
    keys = [F.col(c) for c in METERED_COLUMNS]
    ux = F.lit(0.001) + F.lit(0.998) * _unit_hash(11, *keys)
    uy = F.lit(0.001) + F.lit(0.998) * _unit_hash(23, *keys)
    bearing = F.lit(360.0) * _unit_hash(37, *keys)
    x = plausible.withColumn("pickup_lon", F.lit(box.lon_min) + (cx + ux) * F.lit(w)) \
                 .withColumn("pickup_lat", F.lit(box.lat_min) + (cy + uy) * F.lit(h))
    dlon, dlat = destination_point("pickup_lon", "pickup_lat", bearing, F.col("trip_km"))
    x = x.withColumn("dropoff_lon", dlon).withColumn("dropoff_lat", dlat)

    def land(lon, lat):
        return F.col(lat) < F.lit(slope) * F.col(lon) + F.lit(intercept)

    x = x.where(land("pickup_lon", "pickup_lat") & land("dropoff_lon", "dropoff_lat")
                & F.col("dropoff_lon").between(drop_lon[0], drop_lon[1]))
    gx = F.floor((F.col("pickup_lon") - box.lon_min) / w).cast("int")
    gy = F.floor((F.col("pickup_lat") - box.lat_min) / h).cast("int")
    return x.withColumn("grid_cell", F.concat_ws("_", gx.cast("string"), gy.cast("string"))) \
            .withColumn("hour", F.hour("pickup_at")).withColumn("day_of_week", F.dayofweek("pickup_at")) \
            .select(*ETL_COLUMNS)


def cell_demand(projected: DataFrame) -> DataFrame:
    """Trip count, mean km and mean fare per pickup cell, hour and weekday."""
    return projected.groupBy("grid_cell", "hour", "day_of_week").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_trips"), F.avg("trip_km").alias("mean_km"),
        F.avg("fare_amount").alias("mean_fare"))


QUANTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p99": 0.99}


def distribution(df: DataFrame, metric: str, bins: int = 20) -> DataFrame:
    """n, mean, interpolated quantiles, min, max and an equal-width histogram of one column."""
    v = df.select(F.col(metric).cast("double").alias("v")).where(F.col("v").isNotNull())
    basic = v.agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.min("v").alias("min"),
                  F.max("v").alias("max"), F.lit(1).alias("_k"))
    q = interpolated_quantiles(v, "v", QUANTILES).withColumn("_k", F.lit(1))
    width = (F.col("max") - F.col("min")) / bins
    b = v.withColumn("_k", F.lit(1)).join(F.broadcast(basic.select("_k", "min", "max")), "_k")
    b = b.select(F.when(width > 0, F.least(F.floor((F.col("v") - F.col("min")) / width), F.lit(bins - 1)))
                 .otherwise(F.lit(0)).cast("int").alias("bin"))
    counts = b.groupBy("bin").agg(F.count(F.lit(1)).alias("c"))
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    hist = all_bins.join(counts, "bin", "left").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("bin", F.coalesce("c", F.lit(0)).alias("c")))),
                    lambda s: s["c"].cast("bigint")).alias("histogram")).withColumn("_k", F.lit(1))
    out = basic.join(q, "_k").join(hist, "_k")
    return out.select(F.lit(metric).alias("metric"), F.col("n").cast("bigint"), "mean", *QUANTILES.keys(),
                      "min", "max", "histogram")


def trip_distribution(plausible: DataFrame) -> DataFrame:
    """Distribution rows for trip_km, fare_amount and duration_s."""
    metrics = ("trip_km", "fare_amount", "duration_s")
    p = cut_lineage(plausible.select(*metrics))
    out = None
    for m in metrics:
        d = distribution(p, m)
        out = d if out is None else out.unionByName(d)
    return out


def fare_quantiles(plausible: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup location: exact trip count and approximate fare p50, p90, p99 (mergeable sketch)."""
    q = plausible.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("pu_location_id", F.col("n_trips").cast("bigint"), F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
