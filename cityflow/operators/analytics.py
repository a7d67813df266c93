"""Descriptive analytics over curated trips: flows, calendars, shares, summaries and distance decay."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.config import EARTH_RADIUS_KM, LOCAL_TZ
from cityflow.functions.geo import haversine_km


def _grid(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias(name))


def od_flows(curated: DataFrame) -> DataFrame:
    """Origin x destination trip counts among zoned trips, each pair's share of its origin, intra-zone flag."""
    c = curated.where((F.col("origin_zone_id") > 0) & (F.col("dest_zone_id") > 0)) \
               .groupBy("origin_zone_id", "dest_zone_id").agg(F.count(F.lit(1)).alias("n_trips"))
    tot = F.sum("n_trips").over(Window.partitionBy("origin_zone_id"))
    return c.select("origin_zone_id", "dest_zone_id", F.col("n_trips").cast("bigint"),
                    (F.col("n_trips") / tot).alias("share"),
                    (F.col("origin_zone_id") == F.col("dest_zone_id")).alias("is_intra"))


def weekday_hour_heatmap(curated: DataFrame) -> DataFrame:
    """Trips for all 168 (weekday Sunday=1..7, UTC hour) cells, zero-filled."""
    spark = curated.sparkSession
    c = curated.groupBy(F.dayofweek("start_time").alias("day_of_week"), F.hour("start_time").alias("hour")) \
               .agg(F.count(F.lit(1)).alias("trips"))
    cells = spark.range(168).select((F.col("id") / 24 + 1).cast("int").alias("day_of_week"),
                                    (F.col("id") % 24).cast("int").alias("hour"))
    return cells.join(c, ["day_of_week", "hour"], "left") \
                .select("day_of_week", "hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def _local(ts_col: str, tz: str):
    return F.from_utc_timestamp(F.col(ts_col), tz)


def hourly_profile(curated: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Local-hour trip counts (24 rows) and weight = trips / busiest hour, rounded half-even to 4 places."""
    c = curated.groupBy(F.hour(_local("start_time", tz)).alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    hours = _grid(curated.sparkSession, 24, "hour")
    x = hours.join(c, "hour", "left").withColumn("trips", F.coalesce("trips", F.lit(0)).cast("bigint"))
    mx = F.max("trips").over(Window.partitionBy(F.lit(1)))
    return x.select("hour", "trips",
                    F.when(mx > 0, F.bround(F.col("trips") / mx, 4)).otherwise(F.lit(0.0)).alias("weight"))


def temporal_shares(curated: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Shares of trips by local hour (zero-filled), weekend vs weekday, and call type (null counted as B)."""
    local = _local("start_time", tz)
    b = curated.select(F.hour(local).alias("h"), F.dayofweek(local).isin(1, 7).alias("we"),
                       F.coalesce("call_type", F.lit("B")).alias("ct"))
    spark = curated.sparkSession
    keys = b.select(
        F.explode(F.array(
            F.struct(F.lit("hour").alias("kind"), F.col("h").cast("string").alias("bucket")),
            F.struct(F.lit("weekend").alias("kind"),
                     F.when(F.col("we"), "weekend").otherwise("weekday").alias("bucket")),
            F.struct(F.lit("call_type").alias("kind"), F.col("ct").alias("bucket")))).alias("k")
    ).select("k.kind", "k.bucket")
    counts = keys.groupBy("kind", "bucket").agg(F.count(F.lit(1)).alias("n"))
    fill = _grid(spark, 24, "h").select(F.lit("hour").alias("kind"), F.col("h").cast("string").alias("bucket")) \
        .unionByName(spark.createDataFrame([("weekend", "weekend"), ("weekend", "weekday")], "kind string, bucket string"))
    allk = fill.join(counts, ["kind", "bucket"], "full").withColumn("n", F.coalesce("n", F.lit(0)))
    tot = F.sum("n").over(Window.partitionBy("kind"))
    return allk.select("kind", "bucket", F.when(tot > 0, F.col("n") / tot).otherwise(F.lit(0.0)).alias("share"))


def trip_summary(curated: DataFrame, seconds_per_point: int = 15) -> DataFrame:
    """Per call type plus an overall row (call_type null): count, mean straight-line km, mean duration."""
    x = curated.select("call_type", haversine_km("origin_lon", "origin_lat", "dest_lon", "dest_lat").alias("km"),
                       (F.col("n_points") * seconds_per_point / 60.0).alias("dur"))
    return x.rollup("call_type").agg(F.count(F.lit(1)).alias("n_trips"), F.avg("km").alias("mean_km"),
                                     F.avg("dur").alias("mean_duration_min")) \
            .select("call_type", F.col("n_trips").cast("bigint"), "mean_km", "mean_duration_min")


def distance_decay_fit(curated: DataFrame, lo_km: float = 0.2, hi_km: float = 80.0, edge_lo: float = 0.2,
                       edge_hi: float = 50.0, n_bins: int = 24, min_trips: int = 2000, min_bins: int = 3,
                       clip=(1.2, 2.5), default_beta: float = 1.8) -> DataFrame:
    """Power-law exponent of trip-length density over log-spaced bins (least-squares on logs)."""
    spark = curated.sparkSession
    km = haversine_km("origin_lon", "origin_lat", "dest_lon", "dest_lat")
    kept = curated.select(km.alias("km")).where((F.col("km") > lo_km) & (F.col("km") < hi_km))
    ratio = math.log(edge_hi / edge_lo)

    def edge(i):
        return F.lit(edge_lo) * F.exp(F.lit(ratio) * i / n_bins)

    raw = F.floor(F.log(F.col("km") / edge_lo) / ratio * n_bins).cast("int")
    # correct rounding at the edges, then close the last bin on the right
    idx = F.when(F.col("km") < edge(raw), raw - 1).when(F.col("km") >= edge(raw + 1), raw + 1).otherwise(raw)
    idx = F.when(F.col("km") == edge_hi, F.lit(n_bins - 1)).otherwise(idx)
    binned = kept.withColumn("bin", idx)
    counts = binned.where((F.col("bin") >= 0) & (F.col("bin") < n_bins)).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin")) \
        .withColumn("lo", edge(F.col("bin"))).withColumn("hi", edge(F.col("bin") + 1))
    b = bins.join(counts, "bin", "left").where(F.col("n") > 0)
    fit = b.agg(F.count(F.lit(1)).alias("n_bins_filled"),
                F.regr_slope(F.log(F.col("n") / (F.col("hi") - F.col("lo"))),
                             F.log(F.sqrt(F.col("lo") * F.col("hi")))).alias("slope"),
                F.lit(1).alias("_k"))
    n = kept.agg(F.count(F.lit(1)).alias("n_trips"), F.lit(1).alias("_k"))
    j = n.join(fit, "_k")
    beta = F.when((F.col("n_trips") < min_trips) | (F.col("n_bins_filled") < min_bins) | F.col("slope").isNull(),
                  F.lit(default_beta)) \
            .otherwise(F.greatest(F.lit(clip[0]), F.least(F.lit(clip[1]), -F.col("slope"))))
    return j.select(F.col("n_trips").cast("bigint"), F.col("n_bins_filled").cast("int"), beta.alias("beta"))


def gravity_shares(zones: DataFrame, attributes: DataFrame, attractiveness: DataFrame, beta: DataFrame,
                   self_factor: float = 0.05, min_km: float = 0.5, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Gravity-model OD shares: population_i x score_j / d^beta, self flows damped, rows normalised."""
    zi = zones.select("zone_id", "centroid_lon", "centroid_lat").join(
        attributes.select("zone_id", "population", "area_km2"), "zone_id", "left").withColumn("_city", F.lit(1))
    zj = zones.select(F.col("zone_id").alias("dest_zone_id"), F.col("centroid_lon").alias("j_lon"),
                      F.col("centroid_lat").alias("j_lat")) \
        .join(attractiveness.select(F.col("zone_id").alias("dest_zone_id"), "score"), "dest_zone_id", "left") \
        .withColumn("_city", F.lit(1))
    # zones pair up within their city: a dimension-sized self-join
    p = zi.join(F.broadcast(zj), "_city").join(F.broadcast(beta.select("beta").withColumn("_city", F.lit(1))), "_city")
    d = F.when(F.col("zone_id") == F.col("dest_zone_id"), F.sqrt(F.col("area_km2") / F.lit(math.pi))) \
         .otherwise(haversine_km("centroid_lon", "centroid_lat", "j_lon", "j_lat", radius_km))
    d = F.greatest(d, F.lit(min_km))
    raw = F.coalesce(F.col("population"), F.lit(0.0)) * F.coalesce(F.col("score"), F.lit(0.0)) / F.pow(d, F.col("beta"))
    raw = F.when(F.col("zone_id") == F.col("dest_zone_id"), raw * self_factor).otherwise(raw)
    x = p.select(F.col("zone_id").alias("origin_zone_id"), "dest_zone_id", raw.alias("raw"))
    w = Window.partitionBy("origin_zone_id")
    tot, n = F.sum("raw").over(w), F.count(F.lit(1)).over(w)
    return x.select("origin_zone_id", "dest_zone_id",
                    F.when(tot > 0, F.col("raw") / tot).otherwise(F.lit(1.0) / n).alias("share"))
