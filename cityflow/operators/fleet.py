"""Queries over stored positions: fleet state, recent positions, activity, retention and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.config import POSITION_TTL_SECONDS
from cityflow.functions.timefmt import seconds_between_exact
from cityflow.operators.ordered import next_value
from cityflow.operators.stats import rank_values
from cityflow.operators.zones import assign_zone, zone_index
from cityflow.session import bounded_broadcast, cut_lineage


def _ts(value):
    return F.lit(value).cast("timestamp")


def fleet_snapshot(positions: DataFrame, as_of=None) -> DataFrame:
    """Latest position of each taxi at as_of (ties: lowest zone); taxis whose latest status is offline are left out."""
    p = positions if as_of is None else positions.where(F.col("event_time") <= _ts(as_of))
    latest = p.groupBy("taxi_id").agg(F.max_by(
        F.struct("zone_id", "event_time", "lat", "lon", "status"),
        F.struct(F.col("event_time"), (-F.col("zone_id")).alias("nz"))).alias("_p"))
    latest = latest.select("taxi_id", "_p.*")
    return latest.where(F.lower(F.col("status")) != "offline") \
                 .select("taxi_id", "zone_id", "event_time", "lat", "lon", "status")


def recent_positions(positions: DataFrame, as_of, seconds: int = 30, zone_id: int | None = None) -> DataFrame:
    """Every position with as_of - seconds <= event_time <= as_of (one zone if given), newest first."""
    t = _ts(as_of)
    p = positions.where((F.col("event_time") >= t - F.expr(f"INTERVAL {int(seconds)} SECONDS"))
                        & (F.col("event_time") <= t))
    if zone_id is not None:
        p = p.where(F.col("zone_id") == zone_id)
    return p.select("zone_id", "event_time", "taxi_id", "lat", "lon",
                    F.coalesce("status", F.lit("unknown")).alias("status")) \
            .orderBy(F.col("event_time").desc())


def fleet_activity(positions: DataFrame, start, end) -> DataFrame:
    """Pings and distinct taxis per zone and overall (zone_id null) with start <= event_time <= end.

    The overall row is a global aggregate, so it exists (with zeros) even for an empty range.
    """
    p = positions.where(F.col("event_time").between(_ts(start), _ts(end)))
    per_zone = p.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_pings"), F.count_distinct("taxi_id").alias("n_taxis"))
    total = p.agg(F.lit(None).cast("int").alias("zone_id"), F.count(F.lit(1)).alias("n_pings"),
                  F.count_distinct("taxi_id").alias("n_taxis"))
    return per_zone.unionByName(total) \
                   .select("zone_id", F.col("n_pings").cast("bigint"), F.col("n_taxis").cast("bigint"))


def _timeline(positions: DataFrame) -> DataFrame:
    """Positions of every taxi with the one after it (`next`) and the seconds between them (gap_s).

    Of several positions at one time the one in the lowest zone counts.
    """
    at = ["taxi_id", "event_time"]
    p = positions.groupBy(*at).agg(F.min_by(F.struct("zone_id", F.lower("status").alias("status")), "zone_id").alias("p"))
    p = p.select(*at, "p.zone_id", "p.status", F.struct("event_time", "p.zone_id").alias("here"))
    return next_value(p, "taxi_id", "event_time", "here").withColumn(
        "gap_s", seconds_between_exact("event_time", "next.event_time"))


def blackouts(positions: DataFrame, min_gap_s: float = 120.0) -> DataFrame:
    """Stretches of min_gap_s or more between two positions of a taxi that was not off duty."""
    on_duty = F.coalesce(F.col("status") != "offline", F.lit(True))
    return _timeline(positions).where((F.col("gap_s") >= min_gap_s) & on_duty).select(
        "taxi_id", F.col("event_time").alias("silent_from"), F.col("next.event_time").alias("silent_to"), "gap_s",
        F.col("zone_id").alias("zone_before"), F.col("next.zone_id").alias("zone_after"))


def empty_cruising(positions: DataFrame, max_gap_s: float = 120.0) -> DataFrame:
    """Seconds that taxis drive empty and with passengers, and the empty share, per zone and hour (zone 0: the city).

    The time until a taxi's next position has the status, zone and hour of the earlier one; gaps of max_gap_s or
    more count for nothing.
    """
    t = _timeline(positions).where((F.col("gap_s") < max_gap_s) & F.col("status").isin("available", "busy"))

    def seconds(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("gap_s"))), F.lit(0.0))

    zones = t.groupBy("zone_id", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        seconds("available").alias("empty_s"), seconds("busy").alias("busy_s"))
    both = zones.rollup("hour_start", "zone_id").agg(F.sum("empty_s").alias("empty_s"), F.sum("busy_s").alias("busy_s"))
    total = F.col("empty_s") + F.col("busy_s")
    return both.where(F.col("hour_start").isNotNull() & (total > 0)).select(
        F.coalesce("zone_id", F.lit(0)).alias("zone_id"), "hour_start", "empty_s", "busy_s", (F.col("empty_s") / total).alias("empty_share"))


def live_trips(accepted: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips of the live positions in the layout of curated trips, with their end time; places are zone centroids."""
    first = F.min_by("zone_id", F.struct("event_time", "zone_id"))
    last = F.max_by("zone_id", F.struct("event_time", (-F.col("zone_id")).alias("low")))
    t = accepted.where(F.col("trip_id") != "").groupBy("taxi_id", "trip_id").agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"),
        F.count_distinct("event_time").cast("int").alias("n_points"), first.alias("origin_zone_id"), last.alias("dest_zone_id"))
    for end in ("origin", "dest"):
        place = zones.select(F.col("zone_id").alias(f"{end}_zone_id"), F.col("zone_name").alias(f"{end}_zone_name"),
                             F.col("centroid_lon").alias(f"{end}_lon"), F.col("centroid_lat").alias(f"{end}_lat"))
        t = t.join(bounded_broadcast(place), f"{end}_zone_id", "left")
    return t.withColumns({"call_type": F.lit(None).cast("string"), "year_month": F.date_format("start_time", "yyyy-MM")}).select(
        "trip_id", "call_type", "taxi_id", "start_time", "year_month", "n_points", "origin_lon", "origin_lat", "dest_lon",
        "dest_lat", "origin_zone_id", "origin_zone_name", "dest_zone_id", "dest_zone_name", "end_time")


def approx_distinct_taxis(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct taxis per zone and hour, with the exact ping count."""
    g = positions.groupBy("zone_id", F.date_trunc("hour", "event_time").alias("hour_start")) \
                 .agg(F.approx_count_distinct("taxi_id", rsd).alias("_a"), F.count(F.lit(1)).alias("n_pings"))
    return g.select("zone_id", "hour_start", F.least("_a", "n_pings").cast("double").alias("approx_taxis"),
                    F.col("n_pings").cast("bigint"))


def expire_rows(rows: DataFrame, as_of, ttl_s: int = POSITION_TTL_SECONDS, written_col: str = "written_at") -> DataFrame:
    """Rows still alive at as_of: as_of - ttl < write time <= as_of."""
    t = _ts(as_of)
    return rows.where((F.col(written_col) > t - F.expr(f"INTERVAL {int(ttl_s)} SECONDS")) & (F.col(written_col) <= t))


def latency_report(df: DataFrame, start_col: str, end_col: str, min_s: float = 0.0, max_s: float | None = None,
                   target_s: float = 15.0, pct: str = "p95_s") -> DataFrame:
    """Delays end - start in seconds kept in (min_s, max_s): n, mean, max and rank percentiles p50/p95/p99
    (value at 0-based index floor(n x p) of the sorted delays); passes when the chosen percentile < target."""
    d = df.select(seconds_between_exact(start_col, end_col).alias("delay")).where(F.col("delay") > min_s)
    if max_s is not None:
        d = d.where(F.col("delay") < max_s)
    d = cut_lineage(d)
    basic = d.agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean_s"), F.max("delay").alias("max_s"),
                  F.lit(1).alias("_k"))
    ranks = rank_values(d, "delay", {"p50_s": 0.50, "p95_s": 0.95, "p99_s": 0.99}).withColumn("_k", F.lit(1))
    out = basic.join(ranks, "_k", "left")
    return out.select(F.col("n").cast("bigint"), "mean_s", "max_s", "p50_s", "p95_s", "p99_s",
                      F.coalesce(F.col(pct) < target_s, F.lit(False)).alias("passes"))


def freshness_report(positions: DataFrame, max_delay_s: float = 3600.0, target_s: float = 15.0) -> DataFrame:
    """Delay from event time to arrival of stored positions: mean, max and rank percentiles against a p95 target."""
    return latency_report(positions, "event_time", "received_at", 0.0, max_delay_s, target_s)


def anonymization_violations(positions: DataFrame, zones: DataFrame, tol: float = 0.005) -> DataFrame:
    """Positions not within tol (both axes) of some zone centroid."""
    boxes = zones.select(
        "zone_id", "zone_name", "centroid_lon", "centroid_lat",
        (F.col("centroid_lon") - tol).alias("lon_min"), (F.col("centroid_lon") + tol).alias("lon_max"),
        (F.col("centroid_lat") - tol).alias("lat_min"), (F.col("centroid_lat") + tol).alias("lat_max"))
    idx = zone_index(boxes)
    p = positions.select("city", "zone_id", "event_time", "taxi_id", "lat", "lon")
    hit = assign_zone(p.withColumnRenamed("zone_id", "_zone"), idx, "lon", "lat", prefix="_c")
    return hit.where(F.col("_czone_id").isNull()) \
              .select("city", F.col("_zone").alias("zone_id"), "event_time", "taxi_id", "lat", "lon")
