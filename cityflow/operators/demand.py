"""Supply and demand per zone and event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.config import WINDOW_SECONDS
from cityflow.functions.timefmt import floor_seconds

DEMAND_COLUMNS = ["city", "zone_id", "window_start", "active_vehicles", "pending_requests", "ratio",
                  "forecast_demand"]


def zone_demand(positions: DataFrame, requests: DataFrame, city: str, window_s: int = WINDOW_SECONDS,
                arrived: str | None = None) -> DataFrame:
    """Per zone and epoch-aligned tumbling window: distinct vehicles (any status), requests and their ratio.

    ratio = pending_requests / max(active_vehicles, 1); windows with neither give no row. With `arrived`, the
    name of the arrival time in both inputs, written_at is the latest arrival that the row counts.
    """
    def latest() -> list[Column]:
        return [F.max(arrived).alias("_written")] if arrived else []

    v = positions.withColumn("window_start", floor_seconds("event_time", window_s)) \
                 .groupBy("zone_id", "window_start").agg(F.count_distinct("taxi_id").alias("active_vehicles"), *latest())
    r = requests.withColumn("window_start", floor_seconds("requested_at", window_s)) \
                .groupBy(F.col("origin_zone").alias("zone_id"), "window_start") \
                .agg(F.count(F.lit(1)).alias("pending_requests"), *latest())
    j = v.alias("v").join(r.alias("r"), ["zone_id", "window_start"], "full")
    written = [F.greatest("v._written", "r._written").alias("written_at")] if arrived else []
    active = F.coalesce("active_vehicles", F.lit(0)).cast("int")
    pending = F.coalesce("pending_requests", F.lit(0)).cast("int")
    return j.select(
        F.lit(city).alias("city"), F.col("zone_id").cast("int").alias("zone_id"), "window_start",
        active.alias("active_vehicles"), pending.alias("pending_requests"),
        (pending / F.greatest(active, F.lit(1))).cast("double").alias("ratio"),
        F.lit(0.0).alias("forecast_demand"), *written,
    )


def shortage_windows(demand: DataFrame) -> DataFrame:
    """Zone-windows where requests outnumber vehicles, with the shortfall."""
    return demand.where(F.col("pending_requests") > F.col("active_vehicles")) \
                 .withColumn("shortfall", (F.col("pending_requests") - F.col("active_vehicles")).cast("int"))


def previous_within(df: DataFrame, key: str, ts_col: str, horizon_s: int, out_col: str = "prev_ts") -> DataFrame:
    """Previous `ts_col` of the same key, exact whenever it lies within `horizon_s` seconds.

    Rows are windowed per (key, time bucket of horizon_s) instead of per key
    alone, so a long history of one key is spread over many tasks; the first
    row of a bucket takes the latest time of the bucket just before.
    """
    bucket_us = horizon_s * 1_000_000
    x = df.withColumn("_b", F.floor(F.unix_micros(ts_col) / F.lit(bucket_us)))
    w = Window.partitionBy(key, "_b").orderBy(ts_col)
    x = x.withColumn("_lag", F.lag(ts_col).over(w))
    last = x.groupBy(key, "_b").agg(F.max(ts_col).alias("_last")).withColumn("_b", F.col("_b") + 1)
    x = x.join(last, [key, "_b"], "left")
    return x.withColumn(out_col, F.coalesce("_lag", "_last")).drop("_b", "_lag", "_last")


def update_cadence(demand: DataFrame, max_gap_s: int = 300, target_s: float = 30.0, tolerance_s: float = 5.0) -> DataFrame:
    """Gaps between consecutive window starts per zone, kept in (0, max_gap_s); one summary row."""
    ws = demand.select("zone_id", "window_start").distinct()
    x = previous_within(ws, "zone_id", "window_start", max_gap_s)
    gap = (F.unix_micros("window_start") - F.unix_micros("prev_ts")) / F.lit(1_000_000.0)
    g = x.select(gap.alias("gap")).where((F.col("gap") > 0) & (F.col("gap") < max_gap_s))
    s = g.agg(F.count(F.lit(1)).alias("n_gaps"), F.avg("gap").alias("mean_gap_s"),
              F.min("gap").alias("min_gap_s"), F.max("gap").alias("max_gap_s"))
    passes = F.coalesce(F.col("mean_gap_s").between(target_s - tolerance_s, target_s + tolerance_s), F.lit(False))
    return s.select(F.col("n_gaps").cast("bigint"), "mean_gap_s", "min_gap_s", "max_gap_s", passes.alias("passes"))


def recent_demand(demand: DataFrame, n: int = 100, start=None, end=None) -> DataFrame:
    """Latest n windows per zone, or every window with start <= window_start <= end when a range is given."""
    cols = ["zone_id", "window_start", "active_vehicles", "pending_requests", "ratio"]
    if start is not None or end is not None:
        d = demand
        if start is not None:
            d = d.where(F.col("window_start") >= F.lit(start).cast("timestamp"))
        if end is not None:
            d = d.where(F.col("window_start") <= F.lit(end).cast("timestamp"))
        return d.select(*cols)
    w = Window.partitionBy("zone_id").orderBy(F.col("window_start").desc())
    return demand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).select(*cols)
