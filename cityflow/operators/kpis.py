"""Weekly zone KPIs over curated trips, the long KPI table, hourly counts and the dashboard board."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions.timefmt import week_start

KPI_COLUMNS = ["city", "kpi_name", "week_start", "zone_id", "zone_name", "metric_value", "detail"]


def kpi_base(curated: DataFrame) -> DataFrame:
    """Curated trips with week_start (Monday, UTC), UTC hour and zone = origin zone."""
    return curated.select("trip_id", "start_time", "n_points", "origin_zone_name",
                          week_start("start_time").alias("week_start"),
                          F.hour("start_time").alias("hour"),
                          F.col("origin_zone_id").alias("zone_id"))


def weekly_trips_per_zone(base: DataFrame) -> DataFrame:
    """Distinct trips per week and origin zone (> 0)."""
    return base.where(F.col("zone_id") > 0) \
               .groupBy("week_start", "zone_id", F.col("origin_zone_name").alias("zone_name")) \
               .agg(F.count_distinct("trip_id").alias("trips"))


def weekly_avg_duration(base: DataFrame, seconds_per_point: int = 15) -> DataFrame:
    """Trip count and mean duration (n_points x 15 s, in minutes) per week and origin zone, zone 0 included."""
    return base.groupBy("week_start", "zone_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(F.col("n_points") * seconds_per_point / 60.0).alias("avg_duration_min"))


def peak_hours(base: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest UTC hours per week and zone (> 0); ties go to the smaller hour."""
    c = base.where(F.col("zone_id") > 0).groupBy("week_start", "zone_id", "hour") \
            .agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("week_start", "zone_id").orderBy(F.col("trips").desc(), F.col("hour"))
    return c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
            .select("week_start", "zone_id", F.col("rank").cast("int"), F.col("hour").cast("int"), "trips")


def coverage_gap(weekly_trips: DataFrame, zone_facts: DataFrame, max_supply: float = 2.0, min_trips: int = 50,
                 factor: float = 100.0) -> DataFrame:
    """Zone-weeks with supply below max_supply and more than min_trips trips; gap = trips - factor x supply."""
    s = zone_facts.select("zone_id", "supply_level").where(F.col("supply_level").isNotNull())
    j = weekly_trips.join(F.broadcast(s), "zone_id")
    j = j.where((F.col("supply_level") < max_supply) & (F.col("trips") > min_trips))
    return j.select("week_start", "zone_id", "zone_name", "trips", "supply_level",
                    (F.col("trips") - F.lit(factor) * F.col("supply_level")).alias("gap_score"))


def hourly_trip_counts(base: DataFrame) -> DataFrame:
    """Trips per week, hour and zone (> 0), plus zone 0 holding the week-hour total, in one grouping-sets scan."""
    b = base.where(F.col("zone_id") > 0).withColumnRenamed("hour", "hour_of_day")
    g = b.groupingSets([["week_start", "hour_of_day", "zone_id"], ["week_start", "hour_of_day"]],
                       "week_start", "hour_of_day", "zone_id") \
         .agg(F.count(F.lit(1)).alias("trip_count"), F.grouping_id().alias("_g"))
    return g.select("week_start", F.col("hour_of_day").cast("int"),
                    F.when(F.col("_g") == 0, F.col("zone_id")).otherwise(F.lit(0)).cast("int").alias("zone_id"),
                    F.col("trip_count").cast("bigint"))


def naive_daily_forecast(base: DataFrame, divisor: float = 7.0) -> DataFrame:
    """All-history trips per zone (> 0) divided by a divisor."""
    return base.where(F.col("zone_id") > 0).groupBy("zone_id").agg(F.count(F.lit(1)).alias("total_trips")) \
               .select("zone_id", F.col("total_trips").cast("bigint"),
                       (F.col("total_trips") / F.lit(float(divisor))).alias("forecast"))


def kpi_long(city: str, zones: DataFrame, weekly_trips: DataFrame, durations: DataFrame, peaks: DataFrame,
             gaps: DataFrame) -> DataFrame:
    """The four weekly KPIs reshaped into one long table."""
    names = zones.select("zone_id", F.col("zone_name").alias("_zname"))

    def shape(df, kpi, value, detail=None):
        d = detail if detail is not None else F.lit(kpi)
        return df.select(F.lit(city).alias("city"), F.lit(kpi).alias("kpi_name"), "week_start",
                         F.col("zone_id").cast("int").alias("zone_id"),
                         F.col(value).cast("double").alias("metric_value"), d.alias("detail"))

    rows = shape(weekly_trips, "trips_per_zone", "trips") \
        .unionByName(shape(durations, "avg_trip_duration", "avg_duration_min")) \
        .unionByName(shape(peaks, "peak_demand_hours", "trips",
                           F.concat(F.lit("rank="), F.col("rank"), F.lit(",hour="), F.col("hour")))) \
        .unionByName(shape(gaps, "coverage_gap", "gap_score"))
    return rows.join(F.broadcast(names), "zone_id", "left").withColumnRenamed("_zname", "zone_name") \
               .select(*KPI_COLUMNS)


def kpi_board(kpis: DataFrame, n: int = 16) -> DataFrame:
    """Per KPI the n newest rows (week desc, then zone, then detail)."""
    w = Window.partitionBy("kpi_name").orderBy(F.col("week_start").desc(), "zone_id", "detail")
    return kpis.withColumn("board_rank", F.row_number().over(w)).where(F.col("board_rank") <= n) \
               .select("kpi_name", F.col("board_rank").cast("int"), "week_start", "zone_id", "zone_name",
                       "metric_value", "detail")
