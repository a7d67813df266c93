"""Historical trip pipeline: track curation, weekly KPIs and trip analytics over curated trips.

`TripHistory` builds the curated trips of one data folder once; the module-level
functions are the named queries (spark, data_dir) and the batch jobs that write.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.config import CITY, CITY_FRAME, LOCAL_TZ, TRACK_FRAME
from cityflow.operators import analytics as an
from cityflow.operators import kpis as kp
from cityflow.operators import tracks as tr
from cityflow.operators import trips as tp
from cityflow.operators.quality import baseline_predictions, score_predictions
from cityflow.operators.zones import containing_zones, load_zones, zone_index
from cityflow.session import cut_lineage, ensure_utc, spread
from cityflow.sources.tables import Tables

log = logging.getLogger(__name__)


class MappingAuditFailed(RuntimeError):
    """Raised when too many curated trip ends fall outside every zone."""


class TripHistory:
    """Curated trips and their derived tables for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, city: str = CITY, src=TRACK_FRAME, dst=CITY_FRAME):
        ensure_utc(spark)
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.city = city
        self.src, self.dst = src, dst

    @cached_property
    def zones(self) -> DataFrame:
        return load_zones(self.tables("zone_rows"))

    @cached_property
    def index(self) -> DataFrame:
        return zone_index(self.zones)

    @cached_property
    def tracks(self) -> DataFrame:
        return tr.dedup_tracks(spread(self.tables("trip_tracks")))

    @cached_property
    def curated_full(self) -> DataFrame:
        """Curated trips with clamp flags and remapped points kept."""
        return tr.curate_trips(self.tracks, self.index, self.src, self.dst)

    @cached_property
    def curated(self) -> DataFrame:
        return self.curated_full.select(*tr.CURATED_COLUMNS)

    @cached_property
    def kpi_base(self) -> DataFrame:
        """Seven narrow columns per trip, written once: the weekly KPIs read it in several branches."""
        return cut_lineage(kp.kpi_base(self.curated))

    @cached_property
    def weekly_trips(self) -> DataFrame:
        return kp.weekly_trips_per_zone(self.kpi_base)

    def weekly_kpis(self) -> DataFrame:
        facts = self.tables("zone_facts")
        return kp.kpi_long(self.city, self.zones, self.weekly_trips, kp.weekly_avg_duration(self.kpi_base),
                           kp.peak_hours(self.kpi_base), kp.coverage_gap(self.weekly_trips, facts))


# ---- named queries -------------------------------------------------------------------------------

def dedup_trip_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripHistory(spark, data_dir).tracks


def remap_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.remap_track_points(TripHistory(spark, data_dir).tracks)


def curated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated trip table the curation job writes."""
    return TripHistory(spark, data_dir).curated


def mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.mapping_audit(TripHistory(spark, data_dir).curated_full)


def zone_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every remapped track point tagged with its zone; points per trip and zone with first/last index."""
    h = TripHistory(spark, data_dir)
    from cityflow.operators.zones import assign_zone
    pts = tr.remap_track_points(h.tracks).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    z = assign_zone(pts, h.index, "lon", "lat", out_of_bounds=True)
    return z.groupBy("trip_id", "zone_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("point_index").alias("first_index"),
        F.max("point_index").alias("last_index")).select(
        "trip_id", F.col("zone_id").cast("int"), "n_points", "first_index", "last_index")


def all_containing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    h = TripHistory(spark, data_dir)
    return containing_zones(h.curated.select("trip_id", "origin_lon", "origin_lat"), h.index,
                            "origin_lon", "origin_lat").select("trip_id", F.col("zone_id").cast("int"))


def track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.track_lengths(TripHistory(spark, data_dir).tracks)


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.resampled_points(tr.resample_tracks(TripHistory(spark, data_dir).tracks))


def tracks_to_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.tracks_to_pings(tr.resample_tracks(TripHistory(spark, data_dir).tracks))


def inbound_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.inbound_flag(TripHistory(spark, data_dir).curated)


def distance_band_filter(spark: SparkSession, data_dir: str, lo: float = 0.5, hi: float = 20.0) -> DataFrame:
    return tp.distance_band(TripHistory(spark, data_dir).curated, lo, hi)


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.trip_summary(TripHistory(spark, data_dir).curated)


def sample_trips_capped(spark: SparkSession, data_dir: str, fraction: float = 0.5, max_rows: int = 100_000,
                        seed: int = 42) -> DataFrame:
    c = TripHistory(spark, data_dir).curated.select("trip_id", "start_time", "origin_zone_id", "dest_zone_id")
    return tp.sample_capped(c, fraction, max_rows, seed)


def shift_trip_times(spark: SparkSession, data_dir: str, old_anchor: str = "2014-01-01",
                     new_anchor: str = "2024-01-01", round_to_weeks: bool = False) -> DataFrame:
    return tp.shift_times(TripHistory(spark, data_dir).curated, old_anchor, new_anchor, round_to_weeks)


def weekly_trips_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripHistory(spark, data_dir).weekly_trips.select("week_start", "zone_id", "zone_name", "trips")


def weekly_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.weekly_avg_duration(TripHistory(spark, data_dir).kpi_base)


def peak_hours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return kp.peak_hours(TripHistory(spark, data_dir).kpi_base, k)


def coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    h = TripHistory(spark, data_dir)
    return kp.coverage_gap(h.weekly_trips, h.tables("zone_facts"))


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kp.hourly_trip_counts(TripHistory(spark, data_dir).kpi_base)


def naive_daily_forecast(spark: SparkSession, data_dir: str, divisor: float = 7.0) -> DataFrame:
    return kp.naive_daily_forecast(TripHistory(spark, data_dir).kpi_base, divisor)


def weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long weekly KPI table (city, kpi_name, week_start, zone_id, zone_name, metric_value, detail)."""
    return TripHistory(spark, data_dir).weekly_kpis()


def kpi_board(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    return kp.kpi_board(TripHistory(spark, data_dir).weekly_kpis(), n)


def od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.od_flows(TripHistory(spark, data_dir).curated)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.weekday_hour_heatmap(TripHistory(spark, data_dir).curated)


def hourly_profile(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    return an.hourly_profile(TripHistory(spark, data_dir).curated, tz)


def temporal_shares(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    return an.temporal_shares(TripHistory(spark, data_dir).curated, tz)


def distance_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.distance_decay_fit(TripHistory(spark, data_dir).curated)


# ---- batch jobs that write -----------------------------------------------------------------------

def run_trip_curation(spark: SparkSession, data_dir: str, out_dir: str, fail_out_of_zone: float = 0.30,
                      warn_clamped: float = 0.10) -> dict:
    """Curate the trip tracks, audit the zone mapping, overwrite Parquet by year_month and verify the write.

    The curated table is persisted once so the audit and the write share one computation.
    """
    h = TripHistory(spark, data_dir)
    full = h.curated_full.drop("pts").persist()
    try:
        audit = tr.mapping_audit(full, fail_out_of_zone, warn_clamped).first().asDict()
        if audit["status"] == "fail":
            raise MappingAuditFailed(f"zone mapping audit failed: {audit}")
        if audit["status"] == "warn":
            log.warning("zone mapping audit warning: %s", audit)
        full.select(*tr.CURATED_COLUMNS).write.mode("overwrite").partitionBy("year_month").parquet(out_dir)
    finally:
        full.unpersist()
    written = spark.read.parquet(out_dir).count()
    if written != audit["n_trips"]:
        raise RuntimeError(f"curated write holds {written} rows, expected {audit['n_trips']}")
    return {"audit": audit, "rows_written": written}


def run_weekly_kpis(spark: SparkSession, data_dir: str, kpi_dir: str, hourly_dir: str) -> dict:
    """Write the long KPI table and the hourly count table (keyed upserts), and report the naive forecast."""
    from cityflow.sources.sinks import upsert_table
    h = TripHistory(spark, data_dir)
    kpis = h.weekly_kpis()
    upsert_table(kpis, kpi_dir, ["city", "kpi_name", "week_start", "zone_id", "detail"])
    hourly = kp.hourly_trip_counts(h.kpi_base).withColumn("city", F.lit(h.city))
    upsert_table(hourly, hourly_dir, ["city", "week_start", "hour_of_day", "zone_id"])
    forecast = kp.naive_daily_forecast(h.kpi_base)
    log.info("naive daily forecast per zone: %s", [r.asDict() for r in forecast.orderBy("zone_id").collect()])
    return {"kpi_dir": kpi_dir, "hourly_dir": hourly_dir}


def _true_trips(h: TripHistory) -> DataFrame:
    """Travel time ((n_points - 1) x 15 s), first and last point of every recorded trip, in the recording frame."""
    t = h.tracks.withColumn("_arr", tr.parse_polyline()).where(F.size("_arr") > 0)
    last = F.get("_arr", F.size("_arr") - 1)
    return t.select("trip_id", "call_type", F.timestamp_seconds("start_epoch").alias("start_time"),
                    ((F.size("_arr") - 1) * tr.SECONDS_PER_POINT).cast("double").alias("seconds"),
                    F.get("_arr", 0)[0].alias("origin_lon"), F.get("_arr", 0)[1].alias("origin_lat"),
                    last[0].alias("dest_lon"), last[1].alias("dest_lat"))


def travel_time_scoring(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out scoring of a baseline predictor of trip time and destination (RMSE seconds, mean haversine km).

    Trips are split into train and test by a hash of trip_id.
    """
    t = _true_trips(TripHistory(spark, data_dir))
    u = F.pmod(F.xxhash64("trip_id", F.lit(seed)), F.lit(1000)) / 1000.0
    train, test = t.where(u >= test_share), t.where(u < test_share)
    return score_predictions(baseline_predictions(train, test), test.select("trip_id", "seconds", "dest_lon", "dest_lat"))


def submitted_prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same scores for submitted predictions: the last one of every recorded trip; missing values are left out."""
    h = TripHistory(spark, data_dir)
    last = h.tables("trip_predictions").groupBy("trip_id").agg(
        F.max_by(F.struct(F.col("travel_time_s").alias("pred_seconds"), F.col("dest_lon").alias("pred_lon"),
                          F.col("dest_lat").alias("pred_lat")), "prediction_id").alias("p")).select("trip_id", "p.*")
    return score_predictions(last, _true_trips(h).select("trip_id", "seconds", "dest_lon", "dest_lat"))
