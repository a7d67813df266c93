"""Live pipeline over the GPS and request message logs: normalizer, demand, fleet and publishing queries.

`LivePipeline` wires the operators once per data folder; the module-level
functions are the named queries, each taking (spark, data_dir).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.config import CITY, CITY_BOX, LATENESS_SECONDS, MAX_SPEED_KMH, POSITION_TTL_SECONDS, WINDOW_SECONDS
from cityflow.operators import demand as dm
from cityflow.operators import events as ev
from cityflow.operators import fleet as fl
from cityflow.operators.zones import ZONE_CATALOG_COLUMNS, load_zones, zone_index, zone_proximity
from cityflow.session import cut_lineage, ensure_utc, spread
from cityflow.sources.sinks import folder_exists
from cityflow.sources.tables import Tables

POSITION_COLUMNS = ev.POSITION_COLUMNS


class LivePipeline:
    """The live jobs' intermediate tables for one data folder, built lazily and shared.

    Without lateness_s no message is late. `tables` gives the input tables by name, where they are not in a folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, city: str = CITY,
                 lateness_s: int | None = LATENESS_SECONDS, window_s: int = WINDOW_SECONDS,
                 max_speed: float = MAX_SPEED_KMH, box=CITY_BOX, default_call_type: str | None = None,
                 tables: Callable[[str], DataFrame] | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.tables = tables or Tables(spark, data_dir)
        self.city = city
        self.lateness_s = lateness_s
        self.window_s = window_s
        self.max_speed = max_speed
        self.box = box
        self.default_call_type = default_call_type

    @cached_property
    def zones(self) -> DataFrame:
        return load_zones(self.tables("zone_rows"))

    @cached_property
    def index(self) -> DataFrame:
        return zone_index(self.zones)

    @cached_property
    def ping_log(self) -> DataFrame:
        return self.tables("ping_log")

    @cached_property
    def parsed_pings(self) -> DataFrame:
        """Parsed pings, written once to the checkpoint folder: the lateness scan, validation and the
        reject counts all read them, and typed rows are far cheaper to re-read than JSON to re-parse."""
        return cut_lineage(ev.parse_pings(spread(self.ping_log)))

    def _tag_late(self, valid: DataFrame, time_col: str, log: DataFrame) -> DataFrame:
        if self.lateness_s is None:
            return valid.withColumns({"watermark": F.lit(None).cast("timestamp"), "is_late": F.lit(False)})
        return ev.tag_late(valid, time_col, self.lateness_s, order_source=log.select("msg_id"))

    @cached_property
    def late_tagged_pings(self) -> DataFrame:
        return self._tag_late(self.parsed_pings.where(F.col("reject_reason").isNull()), "event_time", self.ping_log)

    @cached_property
    def classified_pings(self) -> DataFrame:
        return ev.classify_pings(self.late_tagged_pings, self.index, self.box, self.max_speed)

    @cached_property
    def accepted_positions(self) -> DataFrame:
        """One position per accepted message (repeated deliveries included)."""
        return ev.anonymize(self.classified_pings.where(F.col("outcome") == "accepted"), self.city)

    @cached_property
    def positions(self) -> DataFrame:
        """The stored position table after upserts, with msg_id and received_at of the winning write."""
        return ev.upsert_positions(self.accepted_positions)

    @cached_property
    def request_log(self) -> DataFrame:
        return self.tables("request_log")

    @cached_property
    def parsed_requests(self) -> DataFrame:
        return cut_lineage(ev.parse_requests(spread(self.request_log), self.default_call_type))

    @cached_property
    def valid_requests(self) -> DataFrame:
        return self.parsed_requests.where(F.col("reject_reason").isNull())

    @cached_property
    def unique_requests(self) -> DataFrame:
        return ev.dedup_requests(self.valid_requests)

    @cached_property
    def on_time_requests(self) -> DataFrame:
        """The first valid request of every trip, unless it is late against the request watermark."""
        tagged = self._tag_late(self.valid_requests, "requested_at", self.request_log)
        return ev.dedup_requests(tagged).where(~F.col("is_late")).drop("watermark", "is_late")

    @cached_property
    def demand(self) -> DataFrame:
        """Demand windows; written_at is the arrival of the last message that a row counts."""
        return dm.zone_demand(self.positions, self.on_time_requests, self.city, self.window_s, "received_at")

    def as_of(self):
        """Default 'now' of the live queries: the latest arrival in the ping log."""
        return self.ping_log.agg(F.max("received_at")).first()[0]


# ---- named queries -------------------------------------------------------------------------------

def zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean zone rectangles with centroids."""
    return LivePipeline(spark, data_dir).zones.select(*ZONE_CATALOG_COLUMNS)


def zone_proximity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every other zone ranked by centroid distance: the dispatch fallback order."""
    return zone_proximity(LivePipeline(spark, data_dir).zones)


def parse_ping_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return LivePipeline(spark, data_dir).parsed_pings.select(*ev.PING_COLUMNS)


def parse_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return LivePipeline(spark, data_dir).parsed_requests.select(*ev.REQUEST_COLUMNS)


def late_ping_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return LivePipeline(spark, data_dir).late_tagged_pings.select("msg_id", "event_time", "watermark", "is_late")


def gps_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymised, zone-tagged positions as stored by the GPS normalizer."""
    return LivePipeline(spark, data_dir).positions.select(*POSITION_COLUMNS)


def ping_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lp = LivePipeline(spark, data_dir)
    parse_rejects = lp.parsed_pings.where(F.col("reject_reason").isNotNull()).select(
        F.col("reject_reason").alias("outcome"))
    return ev.outcome_counts(parse_rejects.unionByName(lp.classified_pings.select("outcome")))


def unified_zone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    lp = LivePipeline(spark, data_dir)
    return ev.unify_events(lp.positions, lp.unique_requests)


def demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and 30 s window: distinct vehicles, requests and their ratio."""
    return LivePipeline(spark, data_dir).demand.select(*dm.DEMAND_COLUMNS)


def zone_shortage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-windows where ride requests outnumber vehicles."""
    d = dm.shortage_windows(LivePipeline(spark, data_dir).demand)
    return d.select("zone_id", "window_start", "active_vehicles", "pending_requests", "ratio", "shortfall")


def demand_update_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return dm.update_cadence(LivePipeline(spark, data_dir).demand)


def recent_demand_windows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return dm.recent_demand(LivePipeline(spark, data_dir).demand, n=n)


def fleet_snapshot_now(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    lp = LivePipeline(spark, data_dir)
    return fl.fleet_snapshot(lp.positions, as_of if as_of is not None else lp.as_of())


def recent_positions_now(spark: SparkSession, data_dir: str, as_of=None, seconds: int = 30,
                         zone_id: int | None = None) -> DataFrame:
    lp = LivePipeline(spark, data_dir)
    return fl.recent_positions(lp.positions, as_of if as_of is not None else lp.as_of(), seconds, zone_id)


def gps_blackouts(spark: SparkSession, data_dir: str, min_gap_s: float = 120.0) -> DataFrame:
    """Stretches in which a working taxi sent no usable position."""
    return fl.blackouts(LivePipeline(spark, data_dir).positions, min_gap_s)


def empty_cruising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of working time that taxis drive without a passenger."""
    return fl.empty_cruising(LivePipeline(spark, data_dir).positions)


def live_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the live positions in the layout of the curated trips."""
    lp = LivePipeline(spark, data_dir)
    return fl.live_trips(lp.accepted_positions, lp.zones)


def run_live_trip_history(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Add live trips to a trip table partitioned by month; trips seen before are replaced, other months stay."""
    new = cut_lineage(live_trip_history(spark, data_dir))
    rows = new
    if "year_month" in (spark.read.parquet(out_dir).columns if folder_exists(spark, out_dir) else []):
        old = spark.read.schema(new.schema).parquet(out_dir).join(new.select("year_month").distinct(), "year_month", "left_semi")
        # written elsewhere first: a table cannot be read while its partitions are replaced
        rows = cut_lineage(old.join(new, ["taxi_id", "trip_id"], "left_anti").select(*new.columns).unionByName(new))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(out_dir)
    return new.count()


def fleet_activity_today(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Pings and distinct taxis per zone and overall; by default over the 24 hours before now."""
    import datetime as _dt
    lp = LivePipeline(spark, data_dir)
    now = lp.as_of()
    end = end if end is not None else now
    start = start if start is not None else now - _dt.timedelta(days=1)
    return fl.fleet_activity(lp.positions, start, end)


def approx_distinct_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.approx_distinct_taxis(LivePipeline(spark, data_dir).positions)


def positions_alive(spark: SparkSession, data_dir: str, as_of=None, ttl_s: int = POSITION_TTL_SECONDS) -> DataFrame:
    """Stored positions still within their time to live at as_of, with their write time."""
    lp = LivePipeline(spark, data_dir)
    rows = lp.positions.select(*POSITION_COLUMNS, F.col("received_at").alias("written_at"))
    return fl.expire_rows(rows, as_of if as_of is not None else lp.as_of(), ttl_s)


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.freshness_report(LivePipeline(spark, data_dir).positions)


def anonymization_audit(spark: SparkSession, data_dir: str, tol: float = 0.005) -> DataFrame:
    lp = LivePipeline(spark, data_dir)
    return fl.anonymization_violations(lp.positions, lp.zones, tol)


def position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON position message per accepted ping, keyed by taxi."""
    p = LivePipeline(spark, data_dir).accepted_positions
    value = F.to_json(F.struct(
        "taxi_id", F.col("ts_text").alias("timestamp"), "lat", "lon", "speed", "status", "trip_id",
        F.col("zone_id").alias("arrondissement_id")))
    return p.select("msg_id", F.col("taxi_id").alias("msg_key"), value.alias("value"))


def parse_position_messages(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Published position messages read back into typed positions."""
    messages = position_messages(spark, data_dir).select("msg_id", "value")
    return ev.parse_positions(messages, city).select("msg_id", *ev.POSITION_COLUMNS, "reject_reason")


def demand_message_rows(demand: DataFrame) -> DataFrame:
    value = F.to_json(F.struct(
        "city", F.col("zone_id").alias("zoneId"), F.unix_millis("window_start").alias("windowStart"),
        F.col("active_vehicles").alias("activeVehicles"), F.col("pending_requests").alias("pendingRequests"),
        "ratio", F.col("forecast_demand").alias("forecastDemand")))
    return demand.select(F.col("zone_id").cast("string").alias("msg_key"), "window_start", value.alias("value"))


def demand_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One camelCase JSON message per demand row, keyed by zone."""
    return demand_message_rows(LivePipeline(spark, data_dir).demand)


# ---- dispatch ------------------------------------------------------------------------------------

def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid ride request, late ones too, with its matched taxi (or none), ETA and SLA flag."""
    from cityflow.operators.dispatch import match_requests
    lp = LivePipeline(spark, data_dir)
    return match_requests(lp.unique_requests, lp.positions, lp.zones, zone_proximity(lp.zones))


def matched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched trips in the serving layout (the matcher's trip table)."""
    from cityflow.operators.dispatch import trip_records
    return trip_records(match_outcomes(spark, data_dir), CITY)


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from cityflow.operators.dispatch import unmatched
    return unmatched(match_outcomes(spark, data_dir))


def unmatched_message_value() -> Column:
    """An unmatched request as a JSON message."""
    return F.to_json(F.struct("trip_id", "rider_id", "origin_zone", "destination_zone",
                              F.date_format("requested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("requested_at"),
                              "call_type", "status")).alias("value")


def unmatched_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed JSON messages for requests that found no taxi."""
    return unmatched_requests(spark, data_dir).select(
        F.lit(None).cast("string").alias("msg_key"), "trip_id", unmatched_message_value())


def match_quality(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    from cityflow.operators.dispatch import match_quality as mq
    lp = LivePipeline(spark, data_dir)
    return mq(match_outcomes(spark, data_dir), as_of if as_of is not None else lp.as_of())


def daily_match_scorecard(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    from cityflow.operators.dispatch import daily_scorecard
    lp = LivePipeline(spark, data_dir)
    if day is None:
        latest = lp.on_time_requests.agg(F.max("requested_at")).first()[0]
        day = latest.date() if latest is not None else lp.as_of().date()
    return daily_scorecard(matched_trips(spark, data_dir), day)


def live_fleet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current position of every online taxi after the whole position stream (batch form of the live state)."""
    return fl.fleet_snapshot(LivePipeline(spark, data_dir).positions) \
             .select("taxi_id", "zone_id", "event_time", "status")


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw message logs, unchanged, tagged by source (what the archive job stores)."""
    t = Tables(spark, data_dir)
    gps = t("ping_log").select(F.lit("gps").alias("source"), "msg_id", "received_at", "payload")
    trips = t("request_log").select(F.lit("trips").alias("source"), "msg_id", "received_at", "payload")
    return gps.unionByName(trips)
