"""Upkeep of the stored live tables: compaction with expiry, and rebuilding demand from archived messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.config import CITY, DEMAND_TTL_SECONDS, POSITION_TTL_SECONDS
from cityflow.operators.fleet import expire_rows
from cityflow.plans.live import LivePipeline
from cityflow.session import cut_lineage
from cityflow.sources.sinks import compact, read_upserted, upsert_table
from cityflow.streaming.archive import read_archive
from cityflow.streaming.demand import DEMAND_KEYS
from cityflow.streaming.normalizer import POSITION_KEYS


def compact_live_tables(spark: SparkSession, positions_dir: str, demand_dir: str, as_of=None,
                        position_ttl_s: int = POSITION_TTL_SECONDS, demand_ttl_s: int = DEMAND_TTL_SECONDS) -> DataFrame:
    """Leave one row per key in both tables and none that has outlived its time; rows and newest write per zone.

    as_of is by default the latest write of both tables. Rows written after it go too, as does a repeated run's
    work: with the same as_of it finds the same rows.
    """
    tables = {"positions": (positions_dir, POSITION_KEYS, "msg_id", "received_at", position_ttl_s),
              "demand": (demand_dir, DEMAND_KEYS, None, "written_at", demand_ttl_s)}
    if as_of is None:
        newest = [read_upserted(spark, path, keys, tie).agg(F.max(written)).first()[0]
                  for path, keys, tie, written, _ in tables.values()]
        as_of = max((t for t in newest if t is not None), default=None)
    report = None
    for name, (path, keys, tie, written, ttl_s) in tables.items():
        rows = compact(spark, path, keys, tie, lambda r: expire_rows(r, as_of, ttl_s, written))
        part = rows.groupBy(F.lit(name).alias("table_name"), F.col("zone_id").cast("int").alias("zone_id")).agg(
            F.count("*").alias("n_rows"), F.max(written).alias("newest_written_at"))
        report = part if report is None else report.unionByName(part)
    return report


def archived_log(archive: DataFrame, source: str) -> DataFrame:
    """One message log as it was before archiving, without the message keys."""
    return archive.where(F.col("source") == source).select(
        "msg_id", F.lit(None).cast("string").alias("msg_key"), "received_at", "payload")


def backfill_demand(spark: SparkSession, archive_dir: str, zone_rows: DataFrame, demand_dir: str,
                    city: str = CITY) -> DataFrame:
    """Rebuild the demand table from the archive with late messages counted, and show what changed.

    Only windows whose counts differ are written, as one new version, so a second run writes nothing new. One row
    per rebuilt window: its counts, the stored ones before (0 where there was no row), and whether they differ.
    """
    archive = read_archive(spark, archive_dir)
    inputs = {"ping_log": archived_log(archive, "gps"), "request_log": archived_log(archive, "trips"), "zone_rows": zone_rows}
    rebuilt = LivePipeline(spark, None, city, lateness_s=None, tables=inputs.__getitem__).demand
    stored = read_upserted(spark, demand_dir, DEMAND_KEYS).select(
        *DEMAND_KEYS, F.col("active_vehicles").alias("live_vehicles"), F.col("pending_requests").alias("live_requests"))
    both = rebuilt.join(stored, DEMAND_KEYS, "left").fillna(0, ["live_vehicles", "live_requests"]).withColumn(
        "changed", (F.col("active_vehicles") != F.col("live_vehicles")) | (F.col("pending_requests") != F.col("live_requests")))
    both = cut_lineage(both)
    changed = both.where("changed").select(*rebuilt.columns)
    if not changed.isEmpty():
        upsert_table(changed, demand_dir, DEMAND_KEYS)
    return both.select("zone_id", "window_start", "active_vehicles", "pending_requests", "ratio", "live_vehicles",
                       "live_requests", "changed")
