"""Stored live tables: compaction, expiry and rebuilding from the archive."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cityflow.operators.demand import DEMAND_COLUMNS
from cityflow.plans import live
from cityflow.plans.serving import backfill_demand, compact_live_tables
from cityflow.sources.sinks import compact, read_upserted, superseded, write_version
from cityflow.streaming.archive import archive_rows
from cityflow.streaming.demand import DEMAND_KEYS

ROWS = "k int, v string, at int"


def _table(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def test_compaction_keeps_the_last_row_per_key(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_version(_table(spark, [(1, "old", 1), (2, "b", 1), (3, "gone", 0)]), path, 0)
    write_version(_table(spark, [(1, "new", 2)]), path, 1)
    compact(spark, path, ["k"], live=lambda r: r.where("at > 0"))
    want = [(1, "new", 2), (2, "b", 1)]
    assert sorted(map(tuple, read_upserted(spark, path, ["k"]).collect())) == want
    assert superseded(spark, path) == [f"{path}/version=0", f"{path}/version=1"]
    # the superseded folders are no longer read: their rows may go, or change, without effect
    write_version(_table(spark, [(9, "late replay", 9)]), path, 1)
    assert sorted(map(tuple, read_upserted(spark, path, ["k"]).collect())) == want
    write_version(_table(spark, [(2, "c", 3)]), path, 2)
    assert sorted(map(tuple, read_upserted(spark, path, ["k"]).collect())) == [(1, "new", 2), (2, "c", 3)]
    compact(spark, path, ["k"])
    compact(spark, path, ["k"])
    assert sorted(map(tuple, read_upserted(spark, path, ["k"]).collect())) == [(1, "new", 2), (2, "c", 3)]


def test_a_failed_compaction_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_version(_table(spark, [(1, "a", 1)]), path, 0)
    with pytest.raises(Exception, match="made to fail"):
        compact(spark, path, ["k"], live=lambda r: r.where(F.raise_error(F.lit("made to fail")).isNull()))
    assert read_upserted(spark, path, ["k"]).count() == 1 and superseded(spark, path) == []
    compact(spark, path, ["k"])
    assert read_upserted(spark, path, ["k"]).count() == 1 and len(superseded(spark, path)) == 1


def test_live_tables_lose_rows_that_outlived_their_time(spark, scratch_dir):
    t0, minutes = dt.datetime(2024, 3, 4, 12), lambda n: dt.timedelta(minutes=n)
    pos, dem = os.path.join(scratch_dir, "p"), os.path.join(scratch_dir, "d")
    positions = [("c", 1, t0, "a", t0 - minutes(60), 1), ("c", 1, t0, "b", t0 - minutes(59), 2), ("c", 2, t0, "a", t0, 3)]
    write_version(spark.createDataFrame(positions, "city string, zone_id int, event_time timestamp, taxi_id string, "
                                                   "received_at timestamp, msg_id long"), pos, 0)
    demand = [("c", 1, t0, 5, t0 - minutes(1440)), ("c", 1, t0 + minutes(1), 6, t0 - minutes(1439))]
    write_version(spark.createDataFrame(demand, "city string, zone_id int, window_start timestamp, active_vehicles int, "
                                                "written_at timestamp"), dem, 0)
    want = [("demand", 1, 1, t0 - minutes(1439)), ("positions", 1, 1, t0 - minutes(59)), ("positions", 2, 1, t0)]
    for _ in range(2):
        assert sorted(map(tuple, compact_live_tables(spark, pos, dem, t0).collect())) == want
    assert read_upserted(spark, dem, DEMAND_KEYS).count() == 1


def test_backfill_counts_late_messages_once(spark, sf001, scratch_dir):
    archive, table = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "demand")
    lp = live.LivePipeline(spark, sf001)
    for log, source in ((lp.ping_log, "gps"), (lp.request_log, "trips")):
        archive_rows(log, source).write.option("compression", "gzip").json(f"{archive}/log_{source}")
    write_version(lp.demand, table, 0)
    first = backfill_demand(spark, archive, lp.tables("zone_rows"), table)
    assert first.where("active_vehicles < live_vehicles or pending_requests < live_requests").count() == 0
    changed = first.where("changed").count()
    assert 0 < changed < first.count()
    rebuilt = live.LivePipeline(spark, sf001, lateness_s=None).demand.select(*DEMAND_COLUMNS)
    stored = read_upserted(spark, table, DEMAND_KEYS).select(*DEMAND_COLUMNS)
    assert stored.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(stored).count() == 0
    again = backfill_demand(spark, archive, lp.tables("zone_rows"), table)
    assert again.where("changed").count() == 0 and again.count() == first.count()
