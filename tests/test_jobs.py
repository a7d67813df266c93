"""Batch jobs that write: curation gate and partitioned write, KPI upserts, metered and feature tables."""

import os

import pytest

from cityflow.plans import history, metered
from cityflow.sources.sinks import read_upserted


def test_curation_gate_and_write(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "curated")
    with pytest.raises(history.MappingAuditFailed):
        history.run_trip_curation(spark, sf001, out)
    res = history.run_trip_curation(spark, sf001, out, fail_out_of_zone=0.9, warn_clamped=0.9)
    assert res["audit"]["status"] == "ok"
    back = spark.read.parquet(out)
    assert back.count() == res["rows_written"] == history.curated_trips(spark, sf001).count()
    assert "year_month" in back.columns


def test_kpi_upsert_is_idempotent(spark, sf001, scratch_dir):
    kpi_dir, hourly_dir = os.path.join(scratch_dir, "kpi"), os.path.join(scratch_dir, "hourly")
    history.run_weekly_kpis(spark, sf001, kpi_dir, hourly_dir)
    history.run_weekly_kpis(spark, sf001, kpi_dir, hourly_dir)
    keys = ["city", "kpi_name", "week_start", "zone_id", "detail"]
    table = read_upserted(spark, kpi_dir, keys)
    want = history.weekly_kpis(spark, sf001)
    assert table.select(*want.columns).exceptAll(want).count() == 0
    assert table.count() == want.count()
