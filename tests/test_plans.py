"""Physical-plan checks: Python runs only as Arrow-batched pandas steps, and scans read only needed columns."""

import pytest

from cityflow.plans import city, history, live, metered


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [live.zone_shortage_windows, live.gps_positions, history.weekly_kpis,
                                   history.track_length, metered.trip_distribution, city.road_extent],
                         ids=lambda q: q.__name__)
def test_no_row_at_a_time_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(city.road_extent(spark, sf001))
    assert "node_id" not in plan.split("road_nodes")[-1].split("ReadSchema")[1].split("\n")[0]
    plan = _plan(metered.approx_fare_quantiles(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "passenger_count" not in schema and "do_location_id" not in schema


def test_zone_assignment_is_an_equi_join(spark, sf001):
    plan = _plan(history.curated_trips(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan
