"""Demand windows, fleet state and stored-position queries on small made-up inputs and against brute force."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from cityflow.operators import demand as dm
from cityflow.operators import fleet as fl
from cityflow.plans import live

T0 = dt.datetime(2024, 3, 4, 8, 0, 0)
POS = "city string, zone_id int, event_time timestamp, taxi_id string, status string"
REQ = "trip_id string, origin_zone int, requested_at timestamp"


def test_ratio_examples(spark):
    pos = spark.createDataFrame([("c", 3, T0, "a", "available"), ("c", 3, T0 + dt.timedelta(seconds=5), "a", "busy"),
                                 ("c", 3, T0 + dt.timedelta(seconds=9), "b", "offline")], POS)
    req = spark.createDataFrame([("t1", 3, T0), ("t2", 3, T0 + dt.timedelta(seconds=1)),
                                 ("t3", 3, T0 + dt.timedelta(seconds=29)), ("t4", 4, T0), ("t5", 4, T0)], REQ)
    out = {r["zone_id"]: r for r in dm.zone_demand(pos, req, "c").collect()}
    assert (out[3]["active_vehicles"], out[3]["pending_requests"], out[3]["ratio"]) == (2, 3, 1.5)
    assert (out[4]["active_vehicles"], out[4]["pending_requests"], out[4]["ratio"]) == (0, 2, 2.0)
    short = dm.shortage_windows(dm.zone_demand(pos, req, "c")).collect()
    assert {(r["zone_id"], r["shortfall"]) for r in short} == {(3, 1), (4, 2)}


def test_demand_matches_brute_force(spark, sf001):
    lp = live.LivePipeline(spark, sf001)
    got = {(r["zone_id"], r["window_start"]): (r["active_vehicles"], r["pending_requests"])
           for r in lp.demand.collect()}
    taxis, reqs = defaultdict(set), defaultdict(int)

    def win(t):
        return dt.datetime.fromtimestamp(int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 30 * 30,
                                         dt.timezone.utc).replace(tzinfo=None)

    for r in lp.positions.select("zone_id", "event_time", "taxi_id").collect():
        taxis[(r["zone_id"], win(r["event_time"]))].add(r["taxi_id"])
    for r in lp.on_time_requests.select("origin_zone", "requested_at").collect():
        reqs[(r["origin_zone"], win(r["requested_at"]))] += 1
    want = {k: (len(taxis.get(k, ())), reqs.get(k, 0)) for k in set(taxis) | set(reqs)}
    assert got == want


def test_snapshot_drops_offline_after_latest(spark):
    pos = spark.createDataFrame([
        ("c", 1, T0, "a", "available"), ("c", 2, T0 + dt.timedelta(seconds=10), "a", "OFFLINE"),
        ("c", 1, T0, "b", "offline"), ("c", 4, T0 + dt.timedelta(seconds=10), "b", "available"),
        ("c", 5, T0 + dt.timedelta(seconds=10), "d", "busy"), ("c", 3, T0 + dt.timedelta(seconds=10), "d", "busy")],
        POS).withColumn("lat", F.lit(0.0)).withColumn("lon", F.lit(0.0))
    snap = {r["taxi_id"]: r["zone_id"] for r in fl.fleet_snapshot(pos).collect()}
    assert snap == {"b": 4, "d": 3}
    earlier = {r["taxi_id"] for r in fl.fleet_snapshot(pos, T0).collect()}
    assert earlier == {"a"}


def test_freshness_ranks_and_cadence(spark):
    rows = [(T0, T0 + dt.timedelta(seconds=s)) for s in (1, 2, 3, 4, 0, -1, 4000)]
    df = spark.createDataFrame(rows, "event_time timestamp, received_at timestamp")
    r = fl.freshness_report(df).first()
    assert r["n"] == 4 and r["p50_s"] == 3.0 and r["p95_s"] == 4.0 and r["max_s"] == 4.0 and r["passes"]
    empty = fl.freshness_report(df.where("false")).first()
    assert empty["n"] == 0 and empty["p95_s"] is None and not empty["passes"]
    d = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s)) for s in (0, 30, 60, 600, 630)],
                              "zone_id int, window_start timestamp")
    c = dm.update_cadence(d).first()
    assert c["n_gaps"] == 3 and c["mean_gap_s"] == 30.0 and c["passes"]


def test_recent_and_activity_laws(spark, sf001):
    lp = live.LivePipeline(spark, sf001)
    now = lp.as_of()
    recent = live.recent_positions_now(spark, sf001, as_of=now, seconds=3600).collect()
    assert all(now - dt.timedelta(seconds=3600) <= r["event_time"] <= now for r in recent)
    act = live.fleet_activity_today(spark, sf001).collect()
    total = [r for r in act if r["zone_id"] is None][0]
    assert total["n_pings"] == sum(r["n_pings"] for r in act if r["zone_id"] is not None)
    approx = live.approx_distinct_taxis(spark, sf001).collect()
    assert all(r["approx_taxis"] <= r["n_pings"] for r in approx)
