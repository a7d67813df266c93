"""Dispatch vectors on made-up fleets and invariants on the sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from cityflow.operators.dispatch import match_requests
from cityflow.operators.zones import load_zones, zone_proximity
from cityflow.plans import live

T0 = dt.datetime(2024, 3, 4, 8, 0, 3)
ZS = "line_no int, zone_id string, zone_name string, lon_min string, lon_max string, lat_min string, lat_max string"
POS = "zone_id int, event_time timestamp, taxi_id string, status string"
REQ = "trip_id string, rider_id string, origin_zone int, destination_zone int, requested_at timestamp, msg_id long, " \
      "call_type string"


def _zones(spark):
    return load_zones(spark.createDataFrame([(1, "1", "A", "0.00", "0.01", "0", "0.01"),
                                             (2, "2", "B", "0.02", "0.03", "0", "0.01"),
                                             (3, "3", "C", "0.10", "0.11", "0", "0.01")], ZS))


def _run(spark, pos, req):
    z = _zones(spark)
    return {r["trip_id"]: r for r in match_requests(spark.createDataFrame(req, REQ), spark.createDataFrame(pos, POS),
                                                     z, zone_proximity(z)).collect()}


def test_oldest_free_taxi_in_zone(spark):
    pos = [(1, T0 - dt.timedelta(seconds=20), "old", "available"), (1, T0 - dt.timedelta(seconds=5), "new", "available")]
    out = _run(spark, pos, [("r1", "u", 1, 2, T0, 1, "A")])
    assert out["r1"]["taxi_id"] == "old" and out["r1"]["eta_seconds"] == 10 and out["r1"]["matched_within_sla"]


def test_fallback_to_nearest_zone_and_unmatched(spark):
    pos = [(3, T0 - dt.timedelta(seconds=20), "far", "available"), (2, T0 - dt.timedelta(seconds=20), "near", "available")]
    out = _run(spark, pos, [("r1", "u", 1, 2, T0, 1, "A")])
    r = out["r1"]
    assert r["taxi_id"] == "near" and r["taxi_zone"] == 2 and not r["matched_within_sla"]
    assert r["matched_at"] == T0 + dt.timedelta(seconds=5)
    none = _run(spark, [(2, T0 - dt.timedelta(seconds=20), "busy", "busy")], [("r2", "u", 1, 2, T0, 1, "A")])
    assert none["r2"]["taxi_id"] is None


def test_one_taxi_two_requests(spark):
    pos = [(1, T0 - dt.timedelta(seconds=2), "solo", "available")]
    out = _run(spark, pos, [("r1", "u", 1, 2, T0, 1, "A"), ("r2", "v", 1, 2, T0 + dt.timedelta(seconds=1), 2, "A")])
    assert out["r1"]["taxi_id"] == "solo" and out["r2"]["taxi_id"] is None


def test_invariants_on_sample(spark, sf001):
    outcomes = live.match_outcomes(spark, sf001)
    lp = live.LivePipeline(spark, sf001)
    assert outcomes.count() == lp.unique_requests.count() == outcomes.select("trip_id").distinct().count()
    m = outcomes.where(F.col("taxi_id").isNotNull()).select("taxi_id", "matched_at", "last_ping").collect()
    by_taxi = {}
    for r in m:
        by_taxi.setdefault(r["taxi_id"], []).append((r["matched_at"], r["last_ping"]))
    for lst in by_taxi.values():
        lst.sort()
        for (a, _), (b, ping) in zip(lst, lst[1:]):
            assert b >= a + dt.timedelta(seconds=10) or ping > a


def test_silent_taxi_stays_free_and_parts_do_not_matter(spark):
    z, pos = _zones(spark), [(1, T0 - dt.timedelta(hours=3), f"t{i}", "available") for i in range(4)]
    req = [(f"r{i}", "u", 1, 2, T0 + dt.timedelta(seconds=120 * i), i, "A") for i in range(4)]
    found = [sorted(match_requests(spark.createDataFrame(req, REQ), spark.createDataFrame(pos, POS), z, zone_proximity(z),
                                   events_per_part=n).select("trip_id", "taxi_id").collect()) for n in (1000, 2)]
    assert found[0] == found[1] and all(r["taxi_id"] for r in found[0])


def test_leases_and_waiting_requests_cross_edges(spark):
    z, edge = _zones(spark), dt.datetime(2024, 3, 4, 8, 5)
    pos = spark.createDataFrame([(1, edge - dt.timedelta(seconds=60 - i), f"t{i}", "available") for i in range(3)], POS)
    # the fourth request waits for the lease of t0, which ends before its second try in another zone
    req = spark.createDataFrame([(f"r{i}", "u", zone, 2, edge + dt.timedelta(seconds=s), i, "A")
                                 for i, (zone, s) in enumerate([(1, -2), (1, -1), (1, 1), (2, 4)])], REQ)
    for n in (1000, 1):
        found = match_requests(req, pos, z, zone_proximity(z), events_per_part=n)
        assert sorted((r["trip_id"], r["taxi_id"]) for r in found.collect()) == [
            ("r0", "t0"), ("r1", "t1"), ("r2", "t2"), ("r3", "t0")]


def test_many_parts_give_the_outcomes_of_one(spark, sf001):
    lp = live.LivePipeline(spark, sf001)
    # a tenth of the fleet, so that leases and waiting requests matter at every edge
    few, requests = lp.positions.where("crc32(taxi_id) % 10 = 0"), lp.unique_requests
    one, many = (match_requests(requests, few, lp.zones, zone_proximity(lp.zones), events_per_part=n) for n in (10**6, 300))
    assert one.where("taxi_id is null").count() > 0 and one.where("not matched_within_sla").count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
