"""Measures on small made-up tables whose results can be worked out by hand, and laws on the sample tables."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cityflow.operators import analytics as an
from cityflow.operators import demand as dm
from cityflow.operators import dispatch as dp
from cityflow.operators import events as ev
from cityflow.operators import fleet as fl
from cityflow.operators import metered as mt
from cityflow.operators import quality as ql
from cityflow.operators import roads as rd
from cityflow.operators.routing import route_pairs
from cityflow.operators import trips as tp
from cityflow.operators.zones import load_zones
from cityflow.plans import city, live

T0 = dt.datetime(2024, 3, 4, 8)
POS = "city string, zone_id int, event_time timestamp, taxi_id string, status string"
ZONES = [(1, "1", " A\t", "0", "0.02", "0", "0.02"), (2, "2", "B", "0.03", "0.05", "0", "0.02")]
ZONE_FIELDS = "line_no int, zone_id string, zone_name string, lon_min string, lon_max string, lat_min string, lat_max string"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_raw_point_among_stored_positions_is_reported(spark):
    zones = load_zones(spark.createDataFrame(ZONES, ZONE_FIELDS))
    pos = spark.createDataFrame([("c", 1, T0, "ok", 0.01, 0.01), ("c", 1, T0, "near", 0.0149, 0.01), ("c", 1, T0, "raw", 0.0151, 0.01),
                                 ("c", 2, T0, "far", 5.0, 5.0)], "city string, zone_id int, event_time timestamp, taxi_id string, lon double, lat double")
    assert sorted(r["taxi_id"] for r in fl.anonymization_violations(pos, zones, 0.005).collect()) == ["far", "raw"]
    assert zones.where("zone_id = 1").first()["zone_name"] == "A"


def test_silence_and_empty_cruising(spark):
    pos = spark.createDataFrame([("c", 1, at(0), "a", "available"), ("c", 2, at(60), "a", "BUSY"), ("c", 1, at(60), "a", "Busy"),
                                 ("c", 2, at(100), "a", "busy"), ("c", 1, at(220), "a", "offline"), ("c", 1, at(900), "a", "available"),
                                 ("c", 1, at(1019.5), "a", "busy"), ("c", 9, at(0), "b", "available")], POS)
    assert rows(fl.blackouts(pos)) == [("a", at(100), at(220), 120.0, 2, 1)]
    assert rows(fl.blackouts(pos, 119.5)) == [("a", at(100), at(220), 120.0, 2, 1), ("a", at(900), at(1019.5), 119.5, 1, 1)]
    assert rows(fl.empty_cruising(pos)) == [(0, T0, 179.5, 40.0, 179.5 / 219.5), (1, T0, 179.5, 40.0, 179.5 / 219.5)]


def test_live_trips_start_and_end_in_the_lowest_zone(spark, sf0001, scratch_dir):
    zones = load_zones(spark.createDataFrame(ZONES, ZONE_FIELDS))
    accepted = spark.createDataFrame([("t", "x", 2, at(0)), ("t", "x", 1, at(9)), ("t", "x", 2, at(9)), ("t", "x", 1, at(9)), ("t", "", 1, at(5))],
                                     "taxi_id string, trip_id string, zone_id int, event_time timestamp")
    (r,) = fl.live_trips(accepted, zones).collect()
    assert (r["n_points"], r["origin_zone_name"], r["dest_zone_name"], r["end_time"], r["year_month"]) == (2, "B", "A", at(9), "2024-03")
    out = f"{scratch_dir}/trips"
    other = live.live_trip_history(spark, sf0001).limit(1).withColumn("year_month", F.lit("1999-01"))
    other.write.partitionBy("year_month").parquet(out)
    n = live.run_live_trip_history(spark, sf0001, out)
    assert live.run_live_trip_history(spark, sf0001, out) == n > 0
    written = spark.read.parquet(out)
    assert written.count() == n + 1 and written.where("year_month = '1999-01'").count() == 1


def test_recent_positions_and_demand(spark):
    pos = spark.createDataFrame([("c", z, at(s), f"t{s}", None) for s, z in ((0, 1), (1, 1), (30, 2), (31, 1), (32, 1))], POS) \
               .withColumns({"lat": F.lit(0.0), "lon": F.lit(0.0)})
    assert [r["taxi_id"] for r in fl.recent_positions(pos, at(31)).collect()] == ["t31", "t30", "t1"]
    assert [r["taxi_id"] for r in fl.recent_positions(pos, at(31), zone_id=2).collect()] == ["t30"]
    demand = spark.createDataFrame([(z, at(30 * i), 1, 1, 1.0) for z in (1, 2) for i in range(5)],
                                   "zone_id int, window_start timestamp, active_vehicles int, pending_requests int, ratio double")
    assert {(r[0], r[1]) for r in dm.recent_demand(demand, 2).collect()} == {(z, at(30 * i)) for z in (1, 2) for i in (3, 4)}
    assert {r[1] for r in dm.recent_demand(demand, start=at(30), end=at(60)).collect()} == {at(30), at(60)}


def test_unified_events_keep_every_row(spark):
    pos = spark.createDataFrame([("c", 1, T0, "a", "busy")] * 2, POS)
    req = spark.createDataFrame([(3, T0, "r")], "origin_zone int, requested_at timestamp, trip_id string")
    assert rows(ev.unify_events(pos, req)) == [("REQUEST", 3, T0, "r"), ("VEHICLE", 1, T0, "a"), ("VEHICLE", 1, T0, "a")]


def test_match_records_and_quality(spark):
    outcomes = spark.createDataFrame(
        [("r1", "u", 1, 2, at(0), "A", "t", 10, True), ("r2", "u", 1, 2, at(1), "A", "t", 20, False), ("r3", "u", 2, 1, at(2), "B", None, None, None),
         ("r4", "u", 3, 1, at(-86_400), "B", "t", 90, True)],
        "trip_id string, rider_id string, origin_zone int, destination_zone int, requested_at timestamp, call_type string, "
        "taxi_id string, eta_seconds int, matched_within_sla boolean")
    trips = dp.trip_records(outcomes, "c")
    assert {(r["trip_id"], r["status"], float(r["fare"]), r["date_bucket"]) for r in trips.collect()} == {
        ("r1", "matched", 10.0, T0.date()), ("r2", "matched", 10.0, T0.date()), ("r4", "matched", 10.0, at(-86_400).date())}
    assert [r["trip_id"] for r in dp.unmatched(outcomes).collect()] == ["r3"]
    q = dp.match_quality(outcomes, at(2)).first()
    assert (q["n_requests"], q["sla_match_share"], q["unmatched_rate"], q["top_zones"]) == (3, 1 / 3, 1 / 3, [1, 2])
    assert rows(dp.daily_scorecard(trips, T0.date())) == [(T0.date(), 2, 10.0, 15.0)]


def test_hours_are_local(spark):
    # noon in UTC is an hour later in the city, and late Sunday in UTC is Monday there
    trips = spark.createDataFrame([(dt.datetime(2014, 1, 8, 12), "A"), (dt.datetime(2014, 1, 5, 23, 30), None)], "start_time timestamp, call_type string")
    assert {r["hour"] for r in an.hourly_profile(trips, "Europe/Paris").collect() if r["trips"]} == {13, 0}
    shares = {(r["kind"], r["bucket"]): r["share"] for r in an.temporal_shares(trips, "Europe/Paris").collect()}
    assert shares["weekend", "weekday"] == 1.0 and shares["hour", "13"] == shares["call_type", "B"] == 0.5


def test_durations_fares_and_revenue(spark):
    trips = spark.createDataFrame([("a", "t", dt.datetime(2024, 3, 3, 14), 8000.0, 9.0, False), ("b", "t", dt.datetime(2024, 3, 4, 14), None, 2.0, True),
                                   ("c", "t", dt.datetime(2024, 3, 4, 22), None, None, None)],
                                  "trip_id string, taxi_id string, start_time timestamp, route_m double, distance_km double, inbound boolean")
    full = tp.with_fare(tp.with_duration(trips))
    got = {r["trip_id"]: r for r in full.collect()}
    assert (got["a"]["km"], got["a"]["routed"], got["a"]["duration_s"]) == (8.0, True, int(8 / 28 * 3600))
    assert got["a"]["fare"] == round((7 + 3.5 * 8 + 0.6 * 1028 / 60) * 2) / 2
    assert math.isclose(got["b"]["km"], 2 * 1.42) and not got["b"]["routed"]
    weeks = {r["week_start"].isoformat(): r for r in tp.weekly_revenue(full.withColumn("fare", F.when(F.col("trip_id") != "c", F.col("fare")))).collect()}
    assert weeks["2024-02-26"]["revenue"] == got["a"]["fare"] and weeks["2024-03-04"]["trips"] == 2
    assert weeks["2024-03-04"]["revenue"] == got["b"]["fare"] and math.isclose(weeks["2024-03-04"]["km"], 2.84)


def test_detours_and_segment_load(spark, sf0001):
    m = city.CityModel(spark, sf0001)
    edges = spark.createDataFrame([(1, 2, 0, 5.0, None), (2, 3, 0, 1.0, None), (3, 1, 0, 1.0, None)],
                                  "src long, dst long, edge_key int, length_m double, geometry array<array<double>>")
    pairs = spark.createDataFrame([(1, 2), (2, 1)], "origin_node long, dest_node long")
    assert {r["route_m"] for r in route_pairs(pairs, m.nodes, rd.both_ways(edges)).collect()} == {2.0}
    for r in city.one_way_detours(spark, sf0001).collect():
        assert r["cut_off"] == (r["route_m"] is None) and (r["cut_off"] or r["open_m"] <= r["route_m"] + 1e-6)
    load = city.road_segment_load(spark, sf0001).agg(F.sum(F.col("n_trips") * F.col("length_m"))).first()[0]
    assert math.isclose(load, m.routes.agg(F.sum("route_m")).first()[0], rel_tol=1e-9)


def test_metered_cells_and_histogram(spark):
    cells = spark.createDataFrame([("0_1", 8, 2, 1.0, 10.0), ("0_1", 8, 2, 3.0, 20.0), ("0_1", 9, 2, 1.0, 5.0)],
                                  "grid_cell string, hour int, day_of_week int, trip_km double, fare_amount double")
    assert rows(mt.cell_demand(cells)) == [("0_1", 8, 2, 2, 2.0, 15.0), ("0_1", 9, 2, 1, 1.0, 5.0)]
    values = spark.createDataFrame([(float(v),) for v in (0, 1, 1, 2, 9, 10)], "v double")
    assert mt.distribution(values, "v", bins=5).first()["histogram"] == [3, 1, 0, 0, 2]


def test_prediction_scores_and_trip_checks(spark):
    predicted = spark.createDataFrame([("a", 100.0, 0.0, 0.0), ("b", 50.0, 0.0, 1.0), ("z", 1.0, 0.0, 0.0)],
                                      "trip_id string, pred_seconds double, pred_lon double, pred_lat double")
    truth = spark.createDataFrame([("a", 130.0, 0.0, 0.0), ("b", 90.0, 0.0, 0.0)], "trip_id string, seconds double, dest_lon double, dest_lat double")
    r = ql.score_predictions(predicted, truth).first()
    assert r["n_scored"] == 2 and math.isclose(r["rmse_seconds"], math.sqrt((900 + 1600) / 2)) and math.isclose(r["mean_dest_km"], 55.6, abs_tol=0.1)
    trip = ("a", -7.6, 33.55, 3, True, 5.0, 600, 30.0, T0)
    routed = spark.createDataFrame([trip, trip, (None, 0.0, 0.0, 0, False, 500.0, 1, 1.0, T0)],
                                   "trip_id string, origin_lon double, origin_lat double, origin_zone_id int, routed boolean, km double, "
                                   "duration_s long, fare double, start_time timestamp")
    checks = {c["check"]: (c["value"], c["passes"]) for c in ql.check_trips(routed).collect()}
    assert checks["missing_ids"] == (1.0, False) and checks["repeated_ids"] == (1.0, False)
    assert checks["share_with_route"] == (2 / 3, True) and checks["share_plausible_km"] == (2 / 3, False)
    assert checks["evening_to_night"] == (None, False)
