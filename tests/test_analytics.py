"""Analytics without a SQL statement of their result: laws, brute force and recovery on synthetic data."""

import math

import numpy as np
from pyspark.sql import functions as F

from cityflow.operators import analytics as an
from cityflow.operators import metered as mt
from cityflow.operators import trips as tp
from cityflow.plans import city, history, live, metered


def test_fare_quantile_rank_error(spark, sf001):
    plausible = metered.plausible_metered_trips(spark, sf001)
    got = {r["pu_location_id"]: r for r in mt.fare_quantiles(plausible).collect()}
    fares = {}
    for r in plausible.select("pu_location_id", "fare_amount").collect():
        fares.setdefault(r["pu_location_id"], []).append(r["fare_amount"])
    for loc, vals in fares.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[loc]["n_trips"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[loc][name]
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(0.01 * n, 1)


def test_sample_is_repeatable_and_sized(spark, sf001):
    a = history.sample_trips_capped(spark, sf001, fraction=0.3, max_rows=100_000, seed=5)
    b = history.sample_trips_capped(spark, sf001, fraction=0.3, max_rows=100_000, seed=5)
    ids_a = {r["trip_id"] for r in a.collect()}
    assert ids_a == {r["trip_id"] for r in b.collect()}
    n = history.curated_trips(spark, sf001).count()
    p = 0.3
    assert abs(len(ids_a) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    capped = history.sample_trips_capped(spark, sf001, fraction=0.9, max_rows=100, seed=5).count()
    assert abs(capped - 100) <= 4 * math.sqrt(100 * (1 - 100 / n)) + 1


def test_share_laws(spark, sf001):
    shares = history.temporal_shares(spark, sf001).groupBy("kind").agg(F.sum("share").alias("s")).collect()
    assert {r["kind"] for r in shares} == {"hour", "weekend", "call_type"}
    assert all(abs(r["s"] - 1) < 1e-9 for r in shares)
    prof = history.hourly_profile(spark, sf001).collect()
    assert len(prof) == 24 and max(r["weight"] for r in prof) == 1.0
    grav = city.gravity_od_matrix(spark, sf001)
    assert grav.count() == 16 * 16
    assert all(abs(r["s"] - 1) < 1e-9 for r in grav.groupBy("origin_zone_id").agg(F.sum("share").alias("s")).collect())


def test_decay_fit_recovers_exponent(spark):
    rng = np.random.default_rng(9)
    beta = 1.9
    # inverse-CDF draws from a density proportional to km^-beta on [0.3, 40]
    u = rng.random(6000)
    a, b = 0.3 ** (1 - beta), 40 ** (1 - beta)
    km = (a + u * (b - a)) ** (1 / (1 - beta))
    # made-up trips: origin at the origin of coordinates, destination due north at the drawn distance
    rows = [(f"t{i}", 0.0, 0.0, 0.0, float(d / 6371.0 * 180 / math.pi)) for i, d in enumerate(km)]
    df = spark.createDataFrame(rows, "trip_id string, origin_lon double, origin_lat double, dest_lon double, dest_lat double")
    r = an.distance_decay_fit(df).first()
    assert r["n_trips"] == 6000 and abs(r["beta"] - beta) < 0.15
    few = an.distance_decay_fit(df.limit(100)).first()
    assert few["beta"] == 1.8


def test_attractiveness_brute_force(spark, sf001):
    m = city.CityModel(spark, sf001)
    zones = m.zones.collect()
    places = spark.read.parquet(f"{sf001}/places.parquet").collect()
    got = {r["zone_id"]: r["n_places"] for r in m.attractiveness.collect()}
    for z in zones:
        want = sum(1 for p in places if z["lon_min"] < p["lon"] < z["lon_max"] and z["lat_min"] < p["lat"] < z["lat_max"])
        assert got[z["zone_id"]] == want


def test_approx_distinct_taxis_accuracy(spark, sf001):
    lp = live.LivePipeline(spark, sf001)
    exact = lp.positions.groupBy("zone_id", F.date_trunc("hour", "event_time").alias("hour_start")) \
                        .agg(F.count_distinct("taxi_id").alias("exact"))
    j = live.approx_distinct_taxis(spark, sf001).join(exact, ["zone_id", "hour_start"]).collect()
    good = sum(1 for r in j if (r["exact"] < 20 and round(r["approx_taxis"]) == r["exact"])
               or (r["exact"] >= 20 and abs(r["approx_taxis"] - r["exact"]) <= 0.1 * r["exact"]))
    assert good >= 0.95 * len(j)


def test_trip_summary_matches_python(spark, sf001):
    cur = history.curated_trips(spark, sf001)
    rows = tp.with_trip_km(cur, "km").select("call_type", "km", "n_points").collect()
    got = {r["call_type"]: r for r in history.trip_summary(spark, sf001).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r["call_type"], []).append(r)
        groups.setdefault(None, []).append(r)
    for k, g in groups.items():
        assert got[k]["n_trips"] == len(g)
        assert math.isclose(got[k]["mean_km"], sum(r["km"] for r in g) / len(g), rel_tol=1e-9)
        assert math.isclose(got[k]["mean_duration_min"], sum(r["n_points"] * 0.25 for r in g) / len(g), rel_tol=1e-9)
