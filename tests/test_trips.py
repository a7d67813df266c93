"""Track remapping, lengths, resampling, KPIs, prices and time shifts."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from cityflow.config import CITY_FRAME, TRACK_FRAME
from cityflow.functions.geo import remap_point
from cityflow.functions.timefmt import week_start
from cityflow.operators import kpis as kp
from cityflow.operators import tracks as tr
from cityflow.operators import trips as tp
from cityflow.plans import history


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0)))


def test_remap_corners_and_clamp(spark):
    src, dst = TRACK_FRAME, CITY_FRAME
    pts = [(src.lon_min, src.lat_min), (src.lon_max, src.lat_max), ((src.lon_min + src.lon_max) / 2,
           (src.lat_min + src.lat_max) / 2), (src.lon_max + 1, src.lat_min), (None, 41.15)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y, c = remap_point("lon", "lat", src, dst)
    out = df.select(x.alias("x"), y.alias("y"), c.alias("c")).collect()
    assert abs(out[0]["x"] - dst.lon_min) < 1e-9 and abs(out[0]["y"] - dst.lat_min) < 1e-9 and not out[0]["c"]
    assert abs(out[1]["x"] - dst.lon_max) < 1e-9 and abs(out[1]["y"] - dst.lat_max) < 1e-9
    assert abs(out[2]["x"] - (dst.lon_min + dst.lon_max) / 2) < 1e-9
    assert abs(out[3]["x"] - dst.lon_max) < 1e-9 and out[3]["c"]
    assert out[4]["x"] is None and not out[4]["c"]


def test_track_length_and_resample_match_numpy(spark, sf001):
    tracks = history.TripHistory(spark, sf001).tracks
    pts = tr.remap_track_points(tracks).collect()
    by_trip = {}
    for r in pts:
        by_trip.setdefault(r["trip_id"], []).append((r["point_index"], r["lon"], r["lat"]))
    lengths = {r["trip_id"]: r["length_km"] for r in tr.track_lengths(tracks).collect()}
    for tid, p in by_trip.items():
        p.sort()
        want = sum(_hav(a[1], a[2], b[1], b[2]) for a, b in zip(p, p[1:])
                   if None not in (a[1], a[2], b[1], b[2]))
        assert math.isclose(lengths[tid], want, rel_tol=1e-9, abs_tol=1e-9)
    rs = tr.resample_tracks(tracks).collect()
    for r in rs:
        p = [(x, y) for _, x, y in sorted(by_trip[r["trip_id"]]) if x is not None and y is not None]
        n = min(max(len(p), 2), 400)
        assert len(r["rs_lon"]) == n
        assert (r["rs_lon"][0], r["rs_lat"][0]) == p[0] and (r["rs_lon"][-1], r["rs_lat"][-1]) == p[-1]


def test_resample_spacing():
    tracks = [([0.0, 0.01, 0.03], [0.0, 0.0, 0.0]), ([1.0], [2.0]), ([5.0, 5.0, 5.0], [1.0, 1.0, 1.0]), ([0.03, 0.0], [0.0, 0.0])]
    lon, lat, n = tr.resample_paths(*(np.concatenate([t[i] for t in tracks]) for i in (0, 1)), np.array([3, 1, 3, 2]))
    assert list(n) == [3, 2, 3, 2]
    assert np.allclose(lon, [0.0, 0.015, 0.03, 1.0, 1.0, 5.0, 5.0, 5.0, 0.03, 0.0])
    assert np.allclose(lat, [0.0] * 3 + [2.0] * 2 + [1.0] * 3 + [0.0] * 2)


def test_resampled_batches_match_single_tracks():
    rng = np.random.default_rng(1)
    tracks = [np.cumsum(rng.normal(0, 0.001, (m, 2)) * (rng.random((m, 1)) > 0.2), 0) + 30 for m in rng.integers(1, 600, 80)]
    lon, lat, n = tr.resample_paths(*np.concatenate(tracks).T, np.array([len(t) for t in tracks]))
    ends = np.cumsum(n)
    for t, end, count in zip(tracks, ends, n):
        way = np.concatenate(([0.0], np.cumsum([_hav(*a, *b) for a, b in zip(t, t[1:])])))
        at = np.linspace(0, way[-1], min(max(len(t), 2), 400))
        assert count == len(at)
        for c, got in zip(t.T, (lon, lat)):
            assert np.allclose(got[end - count:end], np.interp(at, way, c), atol=1e-9)


def test_replay_pings_speed(spark):
    df = spark.createDataFrame([("t", "x", 0, [0.0, 0.0, 0.01], [0.0, 0.0, 0.0])],
                               "trip_id string, taxi_id string, start_epoch long, rs_lon array<double>, rs_lat array<double>")
    out = tr.tracks_to_pings(df).orderBy("seq").collect()
    assert [r["speed_kmh"] for r in out[:2]] == [0.0, 0.0]
    assert out[2]["speed_kmh"] == round(_hav(0, 0, 0.01, 0) / 15 * 3600, 2)
    assert out[2]["event_time"] == dt.datetime(1970, 1, 1, 0, 0, 30)


def test_week_start_and_prices(spark):
    d = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 0),), (dt.datetime(2024, 1, 1, 0, 0),)], "t timestamp")
    assert [r[0] for r in d.select(week_start("t")).collect()] == [dt.date(2024, 1, 1)] * 2
    est = spark.createDataFrame([("a", 4.0, 12, 600), ("b", 4.0, 20, 600), ("c", 0.1, 12, 60)],
                                "trip_id string, km double, hour int, duration_s long")
    fares = {r["trip_id"]: r["fare"] for r in tp.price_trips(est).collect()}
    assert fares == {"a": 27.0, "b": 40.5, "c": 10.0}


def test_kpi_laws(spark, sf001):
    h = history.TripHistory(spark, sf001)
    hourly = kp.hourly_trip_counts(h.kpi_base).collect()
    tot, parts = {}, {}
    for r in hourly:
        k = (r["week_start"], r["hour_of_day"])
        if r["zone_id"] == 0:
            tot[k] = r["trip_count"]
        else:
            parts[k] = parts.get(k, 0) + r["trip_count"]
    assert tot == parts
    peaks = kp.peak_hours(h.kpi_base).collect()
    assert max(r["rank"] for r in peaks) <= 3
    od = history.od_flows(spark, sf001).groupBy("origin_zone_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in od)
    heat = history.weekday_hour_heatmap(spark, sf001)
    assert heat.count() == 168 and heat.agg(F.sum("trips")).first()[0] == h.curated.count()


def test_dedup_keeps_earliest_then_longest(spark):
    cols = "trip_id string, call_type string, origin_call string, origin_stand string, taxi_id string, " \
           "start_epoch long, day_type string, missing_data boolean, polyline string"
    rows = [("t", "A", None, None, "x", 10, "A", False, "[[1,2],[3,4]]"),
            ("t", "A", None, None, "x", 10, "A", False, "[[1,2],[3,4],[5,6]]"),
            ("t", "A", None, None, "x", 11, "A", False, "[[1,2],[3,4],[5,6],[7,8]]"),
            ("u", "B", None, None, "y", 5, "A", True, "[[1,2]]"),
            ("v", "B", None, None, "y", 5, "A", None, " [] ")]
    out = tr.dedup_tracks(spark.createDataFrame(rows, cols)).collect()
    assert len(out) == 1 and out[0]["polyline"] == "[[1,2],[3,4],[5,6]]"


def test_shift_weeks(spark):
    df = spark.createDataFrame([("t", dt.datetime(2014, 1, 1, 10, 0))], "trip_id string, start_time timestamp")
    plain = tp.shift_times(df).first()
    weeks = tp.shift_times(df, round_to_weeks=True).first()
    assert plain["shifted_time"] == dt.datetime(2024, 1, 1, 10, 0) and not plain["weekday_kept"]
    assert weeks["weekday_kept"] and weeks["hour"] == 10
