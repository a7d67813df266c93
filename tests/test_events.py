"""Message parsing, lateness and the normalizer's rules, checked against plain-Python versions."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from cityflow.config import CITY_BOX
from cityflow.functions.text import NUMBER_RE
from cityflow.functions.timefmt import ISO_DATETIME_RE
from cityflow.operators import events as ev
from cityflow.operators.zones import load_zones, zone_index
from cityflow.plans import live


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        t = v.strip(" ")
    elif isinstance(v, bool):
        t = "true" if v else "false"
    elif isinstance(v, (int, float)):
        t = repr(v)
    else:
        t = json.dumps(v)
    return t or None


def _num(v):
    t = _text(v)
    return float(t) if t is not None and re.match(NUMBER_RE, t) else None


def _iso(t):
    if t is None or not re.match(ISO_DATETIME_RE, t):
        return None
    try:
        d = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    return d.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_parse_ping(payload):
    if payload is None or payload.strip(" ") == "":
        return "bad_events", None
    try:
        obj = json.loads(payload)
    except ValueError:
        return "parse_errors", None
    if not isinstance(obj, dict):
        return "parse_errors", None
    taxi, ts, status = _text(obj.get("taxi_id")), _text(obj.get("timestamp")), _text(obj.get("status"))
    lat, lon, speed = _num(obj.get("lat")), _num(obj.get("lon")), _num(obj.get("speed"))
    if None in (taxi, ts, status, lat, lon, speed):
        return "bad_events", None
    t = _iso(ts)
    if t is None:
        return "parse_errors", None
    return None, (taxi, t, lat, lon, speed, status, _text(obj.get("trip_id")) or "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_pings_matches_python(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r["msg_id"]: r for r in live.parse_ping_messages(spark, d).collect()}
    raw = spark.read.parquet(f"{d}/ping_log.parquet").select("msg_id", "payload").collect()
    assert len(got) == len(raw)
    for r in raw:
        reason, vals = brute_parse_ping(r["payload"])
        g = got[r["msg_id"]]
        assert g["reject_reason"] == reason, (r["payload"], g)
        if vals:
            assert (g["taxi_id"], g["event_time"], g["lat"], g["lon"], g["speed"], g["status"], g["trip_id"]) == vals


def test_ping_examples(spark):
    rows = [(1, '{"taxi_id":"20000528","timestamp":"2026-04-20T14:30:12Z","lat":33.592312,"lon":-7.612903,'
                '"speed":42.5,"status":"available","trip_id":""}'),
            (2, "not-json"),
            (3, '{"taxi_id":"1","timestamp":"2024-03-04","lat":1,"lon":1,"speed":1,"status":"busy"}'),
            (4, '{"taxi_id":"1","timestamp":"2024-03-04T00:00:00Z","lat":" 33.5 ","lon":"-7.5","speed":"3",'
                '"status":"available","status":null}'),
            (5, "   ")]
    df = spark.createDataFrame([(i, None, None, p) for i, p in rows],
                               "msg_id long, msg_key string, received_at timestamp, payload string")
    out = {r["msg_id"]: r for r in ev.parse_pings(df).collect()}
    assert out[1]["reject_reason"] is None and out[1]["taxi_id"] == "20000528" and out[1]["speed"] == 42.5
    assert out[1]["event_time"] == dt.datetime(2026, 4, 20, 14, 30, 12) and out[1]["trip_id"] == ""
    assert out[2]["reject_reason"] == "parse_errors"
    assert out[3]["reject_reason"] == "parse_errors"
    assert out[4]["reject_reason"] == "bad_events"
    assert out[5]["reject_reason"] == "bad_events"


def test_text_behind_the_object_is_an_error(spark):
    good = ('{"taxi_id":"1","timestamp":"2024-03-04T00:00:00Z","lat":33.5,"lon":-7.5,"speed":3,"status":"busy"}')
    payloads = [good, f" {good}\n", good + good, f"{good} x}}", f"{good},{good}", f"[{good}]", good[:-1], f"{good}]", '"text"', "7"]
    df = spark.createDataFrame([(i, None, None, p) for i, p in enumerate(payloads)],
                               "msg_id long, msg_key string, received_at timestamp, payload string")
    out = {r["msg_id"]: r["reject_reason"] for r in ev.parse_pings(df).collect()}
    assert [out[i] for i in range(len(payloads))] == [None, None] + ["parse_errors"] * 8
    requests = ev.parse_requests(df.drop("msg_key")).where("msg_id between 2 and 9").select("reject_reason").distinct()
    assert [r[0] for r in requests.collect()] == ["parse_errors"]


def test_published_positions_are_read_back_and_incomplete_ones_rejected(spark, sf0001):
    published = live.LivePipeline(spark, sf0001).accepted_positions
    back = live.parse_position_messages(spark, sf0001)
    assert back.where("reject_reason is not null").count() == 0
    columns = ["msg_id", *ev.POSITION_COLUMNS]
    # messages carry the time to the second or finer, as the ping gave it
    assert back.select(*columns).exceptAll(published.select(*columns)).count() == 0 and back.count() == published.count()
    whole = {"zoneId": 3, "eventTimeMillis": "1709510400000", "taxiId": "t", "lat": 33.5, "lon": -7.5, "speedKmh": 4, "status": "busy"}
    rows = [(0, json.dumps(whole))] + [(i, json.dumps({k: v for k, v in whole.items() if k != key}))
                                       for i, key in enumerate(whole, 1)] + [(8, None), (9, " "), (10, "{}{}"), (11, "no")]
    out = ev.parse_positions(spark.createDataFrame(rows, "msg_id long, value string"), "c").collect()
    reasons = {r["msg_id"]: r["reject_reason"] for r in out}
    assert reasons == {0: None, **{i: "bad_events" for i in range(1, 10)}, 10: "parse_errors", 11: "parse_errors"}
    assert all(r["taxi_id"] is None and r["city"] is None for r in out if r["reject_reason"])


def test_only_the_first_message_of_a_trip_counts(spark):
    def request(at, trip):
        return json.dumps({"tripId": trip, "riderId": "r", "originZone": 1, "destinationZone": 2, "callType": "A", "requestedAt": at})

    # the first message of trip b is late, its copy claims a later time
    payloads = [request("2024-03-04T10:00:00Z", "a"), request("2024-03-04T09:00:00Z", "b"), request("2024-03-04T10:00:01Z", "b")]
    log = spark.createDataFrame([(i, _ts("2024-03-04 10:00:00"), p) for i, p in enumerate(payloads)],
                                "msg_id long, received_at timestamp, payload string")
    timely = live.LivePipeline(spark, None, tables={"request_log": log}.__getitem__).on_time_requests
    assert [r["trip_id"] for r in timely.collect()] == ["a"]


def test_request_names_and_rules(spark):
    # made-up request messages for the test
    rows = [(1, '{"tripId":"a","riderId":"r","originZone":"3","destinationZone":4,"requestedAt":"2024-03-04T00:00:00Z",'
                '"callType":"A","trip_id":"ignored"}'),
            (2, '{"trip_id":"b","rider_id":"r","origin_zone":0,"destination_zone":4,"requested_at":"2024-03-04T00:00:00Z",'
                '"call_type":"B"}'),
            (3, '{"trip_id":"c","rider_id":" ","origin_zone":1,"destination_zone":4,"requested_at":"x","call_type":"B"}'),
            (4, '{"trip_id":"d","rider_id":"r","origin_zone":1,"destination_zone":4,"requested_at":"2024-03-04","call_type":"B"}'),
            (5, ""),
            (6, '{"trip_id":"e","rider_id":"r","origin_zone":1,"destination_zone":2,"requested_at":"2024-03-04T00:00:00Z"}')]
    df = spark.createDataFrame([(i, None, p) for i, p in rows], "msg_id long, received_at timestamp, payload string")
    out = {r["msg_id"]: r for r in ev.parse_requests(df).collect()}
    assert out[1]["trip_id"] == "a" and out[1]["origin_zone"] == 3 and out[1]["reject_reason"] is None
    assert out[2]["reject_reason"] == "bad_zone"
    assert out[3]["reject_reason"] == "bad_events"
    assert out[4]["reject_reason"] == "bad_time"
    assert out[5]["reject_reason"] == "parse_errors"
    assert out[6]["reject_reason"] == "bad_events"
    filled = {r["msg_id"]: r for r in ev.parse_requests(df, default_call_type="C").collect()}
    assert filled[6]["reject_reason"] is None and filled[6]["call_type"] == "C"


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_lateness_boundaries(spark):
    t0 = dt.datetime(2024, 3, 4, 17, 0, 0)
    rows = [(1, t0), (2, t0), (3, t0 - dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, "msg_id long, event_time timestamp")
    out = {r["msg_id"]: r["is_late"] for r in ev.tag_late(df, "event_time", lateness_s=0).collect()}
    assert out == {1: False, 2: False, 3: True}
    rows = [(1, _ts("2024-03-04 17:41:59")), (2, _ts("2024-03-04 17:39:59")), (3, _ts("2024-03-04 17:37:59"))]
    df = spark.createDataFrame(rows, "msg_id long, event_time timestamp")
    out = {r["msg_id"]: r["is_late"] for r in ev.tag_late(df, "event_time", lateness_s=180).collect()}
    assert out == {1: False, 2: False, 3: True}


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 500])
def test_watermark_matches_running_max(spark, sf001, rows_per_bucket):
    log = spark.read.parquet(f"{sf001}/ping_log.parquet")
    valid = ev.parse_pings(log).where(F.col("reject_reason").isNull())
    tagged = ev.tag_late(valid, "event_time", 180, rows_per_bucket=rows_per_bucket)
    rows = sorted(tagged.select("msg_id", "event_time", "watermark", "is_late").collect(), key=lambda r: r["msg_id"])
    best = None
    for r in rows:
        wm = None if best is None else best - dt.timedelta(minutes=3)
        assert r["watermark"] == wm
        assert r["is_late"] == (wm is not None and r["event_time"] < wm)
        best = r["event_time"] if best is None else max(best, r["event_time"])


def test_box_and_speed_rules(spark):
    zones = spark.createDataFrame([(1, "1", "Everywhere", "-7.9", "-7.3", "33.3", "33.8")],
                                  "line_no int, zone_id string, zone_name string, lon_min string, lon_max string, "
                                  "lat_min string, lat_max string")
    idx = zone_index(load_zones(zones))
    pts = [(1, -7.6, 33.6, 10.0), (2, -7.8, 33.4, 0.0), (3, -7.4, 33.7, 150.0), (4, -7.81, 33.6, 1.0),
           (5, -7.39, 33.6, 1.0), (6, -7.6, 33.39, 1.0), (7, -7.6, 33.71, 1.0), (8, -7.6, 33.6, 150.0001),
           (9, -7.6, 33.6, -5.0)]
    df = spark.createDataFrame([(i, x, y, s, False) for i, x, y, s in pts],
                               "msg_id long, lon double, lat double, speed double, is_late boolean")
    out = {r["msg_id"]: r["outcome"] for r in ev.classify_pings(df, idx, CITY_BOX).collect()}
    assert [out[i] for i in (1, 2, 3, 9)] == ["accepted"] * 4
    assert [out[i] for i in (4, 5, 6, 7)] == ["invalid_bbox"] * 4
    assert out[8] == "speed_too_high"


def test_reject_counts_cover_every_message(spark, sf001):
    counts = {r["outcome"]: r["n_messages"] for r in live.ping_reject_counts(spark, sf001).collect()}
    assert set(counts) == set(ev.PING_OUTCOMES)
    assert sum(counts.values()) == spark.read.parquet(f"{sf001}/ping_log.parquet").count()


def test_positions_are_centroids_and_unique(spark, sf001):
    pos = live.gps_positions(spark, sf001)
    assert live.anonymization_audit(spark, sf001).count() == 0
    keys = pos.groupBy("city", "zone_id", "event_time", "taxi_id").count()
    assert keys.where(F.col("count") > 1).count() == 0
