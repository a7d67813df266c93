"""Readers and message round trips: trip CSV, position messages, calendar fields, latency report."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cityflow.functions.timefmt import add_calendar
from cityflow.operators import events as ev
from cityflow.operators.fleet import latency_report
from cityflow.plans import live
from cityflow.sources.logs import arrival_id
from cityflow.sources.tracks import read_trip_csv


def test_trip_csv_round_trip(spark, sf0001, scratch_dir):
    tracks = spark.read.parquet(f"{sf0001}/trip_tracks.parquet")
    path = os.path.join(scratch_dir, "tracks_csv")
    tracks.toDF("TRIP_ID", "CALL_TYPE", "ORIGIN_CALL", "ORIGIN_STAND", "TAXI_ID", "TIMESTAMP", "DAY_TYPE",
                "MISSING_DATA", "POLYLINE").write.option("header", True).csv(path)
    back = read_trip_csv(spark, path)
    assert back.columns == tracks.columns
    assert back.exceptAll(tracks).count() == 0 and tracks.exceptAll(back).count() == 0


def test_position_messages_parse_back(spark, sf001):
    msgs = live.position_messages(spark, sf001)
    parsed = ev.parse_positions(msgs, default_city="casablanca")
    assert parsed.where(F.col("reject_reason").isNotNull()).count() == 0
    accepted = live.LivePipeline(spark, sf001).accepted_positions
    a = parsed.select("msg_id", "zone_id", "event_time", "taxi_id", "lat", "lon", "speed", "status")
    b = accepted.select("msg_id", "zone_id", "event_time", "taxi_id", "lat", "lon", "speed", "status")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_position_aliases(spark):
    # made-up position messages using the other accepted names
    rows = [(1, '{"zoneId":"3","eventTimeMillis":1709510400000,"taxiId":"t1","speedKmh":"12.5","lat":33.5,"lon":-7.6,'
                '"status":"busy"}'),
            (2, '{"arrondissement_id":4,"timestamp":"2024-03-04T00:00:00Z","taxi_id":"t2","speed":1,'
                '"lat":33.5,"lon":-7.6,"status":"busy"}'),
            (3, '{"zone_id":4,"taxi_id":"t3"}'), (4, "[]")]
    out = {r["msg_id"]: r for r in ev.parse_positions(spark.createDataFrame(rows, "msg_id long, value string"),
                                                       default_city="c").collect()}
    assert out[1]["zone_id"] == 3 and out[1]["event_time"] == dt.datetime(2024, 3, 4) and out[1]["speed"] == 12.5
    assert out[2]["zone_id"] == 4 and out[2]["city"] == "c" and out[2]["reject_reason"] is None
    assert out[3]["reject_reason"] == "bad_events" and out[4]["reject_reason"] == "parse_errors"


def test_calendar_and_latency(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 13, 0), dt.datetime(2024, 1, 7, 13, 0, 4)),
                                (dt.datetime(2024, 1, 5, 1, 0), dt.datetime(2024, 1, 5, 1, 0, 2))],
                               "t timestamp, r timestamp")
    c = {r["t"].day: r for r in add_calendar(df, "t").collect()}
    assert c[7]["week_start"] == dt.date(2024, 1, 1) and c[7]["day_of_week"] == 1 and c[7]["is_weekend"]
    assert c[5]["is_friday"] and c[5]["year_month"] == "2024-01" and c[7]["iso_week"] == 1
    rep = latency_report(df, "t", "r", target_s=5).first()
    assert rep["n"] == 2 and rep["p50_s"] == 4.0 and rep["passes"]


def test_arrival_ids_follow_broker_time_across_partitions(spark):
    rows = [(dt.datetime(2026, 5, 1, 8, 0, 0, 2000), 0, 900), (dt.datetime(2026, 5, 1, 8, 0, 0, 1000), 7, 8191),
            (dt.datetime(2026, 5, 1, 8, 0, 0, 2000), 0, 901), (dt.datetime(2026, 5, 1, 8, 0, 0, 2000), 3, 5)]
    log = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long")
    ids = log.select("partition", "offset", arrival_id(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("i"))
    assert [(r["partition"], r["offset"]) for r in ids.orderBy("i").collect()] == [(7, 8191), (0, 900), (0, 901), (3, 5)]
    assert ids.where("i <= 0").count() == 0
