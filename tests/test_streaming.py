"""Streaming jobs over file drops: stream equals batch across a restart from the checkpoint."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from cityflow.operators.dispatch import match_requests
from cityflow.operators.zones import zone_proximity
from cityflow.plans import live
from cityflow.sources.logs import read_log_stream
from cityflow.sources.tables import SCHEMAS
from cityflow.streaming.archive import read_archive, start_archive
from cityflow.streaming.demand import DemandJob, demand_stream, read_demand, read_timely_requests, start_request_gate
from cityflow.streaming.fleet_state import FleetStateJob, fleet_state_stream, read_fleet
from cityflow.streaming.matcher import TripMatcherJob, read_outcomes
from cityflow.streaming.normalizer import GpsNormalizerJob, read_positions, read_reject_counts
from cityflow.operators.zones import load_zones

POSITION_STREAM_SCHEMA = ("city string, zone_id int, event_time timestamp, taxi_id string, lat double, lon double, "
                          "speed double, status string, msg_id long, received_at timestamp, ts_text string, "
                          "trip_id string, version int")


def _drop_chunks(spark, src, dst, n_chunks, first, last):
    """Append msg_id-ordered chunks [first, last) of a log as one file each (stream input)."""
    log = spark.read.parquet(src)
    lo, hi = log.agg(F.min("msg_id"), F.max("msg_id")).first()
    step = (hi - lo) // n_chunks + 1
    for i in range(first, last):
        log.where((F.col("msg_id") >= lo + i * step) & (F.col("msg_id") < lo + (i + 1) * step)) \
           .coalesce(1).write.mode("append").parquet(dst)


def test_normalizer_stream_equals_batch_across_restart(spark, sf001, scratch_dir):
    inbox, out, ck = (os.path.join(scratch_dir, x) for x in ("inbox", "out", "ck"))
    zones = load_zones(spark.read.parquet(f"{sf001}/zone_rows.parquet"))
    job = GpsNormalizerJob(spark, zones, out)
    _drop_chunks(spark, f"{sf001}/ping_log.parquet", inbox, 4, 0, 2)
    q = job.start(read_log_stream(spark, inbox, "ping_log", 1), ck, {"availableNow": True})
    q.awaitTermination()
    _drop_chunks(spark, f"{sf001}/ping_log.parquet", inbox, 4, 2, 4)
    q = GpsNormalizerJob(spark, zones, out).start(read_log_stream(spark, inbox, "ping_log", 1), ck,
                                                  {"availableNow": True})
    q.awaitTermination()
    cols = live.POSITION_COLUMNS
    streamed = read_positions(spark, out).select(*cols)
    batch = live.gps_positions(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    got = {r["outcome"]: r["n_messages"] for r in read_reject_counts(spark, out).collect()}
    want = {r["outcome"]: r["n_messages"] for r in live.ping_reject_counts(spark, sf001).collect()}
    assert got == want

    # live fleet state over the stored position stream equals the batch snapshot
    pos_stream = spark.readStream.schema(POSITION_STREAM_SCHEMA).parquet(f"{out}/positions")
    fq = FleetStateJob(out).start(fleet_state_stream(pos_stream), os.path.join(scratch_dir, "ck_fleet"),
                                  {"availableNow": True})
    fq.awaitTermination()
    fleet = read_fleet(spark, out)
    want_fleet = live.live_fleet_state(spark, sf001)
    assert fleet.exceptAll(want_fleet).count() == 0 and want_fleet.exceptAll(fleet).count() == 0

    # demand: late and repeated requests are left out as in the batch query, across a restart
    req_inbox = os.path.join(scratch_dir, "req_inbox")
    for first, last in ((0, 2), (2, 4)):
        _drop_chunks(spark, f"{sf001}/request_log.parquet", req_inbox, 4, first, last)
        pos_stream = spark.readStream.schema(POSITION_STREAM_SCHEMA).parquet(f"{out}/positions")
        start_request_gate(read_log_stream(spark, req_inbox, "request_log", 1), out, os.path.join(scratch_dir, "ck_gate"),
                           {"availableNow": True}).awaitTermination()
        DemandJob(out).start(demand_stream(pos_stream, read_timely_requests(spark, out)), os.path.join(scratch_dir, "ck_demand"),
                             {"availableNow": True}).awaitTermination()
    streamed, batch = read_demand(spark, out), live.LivePipeline(spark, sf001).demand.select(*read_demand(spark, out).columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_archive_round_trip(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "archive")
    for name, source in (("ping_log", "gps"), ("request_log", "trips")):
        inbox = os.path.join(scratch_dir, f"inbox_{name}")
        _drop_chunks(spark, f"{sf0001}/{name}.parquet", inbox, 1, 0, 1)
        q = start_archive(read_log_stream(spark, inbox, name), source, out,
                          os.path.join(scratch_dir, f"ck_{source}"), {"availableNow": True})
        q.awaitTermination()
    got = read_archive(spark, out)
    want = live.raw_events(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    files = [f for f in os.listdir(os.path.join(out, "log_gps")) if f.endswith(".json.gz")]
    assert len(files) >= spark.read.parquet(f"{sf0001}/ping_log.parquet").count() // 100
    assert SCHEMAS["ping_log"]["payload"].dataType.simpleString() == "string"


ZONE_LINES = [(1, "1", "A", "0.00", "0.01", "0", "0.01"), (2, "2", "B", "0.02", "0.03", "0", "0.01")]
ZONE_FIELDS = "line_no int, zone_id string, zone_name string, lon_min string, lon_max string, lat_min string, lat_max string"
POSITIONS = "event_time timestamp, zone_id int, taxi_id string, status string"
REQUESTS = ("requested_at timestamp, msg_id long, trip_id string, rider_id string, origin_zone int, destination_zone int, "
            "call_type string")


class MatcherRun:
    """A trip matcher that reads one file of positions and of requests per micro-batch and can be restarted."""

    def __init__(self, spark, zones, folder):
        self.spark, self.zones, self.folder = spark, zones, folder
        self.out = os.path.join(folder, "matcher")

    def put(self, positions, requests):
        positions.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "positions"))
        requests.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, "requests"))

    def run(self):
        """Everything that has arrived, in a new process of the job; outcomes so far by trip."""
        read = self.spark.readStream.option("maxFilesPerTrigger", 1)
        requests = read.schema(REQUESTS).parquet(os.path.join(self.folder, "requests")) \
                       .withWatermark("requested_at", "180 seconds").dropDuplicatesWithinWatermark(["trip_id"])
        TripMatcherJob(self.spark, self.zones, self.out).start(
            read.schema(POSITIONS).parquet(os.path.join(self.folder, "positions")), requests,
            os.path.join(self.folder, "checkpoint"), {"availableNow": True}).awaitTermination()
        return read_outcomes(self.spark, self.out)


def test_a_waiting_request_is_tried_again_after_a_restart(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 4, 8)
    at = lambda s: t0 + dt.timedelta(seconds=s)
    job = MatcherRun(spark, load_zones(spark.createDataFrame(ZONE_LINES, ZONE_FIELDS)), scratch_dir)

    def put(positions, requests):
        job.put(spark.createDataFrame([(at(s), zone, taxi, status) for s, zone, taxi, status in positions], POSITIONS),
                spark.createDataFrame([(at(s), n, trip, "u", zone, 3 - zone, "A") for s, n, trip, zone in requests], REQUESTS))

    # r1 takes the taxi of zone 1; r2 finds none there and waits until second 6
    put([(0, 1, "near", "available"), (0, 2, "far", "busy")], [(0, 1, "r1", 1), (1, 2, "r2", 1)])
    first = {r["trip_id"]: r for r in job.run().collect()}
    assert list(first) == ["r1"] and first["r1"]["taxi_id"] == "near" and first["r1"]["matched_within_sla"]
    # the taxi of zone 2 becomes free in time; r3 comes when both are leased and nobody is free until second 13
    put([(5, 2, "far", "available")], [(8, 3, "r3", 1), (8, 3, "r3", 1)])
    second = {r["trip_id"]: r for r in job.run().collect()}
    assert sorted(second) == ["r1", "r2"]
    assert second["r2"]["taxi_id"] == "far" and second["r2"]["matched_at"] == at(6) and not second["r2"]["matched_within_sla"]
    # both taxis went off duty before r3 was due, so it stays without one
    put([(11, 1, "near", "busy"), (12, 2, "far", "offline"), (30, 2, "far", "offline")], [])
    third = {r["trip_id"]: r for r in job.run().collect()}
    assert sorted(third) == ["r1", "r2", "r3"] and third["r3"]["taxi_id"] is None
    assert [json.loads(r["value"])["trip_id"] for r in spark.read.json(f"{job.out}/unmatched").collect()] == ["r3"]


def test_matcher_stream_equals_batch_across_restarts(spark, sf001, scratch_dir):
    lp = live.LivePipeline(spark, sf001)
    # a tenth of the fleet, so that leases and waiting requests matter
    positions = lp.positions.where("crc32(taxi_id) % 10 = 0").select("event_time", "zone_id", "taxi_id", "status").persist()
    requests = lp.unique_requests.select(*[c.split()[0] for c in REQUESTS.split(", ")]).persist()
    job = MatcherRun(spark, lp.zones, scratch_dir)
    for hours in ((0, 6), (6, 12), (12, 24), (24, 72)):
        part = [df.where(F.unix_timestamp(c).between(*(1709510400 + 3600 * h - e for h, e in zip(hours, (0, 1)))))
                for df, c in ((positions, "event_time"), (requests, "requested_at"))]
        job.put(*part)
        if hours[1] in (12, 72):
            streamed = job.run()
    day = requests.where("requested_at >= timestamp'2024-03-04'")
    batch = match_requests(day, positions.where("event_time >= timestamp'2024-03-04'"), lp.zones, zone_proximity(lp.zones))
    settled = streamed.count()
    assert day.count() - 3 <= settled <= day.count()  # the last ones may still wait
    assert streamed.exceptAll(batch).count() == 0
