"""Streaming trip matcher.

Positions and ride requests arrive as streams. Per city, Spark's state store
keeps the fleet, its leases and the requests that wait. A request without a
taxi in its zone is tried again `fallback_s` after its event time, in the
nearest other zones: when an event of a later time passes by, or, where the
city has none, when its timer fires. Each micro-batch is taken in order of event
time; a request that arrives behind the city's clock is tried at once.

Requests leave the state when they are answered, so a restart from the
checkpoint goes on with the same fleet and the same waiting requests. Outputs
are versioned by micro-batch id (a replayed batch overwrites its own output):

- outcomes/   every request with its taxi (or none), ETA and SLA flag
- trips/      matched trips in the serving layout, keyed by trip id
- unmatched/  JSON messages for requests that found no taxi

Memory: one row per taxi and waiting request of a city, plus its events of one
micro-batch; limit those at the sources. Cities are matched side by side.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cityflow.config import CITY, FALLBACK_SECONDS, LATENESS_SECONDS, LEASE_SECONDS
from cityflow.operators import events as ev
from cityflow.operators.dispatch import PING, REQUEST, Dispatcher, nearest_zones, trip_records, unmatched, with_arrival
from cityflow.operators.zones import zone_proximity
from cityflow.plans.live import unmatched_message_value
from cityflow.sources.sinks import write_version

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_REQUEST = "rider_id string, destination_zone int, requested_us long, call_type string"
_EVENTS = ["city", "event_time", "kind", "at", "zone", "id", "msg_id", "available", "rider_id", "destination_zone", "call_type"]
_OUTCOMES = ("city string, trip_id string, rider_id string, origin_zone int, destination_zone int, requested_us long, "
             "msg_id long, call_type string, taxi_id string, taxi_zone int, last_ping_us long, matched_us long, "
             "same_zone boolean")


def request_stream(request_log: DataFrame, lateness_s: int = LATENESS_SECONDS) -> DataFrame:
    """Valid parsed requests, one per trip id within the watermark."""
    req = ev.parse_requests(request_log).where(F.col("reject_reason").isNull())
    return req.withWatermark("requested_at", f"{lateness_s} seconds").dropDuplicatesWithinWatermark(["trip_id"])


def city_events(positions: DataFrame, requests: DataFrame, city: str = CITY) -> DataFrame:
    """Positions and requests of a city as one stream of events."""
    none = F.lit(None)
    pings = positions.select(
        F.lit(city).alias("city"), "event_time", F.lit(PING).alias("kind"), F.unix_micros("event_time").alias("at"),
        F.col("zone_id").alias("zone"), F.col("taxi_id").alias("id"), F.lit(0).cast("long").alias("msg_id"),
        F.coalesce(F.lower("status") == "available", F.lit(False)).alias("available"),
        none.cast("string").alias("rider_id"), F.lit(0).alias("destination_zone"), none.cast("string").alias("call_type"))
    asked = requests.select(
        F.lit(city).alias("city"), F.col("requested_at").alias("event_time"), F.lit(REQUEST).alias("kind"),
        F.unix_micros("requested_at").alias("at"), F.col("origin_zone").alias("zone"), F.col("trip_id").alias("id"),
        "msg_id", F.lit(False).alias("available"), "rider_id", "destination_zone", "call_type")
    return pings.unionByName(asked).select(*_EVENTS)


class CityMatcher(StatefulProcessor):
    """Moves a city's dispatcher on by the events of each micro-batch and keeps what changed."""

    def __init__(self, nearest: dict[int, list[int]], fallback_s: int, lease_s: int):
        self.nearest, self.fallback_s, self.lease_s = nearest, fallback_s, lease_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.fleet = handle.getMapState("fleet", "taxi_id string", "at long, zone int, available boolean, booked long")
        self.waiting = handle.getMapState("waiting", "trip_id string", f"due long, msg_id long, zone int, {_REQUEST}")
        self.clock = handle.getValueState("clock", "at long")

    def _load(self) -> None:
        """The dispatcher as the last micro-batch left it; outcomes are gathered in self.out."""
        self.out: list[tuple] = []
        self.city = Dispatcher(self.nearest, self.fallback_s, self.lease_s, lambda *outcome: self.out.append(outcome))
        self.known, self.asked = {}, {}
        for (taxi,), (at, zone, available, booked) in self.fleet.iterator():
            self.city.ping(at, zone, taxi, available)
            if booked is not None:
                self.city.booked[taxi] = booked
            self.known[taxi] = (at, zone, available, booked)
        for (trip,), (due, msg_id, zone, *request) in self.waiting.iterator():
            heapq.heappush(self.city.waiting, (due, msg_id, trip, zone))
            self.asked[trip] = (zone, msg_id, *request)
        self.waited = set(self.asked)

    def _save(self, key: tuple) -> Iterator[pd.DataFrame]:
        """Writes what changed and gives the outcomes with their requests."""
        for taxi, (at, zone, available) in self.city.fleet.items():
            now = (at, zone, available, self.city.booked.get(taxi))
            if self.known.get(taxi) != now:
                self.fleet.updateValue((taxi,), now)
        rows = []
        for trip, taxi, zone, ping, at, same_zone in self.out:
            origin, msg_id, rider, destination, asked_at, call_type = self.asked[trip]
            rows.append((key[0], trip, rider, origin, destination, asked_at, msg_id, call_type, taxi, zone, ping, at, same_zone))
            if trip in self.waited:
                self.waiting.removeKey((trip,))
        for due, msg_id, trip, zone in self.city.waiting:
            if trip not in self.waited:
                self.waiting.updateValue((trip,), (due, msg_id, zone, *self.asked[trip][2:]))
                self.handle.registerTimer(-(-due // 1000))
        if rows:
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _OUTCOMES.split(", ")])
            yield frame.astype({c: "Int64" for c in ("taxi_zone", "last_ping_us", "matched_us")})

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        self._load()
        clock = self.clock.get()[0] if self.clock.exists() else 0
        events = pd.concat(rows).sort_values(["at", "kind", "zone", "msg_id", "id"])
        for kind, at, zone, name, msg_id, available, rider, destination, call_type in zip(
                *(events[c].tolist() for c in _EVENTS[2:])):
            clock = max(clock, at)
            if kind == PING:
                self.city.retry(clock)
                self.city.ping(at, zone, name, available)
            else:
                self.asked[name] = (zone, msg_id, rider, destination, at, call_type)
                self.city.retry(clock + 1)
                self.city.request(clock, msg_id, name, zone, at)
        self.clock.update((clock,))
        yield from self._save(key)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        self._load()
        self.city.retry(expiredTimerInfo.getExpiryTimeInMs() * 1000 + 1)
        yield from self._save(key)

    def close(self) -> None:
        pass


class TripMatcherJob:
    def __init__(self, spark: SparkSession, zones: DataFrame, out_dir: str, city: str = CITY,
                 fallback_s: int = FALLBACK_SECONDS, lease_s: int = LEASE_SECONDS):
        self.spark, self.zones, self.city = spark, zones.persist(), city
        self.processor = CityMatcher(nearest_zones(zone_proximity(zones)), fallback_s, lease_s)
        self.out = out_dir.rstrip("/")

    def outcomes(self, positions: DataFrame, requests: DataFrame) -> DataFrame:
        """Outcome of every request of the streams, once it is settled; both streams carry a watermark."""
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        return city_events(positions, requests, self.city).groupBy("city").transformWithStateInPandas(
            self.processor, _OUTCOMES, "append", "eventTime")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        settled = batch.select("trip_id", "rider_id", "origin_zone", "destination_zone", "msg_id", "call_type", "taxi_id",
                               "taxi_zone", "same_zone", F.timestamp_micros("requested_us").alias("requested_at"),
                               F.timestamp_micros("last_ping_us").alias("last_ping"),
                               F.timestamp_micros("matched_us").alias("matched_at"))
        outcomes = with_arrival(settled, self.zones).persist()
        try:
            write_version(outcomes, f"{self.out}/outcomes", batch_id)
            write_version(trip_records(outcomes, self.city), f"{self.out}/trips", batch_id)
            messages = unmatched(outcomes).select(F.lit(None).cast("string").alias("key"), unmatched_message_value())
            write_version(messages, f"{self.out}/unmatched", batch_id, fmt="json")
        finally:
            outcomes.unpersist()

    def start(self, positions: DataFrame, requests: DataFrame, checkpoint: str, trigger: dict | None = None,
              lateness_s: int = LATENESS_SECONDS):
        watched = positions.withWatermark("event_time", f"{lateness_s} seconds")
        return (self.outcomes(watched, requests).writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    o = spark.read.option("basePath", f"{out_dir}/outcomes").parquet(f"{out_dir.rstrip('/')}/outcomes")
    return o.drop("version")
