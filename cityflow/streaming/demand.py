"""Streaming demand aggregator: 30-second event-time windows per zone over positions and ride requests.

Positions come from the normalizer's stored position stream, requests from the
raw request log. A request is late when it lies more than 3 minutes behind the
latest one among the messages before it. That rule looks at single messages, so
a gate, a stream of its own, keeps the latest request time and the trips seen
in its state and stores the first message of each trip if it is timely. Spark's watermark, which
moves once per micro-batch, is never ahead of that rule and only closes windows
and frees their state: the stream counts what the batch query counts.

Per zone and window Spark keeps the set of taxis and the request count in its
state store and emits updated windows each micro-batch. Rows are upserted by
(city, zone, window) and published as camelCase JSON messages keyed by zone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cityflow.config import CITY, DEMAND_TTL_SECONDS, LATENESS_SECONDS, WINDOW_SECONDS
from cityflow.operators import events as ev
from cityflow.operators.fleet import expire_rows
from cityflow.plans.live import demand_message_rows
from cityflow.sources.sinks import read_upserted, write_version
from cityflow.streaming.matcher import STATE_STORE

DEMAND_KEYS = ["city", "zone_id", "window_start"]
REMEMBER_SECONDS = 86_400  # how long a trip's repeated messages are recognised; by then they are late anyway


class RequestGate(StatefulProcessor):
    """Passes the first message of each trip unless it is late against the messages before it."""

    def __init__(self, lateness_s: int):
        self.lateness = lateness_s * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "at long, swept long")
        self.trips = handle.getMapState("trips", "trip_id string", "at long")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        requests = pd.concat(rows).sort_values("msg_id").reset_index(drop=True)
        before, swept = self.latest.get() if self.latest.exists() else (None, 0)
        newest = requests["at"].cummax() if before is None else requests["at"].cummax().clip(lower=before)
        watermark = newest.shift(fill_value=int(requests["at"].iloc[0]) if before is None else before) - self.lateness
        first = ~requests.duplicated("trip_id") & ~requests["trip_id"].map(lambda trip: self.trips.containsKey((trip,)))
        for trip, at in zip(requests.loc[first, "trip_id"], requests.loc[first, "at"].tolist()):
            self.trips.updateValue((trip,), (at,))
        now = int(newest.iloc[-1])
        if now - swept > REMEMBER_SECONDS * 100_000:  # a tenth of that time
            for trip in [t for t, (at,) in self.trips.iterator() if at < now - REMEMBER_SECONDS * 1_000_000]:
                self.trips.removeKey(trip)
            swept = now
        self.latest.update((now, swept))
        yield requests.loc[first & (requests["at"] >= watermark), ["trip_id", "origin_zone", "requested_at", "received_at"]]

    def close(self) -> None:
        pass


_TIMELY = "trip_id string, origin_zone int, requested_at timestamp, received_at timestamp"


def timely_requests(request_log: DataFrame, lateness_s: int = LATENESS_SECONDS) -> DataFrame:
    """Valid requests of a streamed log, one per trip, without late ones."""
    request_log.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    valid = ev.parse_requests(request_log).where(F.col("reject_reason").isNull())
    rows = valid.select(F.lit(0).alias("log"), "msg_id", "trip_id", "origin_zone", "requested_at", "received_at",
                        F.unix_micros("requested_at").alias("at"))
    return rows.groupBy("log").transformWithStateInPandas(RequestGate(lateness_s), _TIMELY, "append", "none")


def start_request_gate(request_log: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Store timely requests as they come; the demand stream follows that table."""
    return (timely_requests(request_log).writeStream.format("parquet").option("path", f"{out_dir.rstrip('/')}/requests")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_timely_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.readStream.schema(_TIMELY).parquet(f"{out_dir.rstrip('/')}/requests")


def demand_stream(positions: DataFrame, requests: DataFrame, city: str = CITY,
                  window_s: int = WINDOW_SECONDS, lateness_s: int = LATENESS_SECONDS) -> DataFrame:
    """Streaming demand rows (update mode) from streams of positions and timely requests."""
    seen = positions.withWatermark("event_time", f"{lateness_s} seconds").select(
        "zone_id", "event_time", "received_at", "taxi_id", F.lit(0).alias("request"))
    asked = requests.withWatermark("requested_at", f"{lateness_s} seconds").select(
        F.col("origin_zone").alias("zone_id"), F.col("requested_at").alias("event_time"), "received_at",
        F.lit(None).cast("string").alias("taxi_id"), F.lit(1).alias("request"))
    w = F.window("event_time", f"{window_s} seconds")
    g = seen.unionByName(asked).groupBy(w.alias("w"), "zone_id").agg(
        F.size(F.collect_set("taxi_id")).alias("active_vehicles"), F.sum("request").alias("pending_requests"),
        F.max("received_at").alias("written_at"))
    return g.select(F.lit(city).alias("city"), F.col("zone_id").cast("int"), F.col("w.start").alias("window_start"),
                    F.col("active_vehicles").cast("int"), F.col("pending_requests").cast("int"),
                    (F.col("pending_requests") / F.greatest(F.col("active_vehicles"), F.lit(1))).cast("double").alias("ratio"),
                    F.lit(0.0).alias("forecast_demand"), "written_at")


class DemandJob:
    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{self.out}/demand", batch_id)
        write_version(demand_message_rows(batch), f"{self.out}/messages", batch_id, fmt="json")

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return (stream.writeStream.outputMode("update").foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"}))
                .start())


def read_demand(spark: SparkSession, out_dir: str, as_of=None, ttl_s: int = DEMAND_TTL_SECONDS) -> DataFrame:
    """Demand rows, last write per (city, zone, window); with as_of, only rows still within their TTL."""
    d = read_upserted(spark, f"{out_dir.rstrip('/')}/demand", DEMAND_KEYS)
    return expire_rows(d, as_of, ttl_s) if as_of is not None else d
