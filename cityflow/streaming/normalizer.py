"""Streaming GPS normalizer.

Raw ping messages arrive as a stream; every micro-batch is parsed, tagged
late against the watermark carried over from earlier micro-batches, validated,
zone-tagged and anonymised. Outputs are versioned by micro-batch id, so a
replayed batch overwrites its own output (no lost or doubled keys on restart):

- positions/    stored positions, upserted by (city, zone_id, event_time, taxi_id)
- rejects/      messages per outcome in the batch
- messages/     JSON position messages keyed by taxi (at least once)
- late/         side output of late pings
- progress/     largest event time seen, the watermark state for the next batch
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.config import CITY, CITY_BOX, LATENESS_SECONDS, MAX_SPEED_KMH
from cityflow.operators import events as ev
from cityflow.operators.zones import zone_index
from cityflow.sources.sinks import read_upserted, versions, write_version

POSITION_KEYS = ["city", "zone_id", "event_time", "taxi_id"]


class GpsNormalizerJob:
    def __init__(self, spark: SparkSession, zones: DataFrame, out_dir: str, city: str = CITY,
                 lateness_s: int = LATENESS_SECONDS, box=CITY_BOX, max_speed: float = MAX_SPEED_KMH):
        self.spark = spark
        self.index = zone_index(zones).persist()
        self.out = out_dir.rstrip("/")
        self.city, self.lateness_s, self.box, self.max_speed = city, lateness_s, box, max_speed

    def _seen_max_us(self, batch_id: int) -> int | None:
        """Largest event time (epoch us) written by earlier micro-batches."""
        if not versions(self.spark, f"{self.out}/progress"):
            return None
        prog = self.spark.read.option("basePath", f"{self.out}/progress").parquet(f"{self.out}/progress")
        return prog.where(F.col("version") < batch_id).agg(F.max("max_event_us")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ev.parse_pings(batch).persist()
        try:
            valid = parsed.where(F.col("reject_reason").isNull())
            tagged = ev.tag_late(valid, "event_time", self.lateness_s, initial_max_us=self._seen_max_us(batch_id),
                                 order_source=batch.select("msg_id"))
            classified = ev.classify_pings(tagged, self.index, self.box, self.max_speed).persist()
            accepted = ev.anonymize(classified.where(F.col("outcome") == "accepted"), self.city)
            write_version(ev.upsert_positions(accepted), f"{self.out}/positions", batch_id)
            write_version(classified.where(F.col("is_late")).select("msg_id", "event_time", "watermark"),
                          f"{self.out}/late", batch_id)
            outcomes = parsed.where(F.col("reject_reason").isNotNull()).select(F.col("reject_reason").alias("outcome")) \
                .unionByName(classified.select("outcome"))
            write_version(ev.outcome_counts(outcomes), f"{self.out}/rejects", batch_id)
            msg = F.to_json(F.struct("taxi_id", F.col("ts_text").alias("timestamp"), "lat", "lon", "speed", "status",
                                     "trip_id", F.col("zone_id").alias("arrondissement_id")))
            write_version(accepted.select("msg_id", F.col("taxi_id").alias("key"), msg.alias("value")),
                          f"{self.out}/messages", batch_id, fmt="json")
            mx = valid.agg(F.max(F.unix_micros("event_time")).alias("max_event_us"))
            write_version(mx, f"{self.out}/progress", batch_id)
            classified.unpersist()
        finally:
            parsed.unpersist()

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None):
        w = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(**(trigger or {"processingTime": "60 seconds"}))
        return w.start()


def read_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored position table: last write per key across micro-batches (larger msg_id within one)."""
    return read_upserted(spark, f"{out_dir.rstrip('/')}/positions", POSITION_KEYS, tie="msg_id")


def read_reject_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    r = spark.read.option("basePath", f"{out_dir}/rejects").parquet(f"{out_dir.rstrip('/')}/rejects")
    return r.groupBy("outcome").agg(F.sum("n_messages").cast("bigint").alias("n_messages"))
