"""Live fleet state: the current position of every taxi, kept in Spark's state store keyed by taxi.

An older ping arriving late never overwrites a newer one; the newest status
decides whether the taxi is online. Each micro-batch emits the taxis whose
state changed; the fleet table keeps the last emitted row per taxi.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cityflow.sources.sinks import read_upserted, write_version

STATE_SCHEMA = "event_time timestamp, zone_id int, status string"
OUT_SCHEMA = "taxi_id string, zone_id int, event_time timestamp, status string"


def _newest(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (taxi,) = key
    best = state.get if state.exists else None
    changed = False
    for pdf in pdfs:
        pdf = pdf.sort_values(["event_time", "zone_id"], ascending=[False, True])
        top = pdf.iloc[0]
        cand = (top["event_time"], int(top["zone_id"]), top["status"])
        if best is None or (pd.Timestamp(cand[0]), -cand[1]) > (pd.Timestamp(best[0]), -int(best[1])):
            best = cand
            changed = True
    if changed:
        state.update(best)
        yield pd.DataFrame([{"taxi_id": taxi, "zone_id": best[1], "event_time": best[0], "status": best[2]}])


def fleet_state_stream(positions: DataFrame) -> DataFrame:
    """Per taxi, its newest position whenever it changes (update mode)."""
    return positions.select("taxi_id", "zone_id", "event_time", "status").groupBy("taxi_id").applyInPandasWithState(
        _newest, OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


class FleetStateJob:
    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{self.out}/fleet", batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        return (stream.writeStream.outputMode("update").foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
                .start())


def read_fleet(spark: SparkSession, out_dir: str) -> DataFrame:
    """Online taxis: the last state per taxi, without those whose newest status is offline."""
    f = read_upserted(spark, f"{out_dir.rstrip('/')}/fleet", ["taxi_id"])
    return f.where(F.lower("status") != "offline").select("taxi_id", "zone_id", "event_time", "status")
