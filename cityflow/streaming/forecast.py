"""Streaming forecast serving: zone slots arriving as feature rows are scored by the saved forecaster.

The fitted pipeline (assembler, scaler, boosted trees) is stateless, so it
transforms a streaming DataFrame directly; predictions are clipped at zero.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cityflow.operators.forecast import FEATURE_TABLE_COLUMNS, predict
from cityflow.sources.sinks import write_version


def read_feature_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).parquet(path)


def score_stream(model_dir: str, features: DataFrame) -> DataFrame:
    """Predicted demand per (zone_id, slot_start) for a stream of feature rows."""
    model = PipelineModel.load(model_dir)
    return predict(model, features.select(*FEATURE_TABLE_COLUMNS)).select("zone_id", "slot_start", "predicted_demand")


def start_scoring(scored: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Append each micro-batch's predictions as one version of the forecast table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{out_dir.rstrip('/')}/forecasts", batch_id)

    return (scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())
