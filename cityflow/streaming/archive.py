"""Raw event archive: both message logs stored unchanged as gzip JSON-lines files for replay.

Files roll at 100 records (maxRecordsPerFile) or at each 60-second trigger,
per source folder; the stream checkpoint makes a restart resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARCHIVE_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("msg_id", T.LongType()),
                               T.StructField("received_at", T.TimestampType()),
                               T.StructField("payload", T.StringType())])


def archive_rows(log: DataFrame, source: str) -> DataFrame:
    return log.select(F.lit(source).alias("source"), "msg_id", "received_at", "payload")


def start_archive(log: DataFrame, source: str, out_dir: str, checkpoint: str, trigger: dict | None = None,
                  max_records_per_file: int = 100):
    return (archive_rows(log, source).writeStream.format("json").option("compression", "gzip")
            .option("maxRecordsPerFile", max_records_per_file)
            .option("path", f"{out_dir.rstrip('/')}/log_{source}")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every archived message of both logs (null payloads stay null)."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(f"{out_dir.rstrip('/')}/log_*/*.json.gz")
