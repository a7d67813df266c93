"""Message log sources for the live jobs: Parquet/JSON file drops or a Kafka topic, as streams or batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.sources.tables import SCHEMAS


def read_log_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """A message log folder as a stream with its declared schema (new files are new messages)."""
    r = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)


ARRIVAL_EPOCH_MS = 1_577_836_800_000  # 2020-01-01


def arrival_id(timestamp: Column, partition: Column, offset: Column) -> Column:
    """A long that orders messages by broker time, then partition, then offset.

    40 bits of milliseconds, 10 of the partition and 13 of the offset: unique for up to 1,024 partitions
    that take at most 8,192 messages a millisecond each.
    """
    since = F.unix_millis(timestamp) - F.lit(ARRIVAL_EPOCH_MS)
    return F.shiftleft(since, 23) + F.shiftleft(partition.cast("long") % 1024, 13) + offset.cast("long") % 8192


def read_kafka_log(spark: SparkSession, bootstrap_servers: str, topic: str, keyed: bool = True) -> DataFrame:
    """A Kafka topic from the earliest offset in the message-log layout.

    msg_id orders messages by arrival across partitions; received_at is the broker
    timestamp. Needs the Spark Kafka connector on the classpath.
    """
    k = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic).option("startingOffsets", "earliest").load())
    cols = [arrival_id(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("msg_id")]
    if keyed:
        cols.append(F.col("key").cast("string").alias("msg_key"))
    return k.select(*cols, F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("payload"))
