"""Session-level helpers: time zone, checkpoint folder, size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (rows) this library broadcasts; above it joins fall back to a shuffle.
BROADCAST_MAX_ROWS = 2_000_000


def ensure_utc(spark: SparkSession) -> None:
    """All times in the platform are UTC; calendar fields are taken in the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir (None when unset)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    return d or spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows once as Parquet into the session's shared checkpoint folder and read them back.

    Used where one intermediate feeds several branches of a plan: the rows are
    computed once and every branch reads the written table instead of
    recomputing the lineage (a plain RDD checkpoint would compute it twice).
    The files live in the shared folder, so they survive executor loss.
    Without a configured folder the frame is returned unchanged (correct, recomputed).
    """
    spark = df.sparkSession
    d = checkpoint_dir(spark)
    if not d:
        return df
    path = f"{d.rstrip('/')}/cityflow-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first.

    Above the bound the frame is returned unhinted, so the planner (with AQE)
    picks a shuffle join instead of shipping an oversized table to every task.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores before CPU-heavy parsing.

    A large table already scans in many splits and is returned unchanged; a
    small dense file (one or two row groups) would otherwise parse on a couple
    of cores while the rest idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
