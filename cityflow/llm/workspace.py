"""Intermediate tables of a run, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir; where nothing is set (one machine), a new temporary one."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cityflow-llm-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


class Workspace:
    """Writes tables once as Parquet so that every later step reads them instead of recomputing.

    The files outlive a lost executor. `drop` deletes tables that nothing will
    read any more; only tables written by this object can be dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def finish(self, df: DataFrame, name: str = "result") -> DataFrame:
        """Write the result and drop every other table."""
        out = self.save(df, name)
        self.drop(*(self._written - {name}))
        return out


def beside_others(rows: DataFrame, needed: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that needs some columns and keeps the rest, whatever the rest are called.

    The other columns travel in one column of their own. Where the operator adds a column that rows has too, the
    added one stays.
    """
    others = [c for c in rows.columns if c not in needed]
    if not others:
        return operator(rows)
    out = operator(rows.select(*needed, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")))
    added = [c for c in out.columns if c not in (*needed, "_others")]
    return out.select(*[F.col(c) if c in needed else F.col("_others")[c].alias(c) for c in rows.columns if c not in added],
                      *added)


def bounded_text_batches(spark: SparkSession, mb: int = 8) -> None:
    """Limit the Arrow batches sent to Python by size, so that long texts cannot pile up in one batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(mb << 20))
