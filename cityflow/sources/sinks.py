"""Keyed upsert tables on plain Parquet, message files and archives.

An upsert table is a folder of versions (`version=N`); a reader keeps, per
key, the row of the highest version (and, inside one version, the highest
tie-break column). Writing a version is an idempotent overwrite of that one
folder, so a replayed micro-batch or a rerun job rewrites rather than doubles.

`compact` merges all versions into a snapshot with one row per key. A snapshot
counts from the moment its marker file exists, so readers see either the old
folders or the new one, and a run that fails leaves the table as it was. From
then on readers take the snapshot and the versions after it. Nothing is deleted:
`superseded` names the folders that no new reader opens, for the storage's own
clean-up once running readers have finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, path: str, version: int, fmt: str = "parquet", **options) -> None:
    """Overwrite one version folder of a versioned table."""
    w = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(f"{path.rstrip('/')}/version={int(version)}")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system, so any store works."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def _folders(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers present under path."""
    return sorted(int(name.split("=", 1)[1]) for name in _folders(spark, path) if name.startswith("version="))


SNAPSHOTS, COMPLETE = "_snapshots", "_complete"


def _snapshots(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Number and last merged version of every complete snapshot, the newest last."""
    found = []
    for name in _folders(spark, f"{path}/{SNAPSHOTS}"):
        marker, fs = _file_system(spark, f"{path}/{SNAPSHOTS}/{name}/{COMPLETE}")
        if fs.exists(marker):
            found.append(tuple(int(n) for n in name.split("-")))
    return sorted(found)


def _snapshot_path(path: str, number: int, version: int) -> str:
    return f"{path}/{SNAPSHOTS}/{number:06d}-{version}"


def next_version(spark: SparkSession, path: str) -> int:
    v = versions(spark, path)
    return (v[-1] + 1) if v else 0


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows that may be the last of their key: the newest snapshot's and those of later versions."""
    snapshots = _snapshots(spark, path)
    merged = snapshots[-1][1] if snapshots else -1
    later = [f"{path}/version={v}" for v in versions(spark, path) if v > merged]
    parts = [spark.read.parquet(_snapshot_path(path, *snapshots[-1]))] if snapshots else []
    if later or not parts:
        parts.append(spark.read.option("basePath", path).parquet(*(later or [path])))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _last_rows(rows: DataFrame, keys: list[str], tie: str | None) -> DataFrame:
    vals = [c for c in rows.columns if c not in keys]
    order = F.struct("version", tie) if tie else F.col("version")
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*vals), order).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in vals])


def read_upserted(spark: SparkSession, path: str, keys: list[str], tie: str | None = None) -> DataFrame:
    """Latest row per key across all versions."""
    return _last_rows(_stored_rows(spark, path.rstrip("/")), keys, tie).drop("version")


def compact(spark: SparkSession, path: str, keys: list[str], tie: str | None = None,
            live: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Replace all stored versions by one row per key, without rows that `live` filters out; returns the table.

    Versions written while this runs stay as they are and are merged next time.
    """
    path = path.rstrip("/")
    stored, snapshots = versions(spark, path), _snapshots(spark, path)
    rows = _last_rows(_stored_rows(spark, path), keys, tie)
    taken = [int(name.split("-")[0]) for name in _folders(spark, f"{path}/{SNAPSHOTS}")]  # failed runs too
    merged = max([*stored, *(version for _, version in snapshots)])
    target = _snapshot_path(path, max(taken, default=0) + 1, merged)
    (live(rows) if live else rows).write.parquet(target)
    marker, fs = _file_system(spark, f"{target}/{COMPLETE}")
    fs.create(marker, False).close()
    return spark.read.parquet(target).drop("version")


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table whose rows the newest snapshot has replaced."""
    path, snapshots = path.rstrip("/"), _snapshots(spark, path.rstrip("/"))
    if not snapshots:
        return []
    return [f"{path}/version={v}" for v in versions(spark, path) if v <= snapshots[-1][1]] \
        + [_snapshot_path(path, *s) for s in snapshots[:-1]]


def upsert_table(df: DataFrame, path: str, keys: list[str]) -> int:
    """Append df as the next version of a keyed table; readers see the last write per key."""
    v = next_version(df.sparkSession, path)
    write_version(df, path, v)
    return v


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str, key_col: str | None, value_col: str = "value") -> None:
    """Publish rows (key, JSON value) to a Kafka topic; needs the Spark Kafka connector on the classpath."""
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    (df.select(key.alias("key"), F.col(value_col).cast("string").alias("value")).write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
