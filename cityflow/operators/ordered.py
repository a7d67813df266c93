"""Running aggregates in one global order without funnelling rows into a single task.

Spark's window functions need a partition key; a global running maximum or sum
ordered by an id would otherwise collapse the table into one partition. Here the
order key is cut at its quantiles into ranges of similar row counts (buckets). Each bucket is scanned by an
ordinary partitioned window, and the per-bucket totals -- one small row per
bucket -- are combined into prefix values that are joined back.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def bucketed(df: DataFrame, order_col: str, source: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Adds _bucket: ranges of the order key that hold about rows_per_bucket rows each, however the keys cluster.

    Equal keys share a bucket; nulls, which sort first, are in the first one.
    """
    buckets = -(-source.count() // rows_per_bucket)
    if buckets < 2:
        return df.withColumn("_bucket", F.lit(0).cast("long"))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = source.select(F.col(order_col).cast("double").alias("_key")).approxQuantile("_key", shares, 0.1 / buckets)
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)}), math.inf]
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_at", handleInvalid="keep")
    return cut.transform(df.withColumn("_key", F.col(order_col).cast("double"))).withColumn(
        "_bucket", F.when(F.col("_key").isNull(), 0).otherwise(F.col("_at")).cast("long")).drop("_key", "_at")


def running_aggregate(df: DataFrame, order_col: str, value_col: str, out_col: str, how: str = "max",
                      inclusive: bool = False, order_source: DataFrame | None = None,
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Append `out_col` = max or sum of `value_col` over all rows ordered before this one.

    Rows are ordered by `order_col` (unique keys give a total order). With
    inclusive=True the row itself is included. The first row gets null for
    max and 0 for sum when exclusive. Null values are ignored. The quantiles
    are taken from `order_source` when given (a cheaper frame holding the same
    keys, such as the raw log's id column), else from `df`.
    """
    agg = F.max if how == "max" else F.sum
    frame_end = Window.currentRow if inclusive else -1
    x = bucketed(df, order_col, order_source if order_source is not None else df.select(order_col), rows_per_bucket)
    w_order = Window.partitionBy("_bucket").orderBy(order_col)
    w_in = w_order.rowsBetween(Window.unboundedPreceding, frame_end)
    w_all = w_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = x.withColumn("_within", agg(value_col).over(w_in)).withColumn("_btotal", agg(value_col).over(w_all))
    # one row per bucket: its total, then the combined total of all earlier buckets; read from the
    # window's output so both branches share one shuffle of the input
    totals = x.groupBy("_bucket").agg(F.max("_btotal").alias("_total"))
    w_prev = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select("_bucket", agg("_total").over(w_prev).alias("_before"))
    out = x.join(prefix, "_bucket", "left")
    if how == "max":
        val = F.greatest(F.col("_before"), F.col("_within"))
    else:
        val = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    return out.withColumn(out_col, val).drop("_bucket", "_within", "_btotal", "_before")


def next_value(df: DataFrame, key: str, time_col: str, value_col: str, bucket_s: int = 3600) -> DataFrame:
    """Adds `next`: value_col of the key's next row in time (times are unique per key; null at its last row).

    Rows are windowed per key and time bucket, so a busy key is many groups; the last row of a bucket takes the
    first value of the key's next bucket that has rows.
    """
    x = df.withColumn("_b", F.floor(F.unix_micros(time_col) / F.lit(bucket_s * 1_000_000)))
    x = x.withColumn("_lead", F.lead(value_col).over(Window.partitionBy(key, "_b").orderBy(time_col)))
    first = x.groupBy(key, "_b").agg(F.min_by(value_col, time_col).alias("_first"))
    after = first.select(key, "_b", F.lead("_first").over(Window.partitionBy(key).orderBy("_b")).alias("_after"))
    return x.join(after, [key, "_b"]).withColumn("next", F.coalesce("_lead", "_after")).drop("_b", "_lead", "_after")
