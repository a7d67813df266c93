"""Exact order statistics and distribution tests over whole tables, computed distributed.

Values are first reduced to (value, count) pairs, then a bucketed running sum
gives every distinct value its cumulative count; ranks are answered by a
filter on those cumulative counts. No step sorts the table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.operators.ordered import running_aggregate
from cityflow.session import cut_lineage


def cumulative_counts(df: DataFrame, value_col: str, weight_cols: tuple[str, ...] = ("_cnt",)) -> DataFrame:
    """Distinct values with cumulative counts: `_before` (rows with smaller value) and `_upto` (inclusive).

    When `weight_cols` has several columns, each gets its own `{col}_before` / `{col}_upto`.
    The input must already hold one row per distinct value with the weight columns.
    """
    out = df
    for w in weight_cols:
        out = running_aggregate(out, value_col, w, f"{w}_upto", how="sum", inclusive=True)
        out = out.withColumn(f"{w}_before", F.col(f"{w}_upto") - F.col(w))
    return out


def value_counts(df: DataFrame, value_col: str) -> DataFrame:
    """(value, _cnt) per distinct non-null value; checkpointed, as ranks read it several times."""
    return cut_lineage(df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt")))


def rank_values(df: DataFrame, value_col: str, fractions: dict[str, float]) -> DataFrame:
    """One row: for each name, the value at 0-based rank floor(n x fraction) (capped at n - 1) in ascending order."""
    vc = value_counts(df, value_col)
    n = vc.agg(F.sum("_cnt").alias("_n"), F.lit(1).alias("_k"))
    cum = cumulative_counts(vc, value_col).withColumn("_k", F.lit(1)).join(F.broadcast(n), "_k")
    picks = []
    for name, q in fractions.items():
        k = F.least(F.floor(F.col("_n") * F.lit(q)), F.col("_n") - 1)
        picks.append(F.max(F.when((F.col("_cnt_before") <= k) & (k < F.col("_cnt_upto")), F.col(value_col))).alias(name))
    return cum.agg(*picks)


def interpolated_quantiles(df: DataFrame, value_col: str, fractions: dict[str, float]) -> DataFrame:
    """One row: linear interpolation between order statistics at position q x (n - 1), per name."""
    vc = value_counts(df, value_col)
    n = vc.agg(F.sum("_cnt").alias("_n"), F.lit(1).alias("_k"))
    cum = cumulative_counts(vc, value_col).withColumn("_k", F.lit(1)).join(F.broadcast(n), "_k")

    def at(k):
        return (F.col("_cnt_before") <= k) & (k < F.col("_cnt_upto"))

    picks = []
    for name, q in fractions.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        picks += [F.max(F.when(at(lo), F.col(value_col))).alias(f"{name}__lo"),
                  F.max(F.when(at(hi), F.col(value_col))).alias(f"{name}__hi"),
                  F.max(pos - lo).alias(f"{name}__frac")]
    r = cum.agg(*picks)
    return r.select(*[(F.col(f"{m}__lo") + (F.col(f"{m}__hi") - F.col(f"{m}__lo")) * F.col(f"{m}__frac")).alias(m)
                      for m in fractions])


def kolmogorov_sf(lam) -> F.Column:
    """Survival function of the Kolmogorov distribution at lam (asymptotic two-sample KS p-value)."""
    # small lam: 1 - sqrt(2 pi)/lam * sum exp(-(2k-1)^2 pi^2 / (8 lam^2)); large lam: alternating series
    small = F.lit(1.0) - F.sqrt(F.lit(2 * 3.141592653589793)) / lam * F.aggregate(
        F.sequence(F.lit(1), F.lit(30)), F.lit(0.0),
        lambda acc, k: acc + F.exp(-F.pow(2 * k - 1, 2) * F.lit(3.141592653589793 ** 2) / (8 * lam * lam)))
    large = F.lit(2.0) * F.aggregate(
        F.sequence(F.lit(1), F.lit(100)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * lam * lam))
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.0, small).otherwise(large)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))


def ks_two_sample(a: DataFrame, b: DataFrame, value_col: str, alpha: float = 0.05) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value over all non-null values."""
    va = a.select(F.col(value_col).alias("v")).where(F.col("v").isNotNull())
    vb = b.select(F.col(value_col).alias("v")).where(F.col("v").isNotNull())
    counts = va.select("v", F.lit(1).alias("ca"), F.lit(0).alias("cb")) \
               .unionByName(vb.select("v", F.lit(0).alias("ca"), F.lit(1).alias("cb"))) \
               .groupBy("v").agg(F.sum("ca").alias("ca"), F.sum("cb").alias("cb"))
    counts = cut_lineage(counts)
    tot = counts.agg(F.sum("ca").alias("n_a"), F.sum("cb").alias("n_b"), F.lit(1).alias("_k"))
    cum = cumulative_counts(counts, "v", ("ca", "cb")).withColumn("_k", F.lit(1)) \
        .join(F.broadcast(tot), "_k")
    diff = F.abs(F.col("ca_upto") / F.col("n_a") - F.col("cb_upto") / F.col("n_b"))
    d = cum.groupBy("_k").agg(F.max(diff).alias("d_stat"))
    out = F.broadcast(tot).join(d, "_k", "left")
    en = F.col("n_a") * F.col("n_b") / (F.col("n_a") + F.col("n_b"))
    p = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), kolmogorov_sf(F.sqrt(en) * F.col("d_stat")))
    return out.select(F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"), "d_stat", p.alias("p_value")) \
              .withColumn("passes", F.coalesce(F.col("p_value") >= alpha, F.lit(False)))
