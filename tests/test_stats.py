"""Distributed order statistics and the two-sample KS test against numpy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cityflow.operators import stats as st
from cityflow.operators.ordered import bucketed, running_aggregate


def _ks(a, b):
    a, b = np.sort(a), np.sort(b)
    allv = np.concatenate([a, b])
    d = np.max(np.abs(np.searchsorted(a, allv, side="right") / len(a) - np.searchsorted(b, allv, side="right") / len(b)))
    en = len(a) * len(b) / (len(a) + len(b))
    lam = math.sqrt(en) * d
    p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101)) if lam >= 1 else \
        1 - math.sqrt(2 * math.pi) / lam * sum(math.exp(-(2 * k - 1) ** 2 * math.pi ** 2 / (8 * lam * lam))
                                               for k in range(1, 31))
    return d, min(max(p, 0.0), 1.0)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7])
def test_running_sum_over_buckets(spark, rows_per_bucket):
    df = spark.range(1, 200).select(F.col("id"), (F.col("id") % 7).alias("v"))
    out = running_aggregate(df, "id", "v", "s", how="sum", inclusive=True, rows_per_bucket=rows_per_bucket)
    got = {r["id"]: r["s"] for r in out.collect()}
    acc = 0
    for i in range(1, 200):
        acc += i % 7
        assert got[i] == acc


def test_quantiles_and_ranks(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.exponential(3.0, 2000), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    q = st.interpolated_quantiles(df, "v", {"p25": 0.25, "p50": 0.5, "p99": 0.99}).first()
    for name, frac in (("p25", 25), ("p50", 50), ("p99", 99)):
        assert math.isclose(q[name], np.percentile(vals, frac), rel_tol=1e-9)
    r = st.rank_values(df, "v", {"p95": 0.95}).first()
    assert r["p95"] == np.sort(vals)[int(len(vals) * 0.95)]


def test_ks_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = np.round(rng.normal(5, 2, 700), 3)
    b = np.round(rng.normal(5.3, 2, 500), 3)
    da = spark.createDataFrame([(float(x),) for x in a], "km double")
    db = spark.createDataFrame([(float(x),) for x in b], "km double")
    r = st.ks_two_sample(da, db, "km").first()
    d, p = _ks(a, b)
    assert r["n_a"] == 700 and r["n_b"] == 500
    assert math.isclose(r["d_stat"], d, rel_tol=1e-12)
    assert math.isclose(r["p_value"], p, rel_tol=1e-6, abs_tol=1e-12)


def test_clustered_keys_are_dealt_evenly(spark):
    """99 of 100 keys lie in a hundredth of the range; no bucket holds more than a few times its share."""
    df = spark.range(10_000).select(F.when(F.col("id") % 100 == 0, F.col("id") * 100).otherwise(F.col("id")).alias("k"))
    sizes = [r["count"] for r in bucketed(df, "k", df, 500).groupBy("_bucket").count().collect()]
    assert len(sizes) > 10 and max(sizes) < 1500


def test_null_keys_come_first(spark):
    df = spark.createDataFrame([(None, 5), (1, 1), (2, 1), (3, 1), (4, 1)], "k long, v long")
    out = running_aggregate(df, "k", "v", "s", how="sum", inclusive=True, rows_per_bucket=2)
    assert {r["k"]: r["s"] for r in out.collect()} == {None: 5, 1: 6, 2: 7, 3: 8, 4: 9}
