"""Blocks of the covariance estimate on made-up statistics."""

from pyspark.sql import functions as F

from cityflow.llm import quality


def test_copies_of_one_text_spread_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_ROWS", 400)
    value = F.when(F.col("id") % 3 == 0, F.lit(0.5)).otherwise(F.rand(1))
    measured = spark.range(6000).select(F.lit("en").alias("lang"), F.lit("web").alias("source"),
                                        *[value.alias(f) for f in quality.FEATURES])
    sizes = spark.createDataFrame([(2, "en", "web", 6000), (1, "en", "", 6000), (0, "", "", 6000)],
                                  "level int, g1 string, g2 string, rows long")
    dealt = quality.deal_blocks(measured, sizes, "lang", "source").groupBy("level", "block").agg(
        F.sum("copies").alias("n"), F.sum(F.when(F.col("f_marks") == 0.5, F.col("copies"))).alias("same")).collect()
    assert len(dealt) == 45 and sum(r["n"] for r in dealt) == 18_000
    assert max(r["n"] for r in dealt) < 600 and all(133 <= r["same"] <= 134 for r in dealt)
    assert quality.robust_estimates(measured).count() == 3
