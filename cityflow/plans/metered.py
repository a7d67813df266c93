"""Metered trip queries and the ML-ready metered trip job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators import metered as mt
from cityflow.operators.stats import ks_two_sample
from cityflow.operators.trips import with_trip_km
from cityflow.plans.history import TripHistory
from cityflow.session import ensure_utc
from cityflow.sources.tables import Tables


def _plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return mt.plausible_trips(Tables(spark, data_dir)("metered_trips", mt.METERED_COLUMNS))


def plausible_metered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plausible(spark, data_dir)


def metered_trips_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible metered trips projected onto synthetic city coordinates, masked and gridded."""
    return mt.project_trips(_plausible(spark, data_dir))


def cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.cell_demand(mt.project_trips(_plausible(spark, data_dir)))


def trip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.trip_distribution(_plausible(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.fare_quantiles(_plausible(spark, data_dir))


def ks_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test between curated straight-line trip lengths and metered trip lengths."""
    a = with_trip_km(TripHistory(spark, data_dir).curated, "km").select("km")
    b = _plausible(spark, data_dir).select(F.col("trip_km").alias("km"))
    return ks_two_sample(a, b, "km")


def run_metered_etl(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write ML-ready metered trips partitioned by year and month of pickup."""
    df = mt.project_trips(_plausible(spark, data_dir)) \
        .withColumn("year", F.year("pickup_at")).withColumn("month", F.month("pickup_at"))
    df.write.mode("overwrite").partitionBy("year", "month").parquet(out_dir)
    return spark.read.parquet(out_dir).count()
