"""Raw trip CSV reader with the fixed nine-column schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_CSV_SCHEMA = T.StructType([
    T.StructField("TRIP_ID", T.StringType()),
    T.StructField("CALL_TYPE", T.StringType()),
    T.StructField("ORIGIN_CALL", T.StringType()),
    T.StructField("ORIGIN_STAND", T.StringType()),
    T.StructField("TAXI_ID", T.StringType()),
    T.StructField("TIMESTAMP", T.LongType()),
    T.StructField("DAY_TYPE", T.StringType()),
    T.StructField("MISSING_DATA", T.BooleanType()),
    T.StructField("POLYLINE", T.StringType()),
])

_RENAMES = {"TRIP_ID": "trip_id", "CALL_TYPE": "call_type", "ORIGIN_CALL": "origin_call",
            "ORIGIN_STAND": "origin_stand", "TAXI_ID": "taxi_id", "TIMESTAMP": "start_epoch",
            "DAY_TYPE": "day_type", "MISSING_DATA": "missing_data", "POLYLINE": "polyline"}


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered trip CSV (no schema inference), renamed to the trip_tracks column names."""
    df = spark.read.schema(TRIP_CSV_SCHEMA).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.select(*[df[c].alias(n) for c, n in _RENAMES.items()])
