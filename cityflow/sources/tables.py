"""Declared schemas of the platform's input tables and a pruning Parquet reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()
_PTS = T.ArrayType(T.ArrayType(T.DoubleType()))


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ping_log": _schema(("msg_id", _L), ("msg_key", _S), ("received_at", _TS), ("payload", _S)),
    "request_log": _schema(("msg_id", _L), ("received_at", _TS), ("payload", _S)),
    "zone_rows": _schema(("line_no", _I), ("zone_id", _S), ("zone_name", _S), ("lon_min", _S),
                         ("lon_max", _S), ("lat_min", _S), ("lat_max", _S)),
    "zone_facts": _schema(("zone_id", _I), ("population", _L), ("supply_level", _D)),
    "trip_tracks": _schema(("trip_id", _S), ("call_type", _S), ("origin_call", _S), ("origin_stand", _S),
                           ("taxi_id", _S), ("start_epoch", _L), ("day_type", _S), ("missing_data", _B),
                           ("polyline", _S)),
    "trip_predictions": _schema(("prediction_id", _L), ("trip_id", _S), ("travel_time_s", _D), ("dest_lon", _D),
                                ("dest_lat", _D)),
    "metered_trips": _schema(("pickup_at", _TS), ("dropoff_at", _TS), ("trip_distance", _D), ("fare_amount", _D),
                             ("passenger_count", _D), ("pu_location_id", _L), ("do_location_id", _L)),
    "weather_hourly": _schema(("obs_time", _TS), ("temperature_2m", _D), ("precipitation", _D)),
    "road_nodes": _schema(("node_id", _L), ("lon", _D), ("lat", _D)),
    "road_edges": _schema(("src", _L), ("dst", _L), ("edge_key", _I), ("length_m", _D), ("geometry", _PTS)),
    "places": _schema(("place_id", _L), ("name", _S), ("category", _S), ("lon", _D), ("lat", _D)),
    "district_shapes": _schema(("district_id", _I), ("district_name", _S), ("ring", _PTS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Parquet scan of one input table with its declared schema, projecting only `columns`."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __call__(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)
