"""Data audits: rule-based pass/fail report over routed trips, and scoring of trip-time and destination predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.config import CITY_BOX, LOCAL_TZ, MIN_FARE, Box
from cityflow.functions.geo import haversine_km


# Lowest and highest value of each measure that a sound table of routed trips can show (None: no limit).
TRIP_LIMITS: dict[str, tuple[float | None, float | None]] = {
    "missing_ids": (None, 0),
    "repeated_ids": (None, 0),
    "share_in_city": (0.9, None),
    "share_in_zones": (0.5, None),
    "share_with_route": (0.5, None),
    "share_plausible_km": (0.95, None),
    "share_plausible_minutes": (0.95, None),
    "share_plausible_fare": (0.95, None),
    "evening_to_night": (1.5, None),
    "friday_noon_to_neighbours": (None, 1.0),
}


def _share(condition: Column) -> Column:
    return F.avg(F.coalesce(condition, F.lit(False)).cast("double"))


def check_trips(routed: DataFrame, box: Box = CITY_BOX, min_fare: float = MIN_FARE, time_zone: str = LOCAL_TZ,
                km: tuple[float, float] = (0.1, 60.0), minutes: tuple[float, float] = (0.5, 180.0),
                limits: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """One row per measure of the routed trips: check, value, low, high, passes.

    Ids should be present and unique; most trips should start in the city, in a
    known zone, and have a route; distances, durations and fares should be ones a
    taxi can have. Two measures show that times are right: evenings (18 to 21)
    are busier than the small hours (1 to 4), and Friday noon, the hour of
    prayer, is no busier than the hours around it. A measure without trips to
    take it from does not pass. `limits` replaces single entries of TRIP_LIMITS.
    """
    local = F.from_utc_timestamp("start_time", time_zone)
    hour, friday = F.hour(local), F.dayofweek(local) == 6
    noon, around = F.count_if(friday & (hour == 13)), F.count_if(friday & hour.isin(12, 14)) / 2
    measures = {
        "missing_ids": F.count_if(F.col("trip_id").isNull()),
        "repeated_ids": F.count("trip_id") - F.count_distinct("trip_id"),
        "share_in_city": _share(F.col("origin_lat").between(box.lat_min, box.lat_max)
                                & F.col("origin_lon").between(box.lon_min, box.lon_max)),
        "share_in_zones": _share(F.col("origin_zone_id") > 0),
        "share_with_route": _share(F.col("routed")),
        "share_plausible_km": _share(F.col("km").between(*km)),
        "share_plausible_minutes": _share((F.col("duration_s") / 60).between(*minutes)),
        "share_plausible_fare": _share(F.col("fare") >= min_fare),
        "evening_to_night": F.try_divide(F.count_if(hour.between(18, 20)), F.count_if(hour.between(1, 3))),
        "friday_noon_to_neighbours": F.try_divide(noon, around),
    }
    bounds = TRIP_LIMITS | (limits or {})
    taken = routed.agg(*[m.cast("double").alias(name) for name, m in measures.items()])
    rows = []
    for name in measures:
        low, high = (F.lit(x).cast("double") for x in bounds[name])
        within = (low.isNull() | (F.col(name) >= low)) & (high.isNull() | (F.col(name) <= high))
        rows.append(F.struct(F.lit(name).alias("check"), F.col(name).alias("value"), low.alias("low"), high.alias("high"),
                             (F.col(name).isNotNull() & within).alias("passes")))
    return taken.select(F.inline(F.array(*rows)))


def score_predictions(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """RMSE of travel seconds and mean destination haversine km, pairing rows by trip_id.

    predictions: trip_id, pred_seconds, pred_lon, pred_lat; truth: trip_id, seconds, dest_lon, dest_lat.
    """
    j = predictions.join(truth, "trip_id")
    return j.agg(F.count(F.lit(1)).cast("bigint").alias("n_scored"),
                 F.sqrt(F.avg(F.pow(F.col("pred_seconds") - F.col("seconds"), 2))).alias("rmse_seconds"),
                 F.avg(haversine_km("pred_lon", "pred_lat", "dest_lon", "dest_lat")).alias("mean_dest_km"))


def baseline_predictions(train: DataFrame, test: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """A held-out baseline: travel time = mean of training trips with the same call type and start hour;
    destination = mean destination of training trips starting in the same grid cell (else of all trips)."""
    def cell(df):
        return df.withColumn("_cx", F.floor(F.col("origin_lon") / cell_deg)) \
                 .withColumn("_cy", F.floor(F.col("origin_lat") / cell_deg))

    hour = F.hour("start_time")
    t_time = train.groupBy("call_type", hour.alias("_h")).agg(F.avg("seconds").alias("pred_seconds"))
    t_all = train.agg(F.avg("seconds").alias("_all_s"), F.avg("dest_lon").alias("_all_lon"),
                      F.avg("dest_lat").alias("_all_lat")).withColumn("_k", F.lit(1))
    t_dest = cell(train).groupBy("_cx", "_cy").agg(F.avg("dest_lon").alias("_c_lon"), F.avg("dest_lat").alias("_c_lat"))
    x = cell(test).withColumn("_h", hour).join(t_time, ["call_type", "_h"], "left").join(t_dest, ["_cx", "_cy"], "left") \
                  .withColumn("_k", F.lit(1)).join(F.broadcast(t_all), "_k")
    return x.select("trip_id", F.coalesce("pred_seconds", "_all_s").alias("pred_seconds"),
                    F.coalesce("_c_lon", "_all_lon").alias("pred_lon"), F.coalesce("_c_lat", "_all_lat").alias("pred_lat"))
