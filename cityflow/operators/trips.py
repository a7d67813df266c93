"""Per-trip derived measures over curated trips: distance, direction, duration, fare, time shifts, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.config import (CENTRE_LAT, CENTRE_LON, DAY_TARIFF, DETOUR_FACTOR, HOURLY_SPEED_KMH, MIN_FARE,
                             NIGHT_TARIFF)
from cityflow.functions.geo import angle_between_deg, haversine_km, initial_bearing_deg


def with_trip_km(curated: DataFrame, out: str = "distance_km") -> DataFrame:
    """Straight-line (haversine) km from origin to destination."""
    return curated.withColumn(out, haversine_km("origin_lon", "origin_lat", "dest_lon", "dest_lat"))


def distance_band(curated: DataFrame, lo: float = 0.5, hi: float = 20.0) -> DataFrame:
    """Trips whose straight-line length lies in [lo, hi] km."""
    return with_trip_km(curated).where(F.col("distance_km").between(lo, hi)).select("trip_id", "distance_km")


def inbound_column(centre_lon: float = CENTRE_LON, centre_lat: float = CENTRE_LAT,
                   threshold_deg: float = 60.0) -> F.Column:
    """The inbound flag as one column expression over origin_/dest_ lon and lat."""
    b_trip = initial_bearing_deg("origin_lon", "origin_lat", "dest_lon", "dest_lat")
    b_centre = initial_bearing_deg(F.col("origin_lon"), F.col("origin_lat"), F.lit(centre_lon), F.lit(centre_lat))
    same_end = (F.col("origin_lon") == F.col("dest_lon")) & (F.col("origin_lat") == F.col("dest_lat"))
    at_centre = (F.col("origin_lon") == centre_lon) & (F.col("origin_lat") == centre_lat)
    flag = F.when(same_end | at_centre, F.lit(False)).otherwise(angle_between_deg(b_trip, b_centre) < threshold_deg)
    return F.coalesce(flag, F.lit(False))


def inbound_flag(curated: DataFrame, centre_lon: float = CENTRE_LON, centre_lat: float = CENTRE_LAT,
                 threshold_deg: float = 60.0) -> DataFrame:
    """Trip bearing within threshold of the bearing from the origin to the centre."""
    b_trip = initial_bearing_deg("origin_lon", "origin_lat", "dest_lon", "dest_lat")
    b_centre = initial_bearing_deg(F.col("origin_lon"), F.col("origin_lat"), F.lit(centre_lon), F.lit(centre_lat))
    same_end = (F.col("origin_lon") == F.col("dest_lon")) & (F.col("origin_lat") == F.col("dest_lat"))
    at_centre = (F.col("origin_lon") == centre_lon) & (F.col("origin_lat") == centre_lat)
    x = curated.select("trip_id", b_trip.alias("bearing_deg"), b_centre.alias("centre_bearing_deg"),
                       same_end.alias("_same"), at_centre.alias("_centre"))
    inbound = F.when(F.col("_same") | F.col("_centre"), F.lit(False)) \
               .otherwise(angle_between_deg("bearing_deg", "centre_bearing_deg") < threshold_deg)
    return x.select("trip_id", "bearing_deg", "centre_bearing_deg", F.coalesce(inbound, F.lit(False)).alias("inbound"))


def hourly_speed(hour_col) -> F.Column:
    """Base driving speed for the UTC hour (lookup in the 24-value speed table)."""
    table = F.array(*[F.lit(float(v)) for v in HOURLY_SPEED_KMH])
    return F.get(table, hour_col)


def with_duration(trips: DataFrame, detour_factor: float = DETOUR_FACTOR) -> DataFrame:
    """Adds km (route, else straight line x detour factor), routed, hour, speed_kmh and duration_s to trips.

    Speeds depend on the hour and, at peak times, on the direction.
    trips needs start_time, route_m (null when unrouted), straight km `distance_km` and `inbound`.
    """
    km = F.coalesce(F.col("route_m") / 1000.0, F.col("distance_km") * detour_factor)
    hour = F.hour("start_time")
    base = hourly_speed(hour)
    inbound = F.coalesce(F.col("inbound"), F.lit(False))
    factor = (F.when(hour.between(7, 9), F.when(inbound, 0.75).otherwise(1.05))
              .when(hour.between(17, 20), F.when(inbound, 1.05).otherwise(0.80))
              .otherwise(1.0))
    speed = F.greatest(base * factor, F.lit(5.0))
    x = trips.withColumns({"km": km, "routed": F.col("route_m").isNotNull(), "hour": hour, "speed_kmh": speed})
    return x.withColumn("duration_s", F.greatest(F.lit(60), F.floor(F.col("km") / F.col("speed_kmh") * 3600))
                        .cast("bigint"))


def estimate_duration(trips: DataFrame, detour_factor: float = DETOUR_FACTOR) -> DataFrame:
    """Driving km, speed and duration of every trip."""
    return with_duration(trips, detour_factor).select("trip_id", "km", "routed", "hour", "speed_kmh", "duration_s")


def with_fare(estimates: DataFrame, day=DAY_TARIFF, night=NIGHT_TARIFF, min_fare: float = MIN_FARE) -> DataFrame:
    """Adds is_night and fare: day or night tariff (night: hour >= 20 or < 6), minimum fare, rounded to 0.5 with
    halves to even."""
    minutes = F.col("duration_s") / 60.0
    night_h = (F.col("hour") >= 20) | (F.col("hour") < 6)

    def tariff(t):
        return F.lit(t[0]) + F.lit(t[1]) * F.col("km") + F.lit(t[2]) * minutes

    fare = F.greatest(F.when(night_h, tariff(night)).otherwise(tariff(day)), F.lit(min_fare))
    return estimates.withColumns({"is_night": night_h, "fare": F.bround(fare * 2, 0) / 2})


def price_trips(estimates: DataFrame, **tariff) -> DataFrame:
    """Fare of every trip; the tariff as in with_fare."""
    return with_fare(estimates, **tariff).select("trip_id", "is_night", "fare")


def weekly_revenue(trips: DataFrame) -> DataFrame:
    """Trips, driven km, driving time and fares per taxi and week (from Monday, UTC); missing values add nothing."""
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).alias(c)

    week = F.to_date(F.date_trunc("week", "start_time")).alias("week_start")
    sums = trips.groupBy(week, "taxi_id").agg(F.count(F.lit(1)).alias("trips"), total("km"), total("duration_s"), total("fare"))
    return sums.select("week_start", "taxi_id", "trips", "km", F.col("duration_s").alias("driving_s"), F.col("fare").alias("revenue"))


def shift_times(curated: DataFrame, old_anchor: str = "2014-01-01", new_anchor: str = "2024-01-01",
                round_to_weeks: bool = False) -> DataFrame:
    """Shift start times by the gap between two anchor dates (optionally whole weeks, halves up)."""
    gap_days = F.datediff(F.to_date(F.lit(new_anchor)), F.to_date(F.lit(old_anchor)))
    if round_to_weeks:
        gap_days = F.floor(gap_days / 7.0 + 0.5) * 7
    shifted = F.col("start_time") + F.make_dt_interval(days=gap_days.cast("int"))
    x = curated.select("trip_id", "start_time", shifted.alias("shifted_time"))
    return x.select("trip_id", "start_time", "shifted_time", F.hour("shifted_time").alias("hour"),
                    (F.dayofweek("shifted_time") == F.dayofweek("start_time")).alias("weekday_kept"))


def sample_capped(df: DataFrame, fraction: float, max_rows: int, seed: int = 42, key: str = "trip_id") -> DataFrame:
    """Keep each row with probability min(fraction, max_rows / n), decided from the key and seed alone."""
    n = df.agg(F.count(F.lit(1)).alias("_n"), F.lit(1).alias("_k"))
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    rate = F.least(F.lit(float(fraction)), F.lit(float(max_rows)) / F.col("_n"))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(n), "_k") \
             .where(u < rate).drop("_k", "_n")
