"""Recorded trip tracks: dedup, point remapping, curation, lengths, resampling and replay pings.

Per-trip geometry is done with array expressions on the trip's own row, so no
step needs to shuffle points to regroup a trip; only the dedup shuffles, by trip id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityflow.config import CITY_FRAME, EARTH_RADIUS_KM, TRACK_FRAME, Box
from cityflow.functions.geo import haversine_km, remap_point
from cityflow.functions.text import strip
from cityflow.operators.zones import assign_zone

TRACK_COLUMNS = ["trip_id", "call_type", "origin_call", "origin_stand", "taxi_id", "start_epoch", "day_type",
                 "missing_data", "polyline"]
POINTS_TYPE = "array<array<double>>"
SECONDS_PER_POINT = 15
MAX_RESAMPLED_POINTS = 400

CURATED_COLUMNS = ["trip_id", "call_type", "taxi_id", "start_time", "year_month", "n_points", "origin_lon",
                   "origin_lat", "dest_lon", "dest_lat", "origin_zone_id", "origin_zone_name", "dest_zone_id",
                   "dest_zone_name"]


def parse_polyline(col="polyline") -> F.Column:
    """The polyline JSON text as an array of [lon, lat] arrays (null when it does not parse)."""
    return F.from_json(F.col(col) if isinstance(col, str) else col, POINTS_TYPE)


def dedup_tracks(tracks: DataFrame) -> DataFrame:
    """Usable lines, exactly one per trip id.

    Usable: missing_data false or null; polyline not null, '' or '[]' after
    trimming. Winner per trip: earliest start_epoch, most points, smallest
    polyline text, then smallest remaining columns in table order.
    """
    poly = strip("polyline")
    usable = (F.coalesce(~F.col("missing_data"), F.lit(True)) & poly.isNotNull() & (poly != "") & (poly != "[]"))
    t = tracks.where(usable).withColumn("_n", F.coalesce(F.size(parse_polyline()), F.lit(-1)))
    order = F.struct("start_epoch", (-F.col("_n")).alias("_m"), "polyline", "call_type", "origin_call",
                     "origin_stand", "taxi_id", "day_type", "missing_data")
    others = [c for c in TRACK_COLUMNS if c != "trip_id"]
    w = t.groupBy("trip_id").agg(F.min_by(F.struct(*others), order).alias("_w"))
    return w.select("trip_id", *[F.col(f"_w.{c}").alias(c) for c in others])


def _remap_fn(src: Box, dst: Box):
    def fn(p):
        lon, lat, clamped = remap_point(p[0], p[1], src, dst)
        return F.struct(p[0].alias("raw_lon"), p[1].alias("raw_lat"), lon.alias("lon"), lat.alias("lat"),
                        clamped.alias("clamped"))
    return fn


def with_remapped_points(tracks: DataFrame, src: Box = TRACK_FRAME, dst: Box = CITY_FRAME) -> DataFrame:
    """Adds `pts`: array of (raw_lon, raw_lat, lon, lat, clamped) for lines whose polyline parses to pairs."""
    pairs = F.forall("_arr", lambda p: F.coalesce(F.size(p), F.lit(0)) == 2)
    t = tracks.withColumn("_arr", parse_polyline()).where(F.col("_arr").isNotNull() & pairs)
    return t.withColumn("pts", F.transform("_arr", _remap_fn(src, dst))).drop("_arr")


def remap_track_points(tracks: DataFrame, src: Box = TRACK_FRAME, dst: Box = CITY_FRAME) -> DataFrame:
    """One row per point, mapped from the recording frame into the city frame with a clamp flag."""
    t = with_remapped_points(tracks, src, dst)
    return t.select("trip_id", F.posexplode("pts").alias("point_index", "p")) \
            .select("trip_id", F.col("point_index").cast("int"), "p.raw_lon", "p.raw_lat", "p.lon", "p.lat",
                    "p.clamped")


def curate_trips(tracks: DataFrame, index: DataFrame, src: Box = TRACK_FRAME, dst: Box = CITY_FRAME) -> DataFrame:
    """Curated trips: non-empty parsed tracks with remapped, zone-tagged endpoints.

    Also keeps origin_clamped / dest_clamped and the remapped points `pts` for
    downstream operators; select CURATED_COLUMNS for the curated table itself.
    """
    t = with_remapped_points(tracks, src, dst).where(F.size("pts") > 0)
    t = t.select(
        "trip_id", "call_type", "taxi_id", "start_epoch", "day_type", "pts",
        F.timestamp_seconds("start_epoch").alias("start_time"),
        F.size("pts").alias("n_points"),
        F.get("pts", 0).alias("_o"), F.get("pts", F.size("pts") - 1).alias("_d"),
    ).withColumn("year_month", F.date_format("start_time", "yyyy-MM"))
    t = t.select("*", F.col("_o.lon").alias("origin_lon"), F.col("_o.lat").alias("origin_lat"),
                 F.col("_d.lon").alias("dest_lon"), F.col("_d.lat").alias("dest_lat"),
                 F.col("_o.clamped").alias("origin_clamped"), F.col("_d.clamped").alias("dest_clamped")) \
         .drop("_o", "_d")
    t = assign_zone(t, index, "origin_lon", "origin_lat", prefix="origin_", out_of_bounds=True)
    t = assign_zone(t, index, "dest_lon", "dest_lat", prefix="dest_", out_of_bounds=True)
    return t.drop("origin_centroid_lon", "origin_centroid_lat", "dest_centroid_lon", "dest_centroid_lat") \
            .withColumn("origin_zone_id", F.col("origin_zone_id").cast("int")) \
            .withColumn("dest_zone_id", F.col("dest_zone_id").cast("int"))


def mapping_audit(curated: DataFrame, fail_out_of_zone: float = 0.30, warn_clamped: float = 0.10) -> DataFrame:
    """Out-of-zone and clamp rates of trip ends with an ok / warn / fail status."""
    n = F.count(F.lit(1))

    def rate(cond):
        return F.when(n > 0, F.count_if(cond) / n)

    s = curated.agg(n.alias("n_trips"),
                    rate(F.col("origin_zone_id") == 0).alias("origin_out_of_zone_rate"),
                    rate(F.col("dest_zone_id") == 0).alias("dest_out_of_zone_rate"),
                    rate(F.col("origin_clamped")).alias("origin_clamp_rate"),
                    rate(F.col("dest_clamped")).alias("dest_clamp_rate"))
    fail = (F.col("n_trips") == 0) | (F.col("origin_out_of_zone_rate") > fail_out_of_zone) \
        | (F.col("dest_out_of_zone_rate") > fail_out_of_zone)
    warn = (F.col("origin_clamp_rate") > warn_clamped) | (F.col("dest_clamp_rate") > warn_clamped)
    return s.withColumn("n_trips", F.col("n_trips").cast("bigint")) \
            .withColumn("status", F.when(fail, "fail").when(warn, "warn").otherwise("ok"))


def _segment_km(a, b):
    ok = a["lon"].isNotNull() & a["lat"].isNotNull() & b["lon"].isNotNull() & b["lat"].isNotNull()
    return F.when(ok, haversine_km(a["lon"], a["lat"], b["lon"], b["lat"])).otherwise(F.lit(0.0))


def path_length_km(pts_col: str = "pts") -> F.Column:
    """Sum of haversine km between consecutive points; a segment touching a null coordinate counts 0."""
    n = F.size(pts_col)
    segs = F.zip_with(F.slice(pts_col, 1, n - 1), F.slice(pts_col, 2, n - 1), _segment_km)
    return F.when(n >= 2, F.aggregate(segs, F.lit(0.0), lambda acc, x: acc + x)).otherwise(F.lit(0.0))


def track_lengths(tracks: DataFrame, src: Box = TRACK_FRAME, dst: Box = CITY_FRAME) -> DataFrame:
    """Length in km of each track along its remapped points, with its point count."""
    t = with_remapped_points(tracks, src, dst)
    return t.select("trip_id", F.size("pts").cast("int").alias("n_points"), path_length_km("pts").alias("length_km"))


def _haversine_np(lon1, lat1, lon2, lat2, r=EARTH_RADIUS_KM):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def resample_paths(lon: np.ndarray, lat: np.ndarray, sizes: np.ndarray, step_s: int = SECONDS_PER_POINT,
                   max_points: int = MAX_RESAMPLED_POINTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points equally spaced by distance along each track, one per `step_s` seconds of travel, ends kept.

    lon and lat hold the points of all tracks one after the other, sizes how many each has (one at least). The
    distances run on from track to track, so one sorted search places the new points of all of them.
    """
    first = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)
    last = first + sizes - 1
    seg = np.append(_haversine_np(lon[:-1], lat[:-1], lon[1:], lat[1:]), 0.0)
    seg[last] = 0.0  # no way leads from one track to the next
    run = np.concatenate(([0.0], np.cumsum(seg)[:-1]))  # distance at each point
    n = np.clip(np.round((sizes - 1) * SECONDS_PER_POINT / step_s).astype(np.int64) + 1, 2, max_points)
    track = np.repeat(np.arange(len(sizes)), n)
    k = np.arange(len(track)) - np.repeat(np.cumsum(n) - n, n)
    target = run[first][track] + k * ((run[last] - run[first]) / (n - 1))[track]
    # the first segment whose end reaches the target holds it (the earlier segment wins at a joint)
    j = np.searchsorted(run, target, side="left") - 1
    j = np.clip(j, first[track], np.maximum(last - 1, first)[track])
    to = np.minimum(j + 1, last[track])
    share = np.divide(target - run[j], seg[j], out=np.zeros(len(track)), where=seg[j] > 0).clip(0, 1)
    out = [c[j] + share * (c[to] - c[j]) for c in (lon, lat)]
    moved = (run[last] > run[first])[track]
    for c, values in zip((lon, lat), out):
        starts, ends = (k == 0) | ~moved, (k == n[track] - 1) & moved
        values[starts], values[ends] = c[first[track]][starts], c[last[track]][ends]
    return out[0], out[1], n


RESAMPLED_TYPE = T.StructType([T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("lon", "lat")])


@F.arrow_udf(RESAMPLED_TYPE)
def _resample_udf(lons: pa.Array, lats: pa.Array) -> pa.Array:
    sizes = lons.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if not len(sizes):
        return pa.StructArray.from_arrays([lons, lats], ["lon", "lat"])
    lon, lat, n = resample_paths(*(c.flatten().to_numpy(zero_copy_only=False) for c in (lons, lats)), sizes)
    offsets = pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(c)) for c in (lon, lat)], ["lon", "lat"])


def resample_tracks(tracks: DataFrame, src: Box = TRACK_FRAME, dst: Box = CITY_FRAME) -> DataFrame:
    """Per trip: arrays `rs_lon`, `rs_lat` of the resampled track (null points dropped first)."""
    t = with_remapped_points(tracks, src, dst)
    t = t.withColumn("pts", F.filter("pts", lambda p: p["lon"].isNotNull() & p["lat"].isNotNull())) \
         .where(F.size("pts") > 0)
    r = _resample_udf(F.transform("pts", lambda p: p["lon"]), F.transform("pts", lambda p: p["lat"]))
    return t.select("trip_id", "taxi_id", "start_epoch", r.alias("_rs")) \
            .select("trip_id", "taxi_id", "start_epoch", F.col("_rs.lon").alias("rs_lon"),
                    F.col("_rs.lat").alias("rs_lat"))


def resampled_points(resampled: DataFrame) -> DataFrame:
    """One row per resampled point: trip_id, seq, lon, lat."""
    z = resampled.select("trip_id", F.posexplode(F.arrays_zip("rs_lon", "rs_lat")).alias("seq", "p"))
    return z.select("trip_id", F.col("seq").cast("int"), F.col("p.rs_lon").alias("lon"),
                    F.col("p.rs_lat").alias("lat"))


def tracks_to_pings(resampled: DataFrame, step_s: int = SECONDS_PER_POINT) -> DataFrame:
    """Timed GPS pings of resampled tracks: one every step_s seconds from the start, speed from the previous point."""
    x = resampled.withColumn("_p", F.arrays_zip("rs_lon", "rs_lat"))
    n = F.size("_p")
    seg = F.zip_with(F.slice("_p", 1, n - 1), F.slice("_p", 2, n - 1),
                     lambda a, b: haversine_km(a["rs_lon"], a["rs_lat"], b["rs_lon"], b["rs_lat"]))
    x = x.withColumn("_speed", F.concat(F.array(F.lit(0.0)),
                                        F.transform(seg, lambda km: F.bround(km / step_s * 3600.0, 2))))
    z = x.select("trip_id", "taxi_id", "start_epoch", F.posexplode(F.arrays_zip("_p", "_speed")).alias("seq", "e"))
    return z.select("trip_id", F.col("seq").cast("int"), "taxi_id",
                    F.timestamp_seconds(F.col("start_epoch") + F.col("seq") * step_s).alias("event_time"),
                    F.col("e._p.rs_lon").alias("lon"), F.col("e._p.rs_lat").alias("lat"),
                    F.col("e._speed").alias("speed_kmh"))
