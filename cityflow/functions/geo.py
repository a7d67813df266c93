"""Spherical and planar geometry as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityflow.config import EARTH_RADIUS_KM, Box


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lon1, lat1, lon2, lat2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two lon/lat points."""
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    # least() guards asin against rounding just above 1
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str, radius_km: float = EARTH_RADIUS_KM) -> str:
    """The haversine formula as SQL text, for use inside higher-order lambdas."""
    return (
        f"{2 * radius_km} * asin(sqrt(least(1.0, pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))))"
    )


def initial_bearing_deg(lon1, lat1, lon2, lat2) -> Column:
    """Initial compass bearing from point 1 to point 2, degrees clockwise from north in [0, 360)."""
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2 - lon1)
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    return F.pmod(F.degrees(F.atan2(y, x)) + F.lit(360.0), F.lit(360.0))


def angle_between_deg(b1, b2) -> Column:
    """Smallest angle between two bearings, 0..180 degrees."""
    d = F.abs(_col(b1) - _col(b2))
    return F.least(d, F.lit(360.0) - d)


def destination_point(lon, lat, bearing_deg, dist_km, radius_km: float = EARTH_RADIUS_KM):
    """Point reached from (lon, lat) after dist_km along a compass bearing; returns (lon, lat) columns."""
    lon, lat, bearing_deg, dist_km = map(_col, (lon, lat, bearing_deg, dist_km))
    d = dist_km / F.lit(radius_km)
    b = F.radians(bearing_deg)
    p1 = F.radians(lat)
    l1 = F.radians(lon)
    p2 = F.asin(F.sin(p1) * F.cos(d) + F.cos(p1) * F.sin(d) * F.cos(b))
    l2 = l1 + F.atan2(F.sin(b) * F.sin(d) * F.cos(p1), F.cos(d) - F.sin(p1) * F.sin(p2))
    return F.degrees(l2), F.degrees(p2)


def in_box(lon, lat, box: Box) -> Column:
    """True when the point lies in the box, edges inclusive."""
    lon, lat = _col(lon), _col(lat)
    return lon.between(box.lon_min, box.lon_max) & lat.between(box.lat_min, box.lat_max)


def remap_axis(value, src_min: float, src_span: float, dst_min: float, dst_span: float):
    """Affine map of one axis with the relative position clamped to [0, 1].

    Returns (mapped, clamped). A null value stays null and is not clamped.
    """
    value = _col(value)
    rel = (value - F.lit(src_min)) / F.lit(src_span)
    clamped = F.when(value.isNull(), F.lit(False)).otherwise((rel < 0) | (rel > 1))
    rel_c = F.when(value.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), rel)))
    return F.lit(dst_min) + rel_c * F.lit(dst_span), clamped


def remap_point(lon, lat, src: Box, dst: Box):
    """Map a point from frame src into frame dst; returns (lon, lat, clamped)."""
    x, cx = remap_axis(lon, src.lon_min, src.lon_span, dst.lon_min, dst.lon_span)
    y, cy = remap_axis(lat, src.lat_min, src.lat_span, dst.lat_min, dst.lat_span)
    return x, y, cx | cy
