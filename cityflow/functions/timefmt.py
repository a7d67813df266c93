"""Time parsing and calendar expressions (the session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, optional fraction and a Z or +-hh:mm offset.
ISO_DATETIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_datetime(text) -> Column:
    """Timestamp of a strict ISO-8601 date-time text, else null (bare dates and impossible dates too)."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATETIME_RE), text.try_cast("timestamp"))


def floor_seconds(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of the given length holding ts."""
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(us)) * F.lit(us))


def week_start(ts) -> Column:
    """Monday of the UTC date of ts (Sunday belongs to the week begun six days earlier)."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def epoch_seconds_to_ts(epoch) -> Column:
    return F.timestamp_seconds(_col(epoch))


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end (floor of the microsecond difference)."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000)).cast("bigint")


def seconds_between_exact(start, end) -> Column:
    """Seconds from start to end as a double, microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def add_calendar(df, ts: str, prefix: str = ""):
    """Calendar fields of a UTC timestamp column: year_month, year, month, ISO week, week start (Monday),
    hour, day of week (Sunday = 1), weekend and Friday flags."""
    t = F.col(ts)
    dow = F.dayofweek(t)
    return df.select(
        "*",
        F.date_format(t, "yyyy-MM").alias(f"{prefix}year_month"), F.year(t).alias(f"{prefix}year"),
        F.month(t).alias(f"{prefix}month"), F.weekofyear(t).alias(f"{prefix}iso_week"),
        week_start(t).alias(f"{prefix}week_start"), F.hour(t).alias(f"{prefix}hour"),
        dow.alias(f"{prefix}day_of_week"), dow.isin(1, 7).alias(f"{prefix}is_weekend"),
        (dow == 6).alias(f"{prefix}is_friday"))
