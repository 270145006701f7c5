"""Calendar buckets in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, as a double (negative if end is earlier)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("long")


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def timestamp_literal(value) -> Column:
    """A UTC timestamp literal from ``YYYY-MM-DD[ HH:MM:SS]`` text or a datetime."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        micros = int(value.timestamp() * MICROS_PER_SECOND)
        return F.timestamp_micros(F.lit(micros))
    text = str(value).strip().replace("T", " ")
    if text.endswith(" UTC"):
        text = text[:-4]
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(parsed.timestamp() * MICROS_PER_SECOND)))
