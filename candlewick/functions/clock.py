"""Timestamp conversion and time bucketing.

Trade times are epoch milliseconds, and buckets are computed with integer arithmetic. Only results
are converted to ``timestamp_ntz`` in UTC, so bucket boundaries do not depend on the session time
zone or daylight saving time, as they would with ``date_trunc`` and ``date_format``.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
GRAIN_MS = {"second": SECOND_MS, "minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}

# Trade times are rounded half up to whole seconds.
ROUNDING_MS = SECOND_MS // 2

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def floor_ms(ms: Column, grain: str) -> Column:
    """Truncate epoch milliseconds to the start of the second, minute, hour or day."""
    if grain not in GRAIN_MS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAIN_MS)}")
    return ms - F.pmod(ms, F.lit(GRAIN_MS[grain]))


def bucket_ms(ms: Column, grain: str) -> Column:
    """Return the bucket start of a rounded trade time: 59.500 seconds falls in the next minute."""
    return floor_ms(ms + ROUNDING_MS, grain)


def ms_to_timestamp(ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * ms


def to_date(ms: Column) -> Column:
    """Return the UTC date of a trade time, after rounding to the nearest second."""
    return F.date_from_unix_date(F.floor((ms + ROUNDING_MS) / DAY_MS).cast("int"))


def timestamp_to_ms(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to whole epoch milliseconds."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL '0.001' SECOND")
    )


def timestamp_to_micros(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal with millisecond precision."""
    return ms_to_timestamp(F.lit(epoch_ms(dt)))


def elapsed_ms(start: Column, end: Column) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``."""
    return timestamp_to_ms(end) - timestamp_to_ms(start)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def time_of_day(ms: Column) -> Column:
    """Format epoch milliseconds as 24-hour ``HH:mm:ss`` in UTC, truncating fractional seconds."""
    units = ((HOUR_MS, DAY_MS), (MINUTE_MS, HOUR_MS), (SECOND_MS, MINUTE_MS))
    parts = (F.floor(F.pmod(ms, F.lit(modulus)) / unit) for unit, modulus in units)
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def to_timezone(timestamp: Column, zone: str) -> Column:
    """Convert a UTC timestamp to the given time zone, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)
