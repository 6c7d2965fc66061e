"""Arithmetic on wall-clock timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def trip_duration_minutes() -> Column:
    """Return trip duration in minutes, to two decimals, with both timestamps floored to seconds."""
    start, end = map(_epoch_seconds_sql, ("pickup_datetime", "dropoff_datetime"))
    # Whole seconds never lie halfway between two hundredths of a minute, so rint gives the same
    # result as round(seconds / 60, 2) without allocating a BigDecimal for every row.
    return F.expr(f"rint(({end} - {start}) * 100 / {MINUTE}) / 100")


def hour_columns(time: str | Column) -> dict[str, Column]:
    """Derive ``trip_year``, ``trip_month``, ``trip_day`` and ``trip_hour`` from ``time``."""
    return {
        "trip_year": F.year(time),
        "trip_month": F.month(time),
        "trip_day": F.day(time),
        "trip_hour": F.hour(time),
    }


def local_pickup_time(time_zone: str) -> Column:
    """Convert the pickup timestamp to ``time_zone``, treating the stored value as UTC."""
    pickup_utc = F.col("pickup_datetime")
    return (
        pickup_utc
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), pickup_utc)
    )


def to_utc_ntz_sql(timestamp_sql: str) -> str:
    """Return SQL that converts a time-zone-aware ``TIMESTAMP`` to ``TIMESTAMP_NTZ`` in UTC."""
    return f"({_EPOCH} + unix_micros({timestamp_sql}) * INTERVAL '0.000001' SECOND)"


def pickup_date() -> Column:
    """Return the pickup date."""
    return F.to_date("pickup_datetime")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return F.trunc(pickup_date(), "month")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def epoch_seconds(time: str) -> Column:
    """Convert column ``time`` to whole wall-clock seconds since the Unix epoch."""
    return F.expr(_epoch_seconds_sql(time))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``TIMESTAMP_NTZ``; the inverse of :func:`epoch_seconds`."""
    return F.expr(_EPOCH) + seconds_interval(1) * seconds


def time_bucket_index(time: str, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide time bucket containing ``time``."""
    return F.floor(epoch_seconds(time) / bucket_seconds)


def time_bucket_start(time: str, bucket_seconds: int) -> Column:
    """Round ``time`` down to a multiple of ``bucket_seconds``."""
    return from_epoch_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def start_of_day(time: str | Column) -> Column:
    """Truncate ``time`` to midnight."""
    return F.to_date(time).cast("timestamp_ntz")


def minutes_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in minutes, unrounded and including fractional seconds."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE) / 60")


def _epoch_seconds_sql(time: str) -> str:
    # unix_timestamp is faster, but it truncates toward zero, which rounds up before 1970.
    floored = f"CAST(floor(CAST({time} - {_EPOCH} AS DECIMAL(18, 6))) AS BIGINT)"
    return f"if({time} >= {_EPOCH}, unix_timestamp({time}), {floored})"
