"""Hour, day and month filters that support partition pruning and predicate pushdown."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_KEY_SQL = "((trip_year * 100L + trip_month) * 100 + trip_day) * 100 + trip_hour"


def in_hours(hours: Collection[datetime]) -> Column:
    """Match rows whose calendar columns, ``trip_year`` to ``trip_hour``, are one of ``hours``.

    Only the last predicate is needed for correctness. The first enables partition pruning, and the
    second skips row groups and pages in time-sorted files. Filters on ``TIMESTAMP_NTZ`` columns
    are not pushed down to Parquet.
    """
    hours_by_day = defaultdict(set)
    for hour in hours:
        hours_by_day[hour.day].add(str(hour.hour))
    day_predicates = [
        f"trip_day = {day} AND trip_hour IN ({', '.join(sorted(day_hours))})"
        for day, day_hours in sorted(hours_by_day.items())
    ]
    return (
        in_months_of(hours)
        & F.expr(" OR ".join(day_predicates) or "false")
        & _in_literals(_HOUR_KEY_SQL, {f"{hour.year}{hour:%m%d%H}L" for hour in hours})
    )


def on_days(days: Collection[date]) -> Column:
    """Match rows whose trip date is one of ``days``, with pruning as in :func:`in_hours`."""
    return (
        in_months_of(days)
        & _in_literals("trip_day", {str(day.day) for day in days})
        & _in_literals(
            "make_date(trip_year, trip_month, trip_day)",
            {f"DATE '{day}'" for day in days},
        )
    )


def in_months_of(days: Iterable[date]) -> Column:
    """Match rows with the same ``trip_year`` and ``trip_month`` as any of ``days``."""
    month_literals = [f"DATE '{month}'" for month in distinct_months(days)]
    return _in_literals("make_date(trip_year, trip_month, 1)", month_literals)


def from_month_of(day: date) -> Column:
    """Match rows whose ``trip_year`` and ``trip_month`` are in or after the month of ``day``."""
    return F.expr(f"trip_year * 100L + trip_month >= {day.year}{day:%m}")


def distinct_months(days: Iterable[date]) -> set[date]:
    """Return the distinct month start dates of the given dates or datetimes."""
    return {date(day.year, day.month, 1) for day in days}


def _in_literals(expr: str, literals: Collection[str]) -> Column:
    return F.expr(f"{expr} IN ({', '.join(sorted(literals))})" if literals else "false")
