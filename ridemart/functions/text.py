"""Labels and number formatting for the dashboard.

``format_number`` rounds a double's binary value, with exact ties to even, like Python's ``format``.
``format_string`` would round its decimal representation instead.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Display labels for taxi meter payment codes.
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}


def payment_label(code: str) -> Column:
    """Map a payment code to its label; null and unrecognized codes map to 'Unknown'."""
    labels = F.create_map(*map(F.lit, chain.from_iterable(PAYMENT_LABELS.items())))
    return F.coalesce(
        F.try_element_at(labels.cast("map<bigint, string>"), code), F.lit(UNKNOWN)
    )


def hour_label(hour: str) -> Column:
    """Format an hour (0-23) as 12-hour time, e.g. '12 AM' or '1 PM'."""
    am_pm = F.when(F.col(hour) < 12, "AM").otherwise("PM")
    return F.format_string("%d %s", (F.col(hour) + 11) % 12 + 1, am_pm)


def month_label(year: str, month: str) -> Column:
    """Format a year and month, e.g. '2025-01'."""
    return F.format_string("%d-%02d", year, month)


def date_label(year: str, month: str, day: str) -> Column:
    """Format a year, month and day, e.g. '2025-01-07'."""
    return F.format_string("%d-%02d-%02d", year, month, day)


def zone_label(zone: str) -> Column:
    """Format a zone id, e.g. 'Zone 7'. Returns null for a null id."""
    return F.concat(F.lit("Zone "), F.col(zone).cast("string"))


def count_text(count: str) -> Column:
    """Format a count with thousands separators, e.g. '12,345'."""
    return F.format_number(count, 0)


def revenue_text(amount: str) -> Column:
    """Format revenue in dollars, e.g. '$12,345.60' or '$-5.00'."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def fare_text(amount: str) -> Column:
    """Format a fare in dollars without thousands separators, e.g. '$18.40'."""
    return F.concat(F.lit("$"), _format_without_commas(amount, 2))


def minutes_text(minutes: str) -> Column:
    """Format a duration in minutes, e.g. '15.3 min'."""
    return F.concat(_format_without_commas(minutes, 1), F.lit(" min"))


def column_title(name: str) -> str:
    """The heading of a column, like 'Avg Duration Min'."""
    return " ".join(word.capitalize() for word in name.split("_"))


def _format_without_commas(value: str, decimals: int) -> Column:
    return F.translate(F.format_number(value, decimals), ",", "")
