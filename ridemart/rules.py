"""Business rules that determine which records are valid trips."""

import math
from collections.abc import Collection
from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_NAMES = ("missing", "distance", "fare", "duration")

_IS_COMPLETE_SQL = """
    has_times
    AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount)
"""


class Limits(NamedTuple):
    """An inclusive range. An infinite bound leaves that side unbounded, even for infinities."""

    low: float
    high: float

    @classmethod
    def of(cls, low: float | None, high: float | None) -> "Limits":
        """Create a range from two bounds, treating ``None`` or NaN as unbounded."""
        return cls(
            -math.inf if low is None or math.isnan(low) else float(low),
            math.inf if high is None or math.isnan(high) else float(high),
        )


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive thresholds in miles, dollars and minutes. ``None`` or NaN means unbounded.

    A record must also have both timestamps, a distance, a fare and a total. Nothing else is
    validated: negative totals, out-of-period dates and unknown codes are left to the audits.
    """

    min_distance: float | None = 0.1
    max_distance: float | None = 200.0
    min_fare: float | None = 2.5
    max_fare: float | None = 1000.0
    min_minutes: float | None = 1.0
    max_minutes: float | None = 300.0

    @property
    def limits(self) -> dict[str, Limits]:
        """The allowed range for each range-checked column, keyed by column name."""
        return {
            "trip_distance": Limits.of(self.min_distance, self.max_distance),
            "fare_amount": Limits.of(self.min_fare, self.max_fare),
            "trip_duration_min": Limits.of(self.min_minutes, self.max_minutes),
        }

    def accepts(self) -> Column:
        """Return a predicate that is true for records passing all rules, and never null.

        It is a plain conjunction, so the null, distance and fare checks are pushed down to the
        Parquet scan.
        """
        range_checks = map(self._allows, self.limits)
        return F.expr(
            " AND ".join(
                [_IS_COMPLETE_SQL, *range_checks, "trip_duration_min IS NOT NULL"]
            )
        )

    def first_broken(self) -> Column:
        """Return the name of the first rule a record violates, or null if it is valid."""
        return F.expr(f"coalesce({self._names_if_broken()})")

    def all_broken(self) -> Column:
        """Return the comma-separated names of all rules a record violates, in rule order."""
        return F.expr(f"concat_ws(',', {self._names_if_broken()})")

    def _names_if_broken(self) -> str:
        """Build a SQL expression list yielding each rule's name if violated, otherwise null.

        An absent value violates only *missing*; an unparseable timestamp violates *duration*.
        """
        violations = {
            "missing": f"NOT ({_IS_COMPLETE_SQL})",
            "distance": f"NOT isnan(trip_distance) AND NOT {self._allows('trip_distance')}",
            "fare": f"NOT isnan(fare_amount) AND NOT {self._allows('fare_amount')}",
            "duration": f"has_times AND {self._allows('trip_duration_min')} IS NOT TRUE",
        }
        return ", ".join(
            f"if({violations[name]}, '{name}', NULL)" for name in RULE_NAMES
        )

    def _allows(self, column: str) -> str:
        low, high = self.limits[column]
        return f"({column} >= {_double_literal(low)} AND {column} <= {_double_literal(high)})"


STANDARD_RULES = CleaningRules()
NO_LIMITS = CleaningRules(None, None, None, None, None, None)


def parse_rule_sets(rule_sets: DataFrame) -> dict[str, CleaningRules]:
    """Parse a configuration table with a ``rule_set`` name and the six thresholds in each row."""
    field_names = [field.name for field in fields(CleaningRules)]
    rows = rule_sets.select("rule_set", *field_names).collect()
    return {name: CleaningRules(*limits) for name, *limits in rows}


def bucketize(column: str, limits: Collection[Limits]) -> Column:
    """Return a value's bucket index, or null for null and NaN.

    The index counts the distinct lower bounds the value reaches and upper bounds it exceeds.
    """
    indicators = {f"int({column} >= {_double_literal(limit.low)})" for limit in limits}
    indicators |= {f"int({column} > {_double_literal(limit.high)})" for limit in limits}
    bucket_sql = " + ".join(sorted(indicators)) or "0"
    return F.expr(
        f"if({column} IS NULL OR isnan({column}), NULL, {bucket_sql}) AS {column}_band"
    )


def _double_literal(value: float) -> str:
    return f"double('{value!r}')"
