"""Deterministic sums and means of monetary amounts, independent of row order.

Floating-point sums vary with partitioning, so a mean that falls on half a cent can round either
way. Casting every row to decimal fixes this but makes aggregation several times slower. Instead,
every amount, regardless of magnitude, is split into three integer parts: units of 4,096 dollars,
cents and billionths. Each part is summed losslessly, and decimal arithmetic runs once per group.
The high-order part also propagates NaN, infinities and totals that overflow the decimal type.

Every function takes a column name or SQL expression and ignores nulls, as ``sum`` and ``avg`` do.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# A power of two, so floating-point division by it is exact.
_SPLIT_UNIT = 4096
_DECIMAL = "decimal(31,9)"

SUBTOTAL_TYPE = f"struct<exact:{_DECIMAL},beyond:double>"


def exact_sum(amount: str) -> Column:
    """Return the exact sum as the nearest double, or null if there are no values."""
    return _Total.of_amounts(amount).over("1", to_cents=False)


def sum_or_zero(amount: str) -> Column:
    """Return :func:`exact_sum`, or 0 if there are no values."""
    return F.coalesce(exact_sum(amount), F.lit(0.0))


def rounded_sum(amount: str) -> Column:
    """Return the exact sum rounded to two decimals, with ties away from zero."""
    return _Total.of_amounts(amount).over("1", to_cents=True)


def exact_mean(amount: str) -> Column:
    """Return the exact mean as the nearest double."""
    return _Total.of_amounts(amount).over(f"count({amount})", to_cents=False)


def rounded_mean(amount: str) -> Column:
    """Return the exact mean rounded to two decimals, with ties away from zero."""
    return _Total.of_amounts(amount).over(f"count({amount})", to_cents=True)


def subtotal(amount: str) -> Column:
    """Return a partial sum as ``SUBTOTAL_TYPE``, for lossless storage and re-aggregation."""
    exact_sql, approx_sql = _Total.of_amounts(amount)
    return F.expr(
        f"named_struct('exact', {exact_sql}, 'beyond', if({exact_sql} IS NULL, {approx_sql}, NULL))"
    )


def rounded_sum_of_subtotals(subtotal_col: str) -> Column:
    """Compute :func:`rounded_sum` from a column of :func:`subtotal` values."""
    return _Total.of_subtotals(subtotal_col).over("1", to_cents=True)


def rounded_mean_of_subtotals(subtotal_col: str, counted_in: str) -> Column:
    """Compute :func:`rounded_mean` from subtotals and their value counts in ``counted_in``."""
    return _Total.of_subtotals(subtotal_col).over(f"sum({counted_in})", to_cents=True)


def cents(amount: str) -> Column:
    """Convert an amount to the nearest whole number of cents, as a double."""
    return F.expr(f"rint(({amount}) * 100)")


def is_finite(amount: str) -> Column:
    """Return whether an amount is finite: false for NaN and infinities, null for null."""
    return F.expr(f"abs({amount}) < double('inf')")


class _Total(NamedTuple):
    """SQL expressions for a sum: an exact decimal, and a fallback double for when it is null."""

    exact: str
    rough: str

    @classmethod
    def of_amounts(cls, amount: str) -> "_Total":
        high_part = f"rint(({amount}) / {_SPLIT_UNIT})"
        hundredths = f"rint((({amount}) - {high_part} * {_SPLIT_UNIT}) * 100)"
        billionths = f"rint((({amount}) - ({high_part} * {_SPLIT_UNIT} + {hundredths} / 100)) * 1e9)"
        total_sql = (
            f"try_cast(sum({high_part}) AS BIGINT) * {_SPLIT_UNIT}BD"
            f" + sum(CAST(nanvl({hundredths}, 0) AS BIGINT)) * 0.01BD"
            f" + sum(CAST(nanvl({billionths}, 0) AS BIGINT)) * 0.000000001BD"
        )
        return cls(
            f"try_cast({total_sql} AS {_DECIMAL})", f"sum({high_part}) * {_SPLIT_UNIT}"
        )

    @classmethod
    def of_subtotals(cls, subtotal_col: str) -> "_Total":
        exact_sql = f"sum({subtotal_col}.exact)"
        overflow_sql = f"sum({subtotal_col}.beyond)"
        return cls(
            f"if({overflow_sql} != 0, NULL, try_cast({exact_sql} AS {_DECIMAL}))",
            f"coalesce({exact_sql} + {overflow_sql}, {exact_sql}, {overflow_sql})",
        )

    def over(self, divisor: str, to_cents: bool) -> Column:
        quotient = f"try_divide({self.exact}, {divisor})"
        result = f"round({quotient}, 2)" if to_cents else quotient
        return F.expr(
            f"coalesce(CAST({result} AS DOUBLE), try_divide({self.rough}, {divisor}))"
        )
