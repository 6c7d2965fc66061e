"""Exact quantiles and distribution distances, computed from value counts.

Map-side aggregation reduces the input to one row per group and value. Fares have cent precision,
durations have second precision, and cleaning bounds both, so even a skewed group with a third of
all trips reduces to at most 100,000 rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import clock
from ridemart.storage import materialize

DRIFT_MEASURES = ("trip_distance", "fare_amount", "trip_duration_min")


def ranked_values(
    df: DataFrame, keys: Sequence[str], column: str, copies: str = "1"
) -> DataFrame:
    """Rank each group's distinct ``column`` values for :func:`nth_value` and :func:`quantile`.

    Returns one row per group and value. ``last_rank`` is the 1-based position of the value's last
    occurrence in ascending order, and ``group_size`` is the group's row count. ``copies`` is a SQL
    expression for the frequency weight of each input row.
    """
    running_window = Window.partitionBy(*keys).orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, F.col(column).alias("value"))
        .agg(F.expr(f"sum({copies}) AS count"))
        .select(
            *keys,
            "value",
            F.sum("count").over(running_window).alias("last_rank"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )


def nth_value(rank: Column) -> Column:
    """Return an aggregate over :func:`ranked_values` for the value at the 1-based ``rank``."""
    return F.min(F.when(F.col("last_rank") >= rank, F.col("value")))


def quantile(probability: float) -> Column:
    """Return an aggregate over :func:`ranked_values` for a linearly interpolated quantile."""
    position = probability * (F.col("group_size") - 1) + 1
    lower = nth_value(F.floor(position))
    upper = nth_value(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def monthly_drift(
    trips: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute the month-over-month Kolmogorov-Smirnov distance for each measure.

    Trip distances have no fixed precision, so their cardinality is unbounded. Cumulative counts
    are therefore computed within narrow value bands and offset by the totals of the lower bands.
    """
    group_keys = ["measure", "pickup_month"]
    band_keys = ["measure", "pickup_month", "band"]
    period_counts = F.expr(
        "stack(2, month, count, 0L, add_months(month, 1), 0L, count)"
        " AS (pickup_month, current, previous)"
    )
    value_counts = materialize(
        trips.select(clock.pickup_month().alias("month"), *measures)
        .unpivot("month", list(measures), "measure", "value")
        .groupBy("value", "measure", "month")
        .count()
    )
    counts = value_counts.select(
        "measure", "value", F.floor(F.col("value") * 10).alias("band"), period_counts
    )

    band_window = Window.partitionBy(*group_keys).orderBy("band")
    lower_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        counts.groupBy(*band_keys)
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
        .select(
            *band_keys,
            F.sum("current").over(lower_bands).alias("current_below"),
            F.sum("previous").over(lower_bands).alias("previous_below"),
            F.sum("current").over(all_bands).alias("total_trips"),
            F.sum("previous").over(all_bands).alias("previous_trips"),
        )
        .filter("total_trips > 0 AND previous_trips > 0")
    )

    def compute_cdf(count_col: str, total_col: str) -> Column:
        running_count = F.sum(count_col).over(
            Window.partitionBy(*band_keys).orderBy("value")
        )
        return (F.coalesce(f"{count_col}_below", F.lit(0)) + running_count) / F.col(
            total_col
        )

    cdf_diff = compute_cdf("current", "total_trips")
    cdf_diff -= compute_cdf("previous", "previous_trips")
    return (
        counts.join(offsets, band_keys)
        .withColumn("gap", F.abs(cdf_diff))
        .groupBy(*group_keys, "total_trips", "previous_trips")
        .agg(F.max("gap").alias("ks_distance"))
    )
