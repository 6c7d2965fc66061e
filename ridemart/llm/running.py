"""Distributed running totals that avoid processing an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.operators.joins import join_null_safe
from ridemart.storage import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum column for each name and non-null expression in ``totals``.

    Sums are ordered by ``order_by`` and restart for each ``within`` group. Rows are
    range-partitioned, so a large group spans many partitions. Each partition is summed
    independently and offset by the subtotals of the preceding ones. The partitions are materialized
    because their boundaries are sampled and must not change when a task is retried.
    """
    partitioned = df.repartitionByRange(*within, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    keys = [*within, "_range"]

    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in totals.items())
    )
    range_window = Window.partitionBy(*within).orderBy("_range")
    preceding = range_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = F.struct(
        *(F.zeroifnull(F.sum(name).over(preceding)).alias(name) for name in totals)
    )
    with_carry = join_null_safe(
        partitioned, subtotals.select(*keys, carry.alias("_carry")), keys
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_carry.withColumns(
        {
            name: F.col("_carry")[name] + F.sum(expr).over(window)
            for name, expr in totals.items()
        }
    ).drop("_range", "_carry")
