"""Approximate aggregates from fixed-size sketches, built without shuffling the input records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import clock, money
from ridemart.operators.routes import filter_known_routes
from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.schema import ROUTE_KEY

PERMILLES = (1, 10, 50, 500, 950, 990, 999)

# Gives a rank error below 0.02% with 99% confidence, at 400 KB per sketch.
_KLL_SIZE = 16_384

# 2**14 buckets give a standard error of 0.8%, using at most 16 KB per day.
_HLL_PRECISION = 14

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def estimate_rule_quantiles(
    records: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of finite distances, fares and durations per file using KLL sketches.

    The sketches are randomised, so estimates for a large file vary slightly from run to run.
    """
    measures = list(STANDARD_RULES.limits)
    finite = {name: F.when(money.is_finite(name), F.col(name)) for name in measures}
    estimates = [
        F.struct(
            F.lit(permille).alias("permille"),
            F.col("value_count"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(permille / 1000)).alias(
                "estimate"
            ),
        )
        for permille in permilles
    ]
    return (
        records.withColumn("merge_group", _merge_group_id())
        .groupBy("file_month", "merge_group")
        .agg(
            *(
                F.kll_sketch_agg_double(finite[name], _KLL_SIZE).alias(name)
                for name in measures
            )
        )
        .unpivot("file_month", measures, "measure", "sketch")
        .groupBy("file_month", "measure")
        .agg(F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .select("file_month", "measure", F.inline(F.array(*estimates)))
    )


def build_daily_route_sketches(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the valid row count and a HyperLogLog sketch of routes for each pickup date."""
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), _HLL_PRECISION)
    return (
        filter_known_routes(records.filter(rules.accepts()))
        .groupBy(clock.pickup_date().alias("trip_date"))
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into daily, monthly and overall row and approximate route counts."""
    periods_sql = (
        "stack(3, 'day', string(trip_date), 'month', left(string(trip_date), 7), 'all', 'all')"
        " AS (grain, period)"
    )
    return (
        daily_sketches.selectExpr(periods_sql, "row_count", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )


def estimate_frequent_routes(
    records: DataFrame, support: float = 0.002, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return all routes whose fraction of valid rows exceeds ``support``, and none below half that.

    A frequent-items sketch tracking k routes has an error of at most 3.5 / k of the row count. The
    sketch is sized to keep the error below ``support / 4``, and the cutoff is midway between
    ``support / 2`` and ``support``.
    """
    max_tracked = round(16 / support)
    top_k = round(2 / support)
    merged_sketch_sql = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        filter_known_routes(records.filter(rules.accepts()))
        .select(
            _merge_group_id().alias("merge_group"),
            F.concat_ws(" ", *ROUTE_KEY).alias("route"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {max_tracked}) sketch"),
            F.expr("count(*) rows"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_estimate({merged_sketch_sql}, {top_k}) AS busiest"),
            F.sum("rows").alias("all_rows"),
        )
        .select(F.inline("busiest"), "all_rows")
        .filter(F.col("count") > 0.75 * support * F.col("all_rows"))
        .selectExpr(
            *(
                f"bigint(split_part(item, ' ', {i})) AS {name}"
                for i, name in enumerate(ROUTE_KEY, 1)
            ),
            "count AS estimated_rows",
            "all_rows",
        )
    )


def _merge_group_id() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS
