"""Cleaning of raw trip records: validation, deduplication and rejection metrics."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import clock, money
from ridemart.rules import RULE_NAMES, STANDARD_RULES, CleaningRules, bucketize
from ridemart.schema import TRIP_COLUMNS, TRIP_KEY
from ridemart.session import create_local_dataframe

FUNNEL_STAGES = (*RULE_NAMES, "duplicate")


def clean_trips(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES, time_zone: str = "UTC"
) -> DataFrame:
    """Validate and deduplicate records, then add duration and ``time_zone`` calendar columns."""
    return enrich(distinct_valid_trips(records, rules), time_zone)


def distinct_valid_trips(
    records: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Return valid records, deduplicated globally or per group of the ``within`` columns."""
    return deduplicate_trips(records.filter(rules.accepts()), within)


def deduplicate_trips(records: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicate on the twelve trip columns and ``within``; null equals null and NaN equals NaN.

    This is the largest shuffle in most jobs, so rows are filtered and columns pruned before it, and
    derived columns are added after it. Map-side partial aggregation prevents a heavily duplicated
    record from causing skew.
    """
    # Unlike distinct(), groupBy keeps the keys in the order given. The count is optimised away.
    return records.groupBy(*TRIP_KEY, *within).count().select(*within, *TRIP_COLUMNS)


def trip_hash(seed: int = 0) -> Column:
    """Return a 64-bit hash of the trip columns, with null flags because xxhash64 skips nulls."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in TRIP_COLUMNS)
    return F.expr(f"xxhash64({seed:d}L, {hash_args})")


def enrich(trips: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add the duration in minutes and the pickup year, month, day and hour in ``time_zone``."""
    calendar_cols = clock.hour_columns(clock.local_pickup_time(time_zone))
    return trips.withColumns(
        {"trip_duration_min": clock.trip_duration_minutes(), **calendar_cols}
    )


def rejected_records(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return all invalid records, including duplicates, with ``reason`` and ``broken_rules``."""
    return records.filter(~rules.accepts()).withColumns(
        {"reason": rules.first_broken(), "broken_rules": rules.all_broken()}
    )


def rejection_counts(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES, by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute ``rows_received`` and ``removed_<rule>``; rows count under the first failed rule."""
    return (
        records.select(*by, rules.first_broken().alias("reason"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("rows_received"),
            *(
                F.count_if(F.col("reason") == rule).alias(f"removed_{rule}")
                for rule in RULE_NAMES
            ),
        )
    )


def cleaning_funnel(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count input, removed and output rows for each of the five cleaning stages in one scan."""
    totals = (
        records.groupBy(*TRIP_KEY, rules.first_broken().alias("reason"))
        .agg(F.count("*").alias("rows"), F.lit(1).alias("distinct_rows"))
        .agg(_sum_or_zero(F.col("rows")).alias("received"), *_removed_per_stage())
    )
    stages, rows_in = [], F.col("received")
    for stage_no, stage in enumerate(FUNNEL_STAGES, start=1):
        rows_removed = F.col(f"removed_{stage}")
        stages.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                rows_in.alias("rows_in"),
                rows_removed.alias("rows_removed"),
                (rows_in - rows_removed).alias("rows_out"),
            )
        )
        rows_in -= rows_removed
    return totals.select(F.inline(F.array(*stages)))


def compare_rule_sets(
    records: DataFrame, rule_sets: Mapping[str, CleaningRules]
) -> DataFrame:
    """Report what each named rule set would remove and retain, in a single pass over the records.

    Records are bucketed by the thresholds of all rule sets. Records in a bucket have the same
    validation result, so each rule set is evaluated once per bucket on representative values.
    """
    bucket_cols = [
        bucketize(column, [rules.limits[column] for rules in rule_sets.values()])
        for column in STANDARD_RULES.limits
    ]
    buckets = (
        records.groupBy(*TRIP_KEY, "has_times")
        .count()
        .withColumn("trip_duration_min", clock.trip_duration_minutes())
        .groupBy("has_times", *bucket_cols, bucketize("total_amount", []))
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("distinct_rows"),
            money.exact_sum("total_amount").alias("revenue"),
            *(
                F.min(column).alias(column)
                for column in (*STANDARD_RULES.limits, "total_amount")
            ),
        )
    )
    # Add an empty bucket so every rule set gets an output row even when the input is empty.
    empty_bucket = create_local_dataframe(
        records.sparkSession, [(0, 0)], "rows bigint, distinct_rows bigint"
    )
    map_args = chain.from_iterable(
        (F.lit(name), rules.first_broken()) for name, rules in rule_sets.items()
    )
    reasons = F.create_map(*map_args).cast("map<string, string>")
    return (
        buckets.unionByName(empty_bucket, allowMissingColumns=True)
        .select(
            F.explode(reasons).alias("rule_set", "reason"),
            "rows",
            "distinct_rows",
            "revenue",
        )
        .groupBy("rule_set")
        .agg(
            *_removed_per_stage(),
            _sum_or_zero(F.when(F.isnull("reason"), F.col("distinct_rows"))).alias(
                "total_trips"
            ),
            money.sum_or_zero("if(reason IS NULL, revenue, 0)").alias("total_revenue"),
        )
    )


def _removed_per_stage() -> list[Column]:
    """Build the ``removed_<stage>`` aggregates from ``reason``, ``rows`` and ``distinct_rows``."""
    reason, row_count = F.col("reason"), F.col("rows")
    removed = {rule: F.when(reason == rule, row_count) for rule in RULE_NAMES}
    removed["duplicate"] = F.when(reason.isNull(), row_count - F.col("distinct_rows"))
    return [
        _sum_or_zero(count).alias(f"removed_{stage}")
        for stage, count in removed.items()
    ]


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))
