"""Backfill the stored trips after a monthly file has been reissued."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import periods
from ridemart.operators.audits import file_months
from ridemart.operators.cleaning import enrich
from ridemart.operators.joins import join_null_safe
from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.schema import MONTH_KEY, TRIP_KEY
from ridemart.storage import materialize
from ridemart.warehouse.archive import group_hours_by_table
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.incremental import pickup_hour
from ridemart.warehouse.summaries import build_stale_markers
from ridemart.warehouse.tables import CLEAN_TRIPS_BY_MONTH


def backfill_reissued_files(
    warehouse: Warehouse,
    original_df: DataFrame,
    reissued_df: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
) -> list[date]:
    """Apply the differences between the original and reissued files to the stored trips.

    Both inputs are records with ``file_month``, and a file can contain pickups from any month. New
    trips are inserted. A stored trip is deleted only if it was in a replaced file and is not in any
    current file, so trips merged, streamed or readmitted since the load are preserved.

    Returns the pickup months that changed. Only those months are rewritten, in a single commit.
    """
    warehouse.by_month(CLEAN_TRIPS_BY_MONTH)
    changes_df = materialize(
        _compute_trip_changes(warehouse, original_df, reissued_df, rules)
    )
    changed_hours_df = changes_df.select(
        pickup_hour(warehouse.reporting_zone())
    ).distinct()
    hours = [hour for (hour,) in changed_hours_df.collect()]

    versions = {}
    for table, table_hours in group_hours_by_table(warehouse, hours).items():
        stored_df = warehouse.read(table).filter(periods.in_months_of(table_hours))
        unchanged_df = join_null_safe(
            stored_df, changes_df.select(*TRIP_KEY), TRIP_KEY, "left_anti"
        )
        inserts_df = (
            changes_df.filter(periods.in_hours(table_hours))
            .filter("NOT is_stored")
            .drop("is_stored")
        )
        versions[table] = warehouse.stage_months(
            table, unchanged_df.unionByName(inserts_df), table_hours
        )
    warehouse.publish(versions, build_stale_markers(warehouse, hours))
    return sorted(periods.distinct_months(hours))


def _compute_trip_changes(
    warehouse: Warehouse,
    original_df: DataFrame,
    reissued_df: DataFrame,
    rules: CleaningRules,
) -> DataFrame:
    """Return trips to delete (``is_stored``) or insert, shuffling the affected months once."""
    time_zone = warehouse.reporting_zone()
    is_replaced = F.col("file_month").isin(file_months(reissued_df)).eqNullSafe(True)
    original_df = enrich(original_df, time_zone)
    reissued_df = enrich(reissued_df, time_zone)
    months_df = (
        original_df.filter(is_replaced)
        .select(*MONTH_KEY)
        .union(reissued_df.select(*MONTH_KEY))
    )
    affected_months = (
        months_df.filter("trip_year BETWEEN 1 AND 9999").distinct().collect()
    )
    in_affected_months = periods.in_months_of(
        date(year, month, 1) for year, month in affected_months
    )

    sources = [
        (warehouse.all_trips().filter(in_affected_months), F.lit("stored")),
        (
            original_df.filter(in_affected_months),
            F.when(is_replaced, "withdrawn").otherwise("held"),
        ),
        (reissued_df, F.when(rules.accepts(), "offered").otherwise("held")),
    ]
    tagged_dfs = (df.select(*TRIP_KEY, role.alias("role")) for df, role in sources)
    roles = ("stored", "withdrawn", "held", "offered")
    changes_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*TRIP_KEY)
        .agg(*(F.bool_or(F.col("role") == role).alias(f"is_{role}") for role in roles))
        .filter(
            "if(is_stored, is_withdrawn AND NOT (is_held OR is_offered), is_offered)"
        )
    )
    return enrich(changes_df.select(*TRIP_KEY, "is_stored"), time_zone)
