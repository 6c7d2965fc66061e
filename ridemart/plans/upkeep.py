"""Warehouse maintenance jobs for late-arriving records and corrected monthly files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import money
from ridemart.operators.cleaning import clean_trips
from ridemart.operators.kpis import trip_count
from ridemart.rules import CleaningRules
from ridemart.schema import DAY_KEY, MONTH_KEY
from ridemart.sources.dataset import FEED, REISSUED_FILES, load_records, load_trips
from ridemart.storage import materialize
from ridemart.warehouse import incremental
from ridemart.warehouse.archive import archive_trips
from ridemart.warehouse.backfill import backfill_reissued_files
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.compaction import compact_trips, get_monthly_file_stats
from ridemart.warehouse.inventory import reconcile_kpis, build_retention_report
from ridemart.warehouse.publish import publish_kpis, publish_kpis_from_stored_trips
from ridemart.warehouse.quarantine import quarantine_rejects, reprocess_quarantined
from ridemart.warehouse.summaries import update_kpis
from ridemart.warehouse.tables import (
    CLEAN_TRIPS_BY_MONTH,
    REVENUE_SUMMARY,
    TRIPS_PER_HOUR,
)

# Trips with a faulty odometer or a meter left running all day still generate revenue.
RELAXED_RULES = CleaningRules(min_distance=0.0, max_minutes=1440.0)

QUARTERLY_ARCHIVE_CUTOFFS = (date(2025, 1, 1), date(2025, 4, 1))


def incremental_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the trips table in weekly batches and report row counts per batch.

    Each row is rejected by a rule, inserted as a new trip, or skipped as a duplicate of a trip in
    the table or the same batch. ``table_rows`` is the table's row count after each batch.
    """
    warehouse = _create_loaded_warehouse(spark, data_dir)
    return incremental.merge_weekly_batches(
        warehouse, load_records(spark, data_dir, FEED)
    )


def incremental_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, upsert the daily revenue table, and report which days were added or changed.

    Only days with trips in the feed are recomputed. ``change_kind`` is 'inserted', 'updated' or
    'unchanged'.
    """
    warehouse = _create_loaded_warehouse(spark, data_dir)
    publish_kpis_from_stored_trips(warehouse, only=[REVENUE_SUMMARY])
    merge_result = incremental.merge_records(
        warehouse, load_records(spark, data_dir, FEED)
    )
    changes = incremental.upsert_revenue_summary(warehouse, merge_result.days)
    return warehouse.read(REVENUE_SUMMARY).join(changes, list(DAY_KEY))


def reissued_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the trips table from reissued files and compare monthly totals before and after.

    Only pickup months that differ between the two versions are rewritten. A month that existed only
    because of incorrect timestamps may be removed, in which case its totals afterwards are zero.
    """
    warehouse = _create_loaded_warehouse(spark, data_dir)
    before = materialize(_snapshot_monthly_totals(warehouse, "before"))
    reissued = load_records(spark, data_dir, REISSUED_FILES)
    backfill_reissued_files(warehouse, load_records(spark, data_dir), reissued)
    return _compare_monthly_totals(before, warehouse)


def quarantine_readmission(
    spark: SparkSession, data_dir: str, relaxed: CleaningRules = RELAXED_RULES
) -> DataFrame:
    """Reprocess quarantined rows with relaxed rules and compare monthly totals before and after.

    This shows how a threshold change affects reported totals without reloading the monthly files.
    """
    warehouse = _create_loaded_warehouse(spark, data_dir)
    quarantine_rejects(warehouse, load_records(spark, data_dir))
    before = materialize(_snapshot_monthly_totals(warehouse, "before"))
    reprocess_quarantined(warehouse, relaxed)
    return _compare_monthly_totals(before, warehouse)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months where KPI tables built from the monthly files are stale relative to the feed.

    ``is_stale`` is true if either table's trip count differs from the count recomputed from all
    records received so far. Reconciliation does not modify the stored tables.
    """
    warehouse = Warehouse.scratch(spark)
    monthly_records = load_records(spark, data_dir)
    publish_kpis(
        warehouse, clean_trips(monthly_records), only=[TRIPS_PER_HOUR, REVENUE_SUMMARY]
    )
    all_records = monthly_records.unionByName(
        load_records(spark, data_dir, FEED), allowMissingColumns=True
    )
    return reconcile_kpis(warehouse, clean_trips(all_records))


def trip_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in weekly batches and count files per month before and after compaction.

    Each batch adds a file to every month partition it touches, and each file adds read overhead.
    """
    warehouse = Warehouse.scratch(spark)
    incremental.merge_weekly_batches(warehouse, load_records(spark, data_dir, FEED))
    before = materialize(
        get_monthly_file_stats(warehouse).selectExpr(
            *MONTH_KEY, "files AS files_before"
        )
    )
    compact_trips(warehouse)
    after = get_monthly_file_stats(warehouse).selectExpr(
        *MONTH_KEY, "files AS files_after"
    )
    monthly_counts = warehouse.trips().groupBy(*MONTH_KEY).agg(trip_count())
    return before.join(after, list(MONTH_KEY), "left").join(
        monthly_counts, list(MONTH_KEY), "left"
    )


def trip_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive closed quarters, load the feed, and compare monthly trip counts with the KPIs.

    Late records for archived months are written directly to the archive. ``reported_trips`` must
    equal the sum of live and archived trips.
    """
    warehouse = _create_loaded_warehouse(spark, data_dir)
    update_kpis(warehouse)
    for cutoff in QUARTERLY_ARCHIVE_CUTOFFS:
        archive_trips(warehouse, cutoff)
    incremental.merge_records(warehouse, load_records(spark, data_dir, FEED))
    update_kpis(warehouse)
    return build_retention_report(warehouse)


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.write(CLEAN_TRIPS_BY_MONTH, load_trips(spark, data_dir))
    return warehouse


def _snapshot_monthly_totals(warehouse: Warehouse, suffix: str) -> DataFrame:
    trips_by_month = warehouse.trips().groupBy(*MONTH_KEY)
    return trips_by_month.agg(
        F.count("*").alias(f"trips_{suffix}"),
        money.exact_sum("total_amount").alias(f"revenue_{suffix}"),
    )


def _compare_monthly_totals(before: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Full outer join ``before`` with current monthly trips and revenue, filling nulls with 0."""
    measures = ("trips_before", "trips_after", "revenue_before", "revenue_after")
    return before.join(
        _snapshot_monthly_totals(warehouse, "after"), list(MONTH_KEY), "full"
    ).selectExpr(*MONTH_KEY, *(f"coalesce({name}, 0) AS {name}" for name in measures))
