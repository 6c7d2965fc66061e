"""Warehouse load jobs that publish the clean trips table and the four KPI tables."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridemart.errors import TableExistsError
from ridemart.operators import cleaning
from ridemart.schema import TRIP_COLUMNS
from ridemart.session import create_local_dataframe
from ridemart.sources.dataset import (
    FEED,
    MONTHLY_FILES,
    LEGACY_EXPORT,
    REISSUED_FILES,
    load_records,
    load_trips,
    table_path,
)
from ridemart.warehouse import tables
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.inventory import build_column_inventory, compute_table_totals
from ridemart.warehouse.publish import (
    bootstrap,
    publish_kpis,
    publish_kpis_from_stored_trips,
)
from ridemart.warehouse.refresh import refresh
from ridemart.warehouse.tables import CLEAN_TRIPS, Table


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid, deduplicated trips with their duration and calendar columns.

    All other tables are derived from this one. ``CleaningRules`` defines which records are valid.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.write(CLEAN_TRIPS, load_trips(spark, data_dir))
    return warehouse.trips()


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trip counts by year, month and hour of day.

    This table feeds the dashboard's hourly profile. Hours without trips have no row.
    """
    return _publish_and_read(spark, data_dir, tables.TRIPS_PER_HOUR)


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue, mean fare, mean duration and trip count.

    This table feeds the headline cards, the daily chart and the monthly table. Trips are grouped by
    pickup date, so an incorrect timestamp can create a spurious day.
    """
    return _publish_and_read(spark, data_dir, tables.REVENUE_SUMMARY)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 50 pickup zones by trip count.

    Trips with a null zone form one group. Ties go to the lower id, so the result is deterministic.
    """
    return _publish_and_read(spark, data_dir, tables.TOP_PICKUP_ZONES)


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trip count, revenue and mean tip per payment code.

    Unmapped codes are labelled 'Unknown' but remain separate rows.
    """
    return _publish_and_read(spark, data_dir, tables.PAYMENT_SUMMARY)


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse, load trips, bootstrap again, and list its columns and row counts.

    This shows that bootstrap is idempotent and safe to run on every deployment: loaded trips are
    preserved, and the KPI tables exist but are empty.
    """
    warehouse = Warehouse.scratch(spark)
    bootstrap(warehouse)
    warehouse.write(CLEAN_TRIPS, load_trips(spark, data_dir))
    bootstrap(Warehouse.open(spark, warehouse.database, warehouse.location))
    return build_column_inventory(warehouse)


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five tables from the monthly files and return control totals for each.

    The totals validate the load: ``trips_covered`` must match across all tables except top zones,
    and ``revenue`` must match across the tables that report it.
    """
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, table_path(data_dir, MONTHLY_FILES))
    return compute_table_totals(warehouse)


def warehouse_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh after two tables, restart it, and report table totals at each stage.

    The warehouse is seeded with all but the latest monthly file. A refresh publishes its five
    tables together, so readers still see the previous version of each after the interruption.
    """
    warehouse = Warehouse.scratch(spark)
    records = load_records(spark, data_dir)
    [latest_file_month] = records.agg(F.max("file_month")).first()
    prior_records = records.filter(F.col("file_month") < latest_file_month)
    warehouse.write(CLEAN_TRIPS, cleaning.clean_trips(prior_records))
    publish_kpis_from_stored_trips(warehouse)
    before = _collect_table_totals(warehouse)

    pattern = table_path(data_dir, MONTHLY_FILES)
    refresh(warehouse, pattern, stop_after=tables.TRIPS_PER_HOUR)
    at_stop = _collect_table_totals(warehouse)

    refresh(Warehouse.open(spark, warehouse.database), pattern)
    after = _collect_table_totals(warehouse)
    return create_local_dataframe(
        spark,
        [
            (
                name,
                *(totals[name].trips_covered for totals in (before, at_stop, after)),
                final_totals.row_count,
            )
            for name, final_totals in after.items()
        ],
        "table_name string, trips_before bigint, trips_at_stop bigint, trips_after bigint,"
        " rows_after bigint",
    )


def conform_mixed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the monthly files and the legacy export to the standard schema and union them.

    No rows are filtered; ``source`` identifies each row's source table. Unparseable values, such as
    malformed timestamps, become null instead of failing the load.
    """
    monthly, legacy = (
        load_records(spark, data_dir, name).select(
            F.lit(name).alias("source"), *TRIP_COLUMNS
        )
        for name in (MONTHLY_FILES, LEGACY_EXPORT)
    )
    return monthly.unionByName(legacy)


def mixed_export_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from both the monthly files and the legacy export, and return daily revenue.

    The sources differ in column names and types. The export has no vendor id, so trips present in
    both are double-counted; ``export_overlap_audit`` reports how many.
    """
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, table_path(data_dir, f"{{{MONTHLY_FILES},{LEGACY_EXPORT}}}"))
    return warehouse.read(tables.REVENUE_SUMMARY)


def publish_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips to one table with each save mode and report table totals after every write.

    The ``outcome`` of a write is 'written', 'skipped' or 'refused'. Append does not deduplicate
    against existing trips; use a merge for that.
    """
    warehouse = Warehouse.scratch(spark)
    monthly, feed, reissued = (
        load_trips(spark, data_dir, name)
        for name in (MONTHLY_FILES, FEED, REISSUED_FILES)
    )
    writes = [
        ("error", monthly),
        ("append", feed),
        ("ignore", reissued),
        ("error", reissued),
        ("overwrite", reissued),
    ]
    results = []
    for write_no, (mode, trips) in enumerate(writes, start=1):
        try:
            outcome = (
                "written" if warehouse.write(CLEAN_TRIPS, trips, mode) else "skipped"
            )
        except TableExistsError:
            outcome = "refused"
        totals = compute_table_totals(warehouse, [CLEAN_TRIPS]).first()
        results.append(
            (write_no, mode, outcome, totals.row_count, totals.revenue or 0.0)
        )
    schema = "write_no int, save_mode string, outcome string, row_count bigint, revenue double"
    return create_local_dataframe(spark, results, schema)


def _publish_and_read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    publish_kpis(warehouse, load_trips(spark, data_dir), only=[table])
    return warehouse.read(table)


def _collect_table_totals(warehouse: Warehouse) -> dict[str, Row]:
    return {row.table_name: row for row in compute_table_totals(warehouse).collect()}
