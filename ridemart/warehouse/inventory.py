"""Inventory, reconciliation and retention reports computed from the stored tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import money
from ridemart.schema import MONTH_KEY
from ridemart.session import create_local_dataframe
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.tables import (
    CORE_TABLES,
    REVENUE_SUMMARY,
    TRIP_ARCHIVE,
    TRIPS_PER_HOUR,
    Table,
)

_INVENTORY_SCHEMA = "table_name string, column_name string, ordinal int, data_type string, table_rows bigint"


def compute_table_totals(
    warehouse: Warehouse, tables: Iterable[Table] = CORE_TABLES
) -> DataFrame:
    """Compute each table's row count, trip count and revenue for cross-table reconciliation."""
    return reduce(
        DataFrame.unionByName, (_aggregate_table(warehouse, table) for table in tables)
    )


def build_column_inventory(warehouse: Warehouse) -> DataFrame:
    """List every column of every table in the catalog, with the table's row count."""
    inventories = [
        _list_table_columns(warehouse, warehouse.describe(name))
        for name in warehouse.table_names()
    ]
    empty_inventory = create_local_dataframe(warehouse.spark, [], _INVENTORY_SCHEMA)
    return reduce(DataFrame.unionByName, inventories, empty_inventory)


def reconcile_kpis(warehouse: Warehouse, current_trips: DataFrame) -> DataFrame:
    """Compare the stored KPI tables with ``current_trips`` by pickup month and flag stale months."""
    trip_count = F.sum("total_trips")
    current_totals = current_trips.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("current_trips"),
        money.exact_sum("total_amount").alias("current_revenue"),
    )
    trips_per_hour = warehouse.read_or_empty(TRIPS_PER_HOUR)
    hourly_kpi_totals = trips_per_hour.groupBy(*MONTH_KEY).agg(
        trip_count.alias("hourly_trips")
    )
    revenue_summary = warehouse.read_or_empty(REVENUE_SUMMARY)
    daily_kpi_totals = revenue_summary.groupBy(*MONTH_KEY).agg(
        trip_count.alias("daily_trips"),
        money.exact_sum("total_revenue").alias("daily_revenue"),
    )
    kpi_cols = ("hourly_trips", "daily_trips", "daily_revenue")
    is_stale = F.expr("hourly_trips != current_trips OR daily_trips != current_trips")
    return (
        current_totals.join(hourly_kpi_totals, list(MONTH_KEY), "left")
        .join(daily_kpi_totals, list(MONTH_KEY), "left")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in kpi_cols})
        .withColumn("is_stale", is_stale)
    )


def build_retention_report(warehouse: Warehouse) -> DataFrame:
    """Compare live and archived trip counts with the revenue summary's totals by pickup month."""
    live = warehouse.trips().selectExpr(*MONTH_KEY, "true AS is_live")
    archived = warehouse.read_or_empty(TRIP_ARCHIVE).selectExpr(*MONTH_KEY, "false")
    trips_by_month = live.union(archived).groupBy(*MONTH_KEY)
    stored_counts = trips_by_month.agg(
        F.count_if("is_live").alias("live_trips"),
        F.count_if(~F.col("is_live")).alias("archived_trips"),
    )
    revenue_summary = warehouse.read_or_empty(REVENUE_SUMMARY)
    reported_totals = revenue_summary.groupBy(*MONTH_KEY).agg(
        F.sum("total_trips").alias("reported_trips"),
        money.exact_sum("total_revenue").alias("reported_revenue"),
    )
    return stored_counts.join(reported_totals, list(MONTH_KEY), "left")


def describe_column_layout(
    warehouse: Warehouse, tables: Iterable[Table] = CORE_TABLES
) -> DataFrame:
    """Return each column's catalog definition and non-null count.

    ``ordinal`` is the position among the non-partition columns, and is null for partition columns.
    """
    return reduce(
        DataFrame.union,
        (_describe_table_layout(warehouse, warehouse.describe(t.name)) for t in tables),
    )


def _describe_table_layout(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.read(table)
    data_cols = [name for name in df.columns if name not in table.partition_by]
    ordinals = {name: ordinal for ordinal, name in enumerate(data_cols, start=1)}
    column_stats = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(name in table.partition_by).alias("is_partition"),
            F.lit(ordinals.get(name)).cast("int").alias("ordinal"),
            F.count(name).alias("filled_values"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _aggregate_table(warehouse: Warehouse, table: Table) -> DataFrame:
    column_names = table.column_names
    trip_count_sql = (
        "coalesce(sum(total_trips), 0)" if "total_trips" in column_names else "count(*)"
    )
    revenue_col = next(
        (name for name in ("total_amount", "total_revenue") if name in column_names),
        None,
    )
    return warehouse.read(table).agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.expr(trip_count_sql).alias("trips_covered"),
        (
            money.exact_sum(revenue_col) if revenue_col else F.lit(None).cast("double")
        ).alias("revenue"),
    )


def _list_table_columns(warehouse: Warehouse, table: Table) -> DataFrame:
    df = warehouse.read(table)
    columns = F.posexplode(F.lit([list(column) for column in df.dtypes]))
    return (
        df.agg(F.count("*").alias("table_rows"))
        .select("table_rows", columns.alias("position", "column"))
        .select(
            F.lit(table.name).alias("table_name"),
            F.col("column")[0].alias("column_name"),
            (F.col("position") + 1).alias("ordinal"),
            F.col("column")[1].alias("data_type"),
            "table_rows",
        )
    )
