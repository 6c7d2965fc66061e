"""Create the core tables and publish the four KPI tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridemart.operators import kpis, rollup
from ridemart.storage import materialize
from ridemart.warehouse import tables
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.tables import (
    CLEAN_TRIPS,
    CLEAN_TRIPS_BY_MONTH,
    KPI_TABLES,
    Table,
)
from ridemart.warehouse.versions import Version

_KPI_BUILDERS_FROM_TRIPS = {
    tables.TRIPS_PER_HOUR: kpis.trips_per_hour,
    tables.REVENUE_SUMMARY: kpis.revenue_summary,
    tables.TOP_PICKUP_ZONES: kpis.top_pickup_zones,
    tables.PAYMENT_SUMMARY: kpis.payment_summary,
}

_KPI_BUILDERS_FROM_TOTALS = {
    tables.TRIPS_PER_HOUR: rollup.trips_per_hour,
    tables.REVENUE_SUMMARY: rollup.revenue_summary,
    tables.TOP_PICKUP_ZONES: rollup.top_pickup_zones,
    tables.PAYMENT_SUMMARY: rollup.payment_summary,
}


def bootstrap(warehouse: Warehouse, by_month: bool = False) -> list[str]:
    """Create any of the five core tables that are missing and return the catalog's table names.

    Set ``by_month`` if the warehouse receives merges or backfills between full refreshes.
    """
    warehouse.declare(CLEAN_TRIPS_BY_MONTH if by_month else CLEAN_TRIPS, *KPI_TABLES)
    return warehouse.table_names()


def publish_kpis(
    warehouse: Warehouse, trips: DataFrame, only: Sequence[Table] = KPI_TABLES
) -> None:
    """Rebuild KPI tables from ``trips``, evaluating the input only once."""
    if len(only) == 1:
        warehouse.write(only[0], _KPI_BUILDERS_FROM_TRIPS[only[0]](trips))
    else:
        publish_kpis_from_totals(
            warehouse, materialize(rollup.daily_totals(trips)), only
        )


def publish_kpis_from_stored_trips(
    warehouse: Warehouse, only: Sequence[Table] = KPI_TABLES
) -> None:
    """Rebuild KPI tables from the live and archived trips."""
    warehouse.publish(stage_kpis(warehouse, warehouse.all_trips(), only))


def stage_kpis(
    warehouse: Warehouse, trips: DataFrame, only: Sequence[Table] = KPI_TABLES
) -> dict[Table, Version]:
    """Stage KPI tables concurrently, each scanning only the stored ``trips`` columns it needs."""
    return warehouse.stage_all(
        {table: _KPI_BUILDERS_FROM_TRIPS[table](trips) for table in only}
    )


def publish_kpis_from_totals(
    warehouse: Warehouse, totals: DataFrame, only: Sequence[Table] = KPI_TABLES
) -> None:
    """Rebuild KPI tables from ``operators.rollup`` totals, without scanning the trips."""
    warehouse.publish(
        warehouse.stage_all(
            {table: _KPI_BUILDERS_FROM_TOTALS[table](totals) for table in only}
        )
    )
