"""Archive old trips from the live table. KPI tables continue to cover the full history."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import functions as F

from ridemart.functions import periods
from ridemart.schema import DAY_KEY
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.tables import CLEAN_TRIPS_BY_MONTH, TRIP_ARCHIVE, Table
from ridemart.warehouse.versions import parse_partition_month

ARCHIVE_CUTOFF_KEY = "archive_cutoff"


def archive_trips(warehouse: Warehouse, cutoff: date) -> None:
    """Move the trips picked up before ``cutoff`` from the live table to the archive.

    Moving a whole month is a metadata-only operation. Only months split by a cutoff are rewritten,
    and an unpartitioned table is first partitioned by month. Both tables are updated in one atomic
    commit, so retrying an interrupted run neither loses nor duplicates rows. This is a no-op unless
    ``cutoff`` is later than the previous cutoff.
    """
    if cutoff <= get_archive_cutoff(warehouse):
        return
    if not warehouse.has_layout(CLEAN_TRIPS_BY_MONTH):
        warehouse.write(CLEAN_TRIPS_BY_MONTH, warehouse.trips())
    warehouse.declare(TRIP_ARCHIVE)
    live = warehouse.by_month(CLEAN_TRIPS_BY_MONTH)
    archive = warehouse.by_month(TRIP_ARCHIVE)

    split_months = periods.distinct_months(
        day for day in (get_archive_cutoff(warehouse), cutoff) if day.day > 1
    )
    live_months, archived_months = {}, {}
    for partition, path in (archive.months | live.months).items():
        if (month := parse_partition_month(partition)) not in split_months:
            (archived_months if month < cutoff else live_months)[partition] = path
    if split_months:
        trips_df = warehouse.all_trips().filter(periods.in_months_of(split_months))
        is_before_cutoff = F.make_date(*DAY_KEY) < cutoff
        live_months |= warehouse.stage(
            CLEAN_TRIPS_BY_MONTH, trips_df.filter(~is_before_cutoff)
        ).months
        archived_months |= warehouse.stage(
            TRIP_ARCHIVE, trips_df.filter(is_before_cutoff)
        ).months

    versions = {
        CLEAN_TRIPS_BY_MONTH: replace(live, months=live_months),
        TRIP_ARCHIVE: replace(archive, months=archived_months),
    }
    warehouse.publish(versions, {ARCHIVE_CUTOFF_KEY: cutoff.isoformat()})


def get_archive_cutoff(warehouse: Warehouse) -> date:
    """Return the date before which trips belong in the archive."""
    return date.fromisoformat(
        warehouse.snapshot().marks.get(ARCHIVE_CUTOFF_KEY, date.min.isoformat())
    )


def group_hours_by_table(
    warehouse: Warehouse, hours: Collection[datetime]
) -> dict[Table, set[datetime]]:
    """Group pickup hours by their target trip table (live or archive)."""
    cutoff = get_archive_cutoff(warehouse)
    hours_by_table = {}
    for hour in hours:
        table = TRIP_ARCHIVE if hour.date() < cutoff else CLEAN_TRIPS_BY_MONTH
        hours_by_table.setdefault(table, set()).add(hour)
    return hours_by_table
