"""Incrementally load new and late-arriving records, at a cost proportional to the affected hours.

Deduplication uses the stored rows as its only state, so every step is idempotent and safe to retry
after a failure. Assumes a single writer per table.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import clock, periods
from ridemart.operators import kpis
from ridemart.operators.cleaning import enrich
from ridemart.operators.joins import can_broadcast
from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.schema import DAY_KEY, MONTH_KEY, TRIP_KEY
from ridemart.session import create_local_dataframe
from ridemart.storage import materialize
from ridemart.warehouse.archive import group_hours_by_table
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.summaries import build_stale_markers
from ridemart.warehouse.tables import CLEAN_TRIPS_BY_MONTH, REVENUE_SUMMARY, Table

_MERGE_LOG_SCHEMA = (
    "week_start date, rows_received bigint, rows_rejected bigint, rows_inserted bigint,"
    " rows_repeated bigint, table_rows bigint"
)


class Delivery(NamedTuple):
    """Batch statistics. ``hours`` are the local pickup hours of valid rows, including duplicates."""

    rows_received: int
    rows_rejected: int
    hours: frozenset[datetime]

    @classmethod
    def of(cls, counts_by_hour: Mapping[datetime | None, int]) -> "Delivery":
        """Build from row counts by pickup hour, with rejected rows keyed by ``None``."""
        hours = frozenset(counts_by_hour) - {None}
        return cls(sum(counts_by_hour.values()), counts_by_hour.get(None, 0), hours)

    @property
    def rows_valid(self) -> int:
        """The number of rows that pass the cleaning rules, including duplicates."""
        return self.rows_received - self.rows_rejected

    @property
    def days(self) -> set[date]:
        """The pickup dates of the valid rows."""
        return {hour.date() for hour in self.hours}


def merge_records(
    warehouse: Warehouse, records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> Delivery:
    """Clean a batch and append each new trip to either the live table or the archive."""
    counts = records.groupBy(_valid_pickup_hour(warehouse, rules)).count()
    batch_stats = Delivery.of(dict(counts.collect()))
    _append_new_trips(warehouse, records.filter(rules.accepts()), batch_stats)
    return batch_stats


def merge_weekly_batches(
    warehouse: Warehouse, feed: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Merge a backlog in weekly batches by ``received_at``; return one row of counts per batch."""
    counts_by_week = defaultdict(dict)
    week_start = F.trunc(F.to_date("received_at"), "week")
    counts = feed.groupBy(week_start, _valid_pickup_hour(warehouse, rules)).count()
    for week, hour, row_count in counts.collect():
        counts_by_week[week][hour] = row_count

    warehouse.declare(CLEAN_TRIPS_BY_MONTH)
    merge_log = []
    stored_counts = _count_trips_by_month(warehouse.all_trips())
    for week in sorted(counts_by_week):
        batch_stats = Delivery.of(counts_by_week[week])
        count_before = sum(stored_counts.values())
        batch = feed.filter(
            f"received_at >= TIMESTAMP_NTZ '{week}'"
            f" AND received_at < TIMESTAMP_NTZ '{week + timedelta(weeks=1)}'"
        )
        _append_new_trips(warehouse, batch.filter(rules.accepts()), batch_stats)
        affected_month_trips = warehouse.all_trips().filter(
            periods.in_months_of(batch_stats.hours)
        )
        stored_counts |= _count_trips_by_month(affected_month_trips)
        count_after = sum(stored_counts.values())
        inserted = count_after - count_before
        received = batch_stats.rows_received
        rejected = batch_stats.rows_rejected
        merge_log.append(
            (
                week,
                received,
                rejected,
                inserted,
                batch_stats.rows_valid - inserted,
                count_after,
            )
        )
    return create_local_dataframe(warehouse.spark, merge_log, _MERGE_LOG_SCHEMA)


def upsert_revenue_summary(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Recompute ``days`` in the published revenue summary and return each day's ``change_kind``."""
    existing = warehouse.read(REVENUE_SUMMARY)
    is_affected = periods.on_days(days)
    recomputed = kpis.revenue_summary(warehouse.all_trips().filter(is_affected))
    change_kind = (
        F.when(F.isnull("trips_before"), "inserted")
        .when(F.col("trips_before") != F.col("total_trips"), "updated")
        .otherwise("unchanged")
    )
    merged = materialize(
        existing.filter(~is_affected)
        .unionByName(recomputed)
        .join(
            existing.select(*DAY_KEY, F.col("total_trips").alias("trips_before")),
            list(DAY_KEY),
            "left",
        )
        .withColumn("change_kind", change_kind)
    )
    warehouse.write(REVENUE_SUMMARY, merged)
    return merged.select(*DAY_KEY, "change_kind")


def pickup_hour(timezone: str) -> Column:
    """Return the pickup time in ``timezone``, truncated to the hour."""
    pickup = clock.local_pickup_time(timezone)
    return clock.start_of_day(pickup) + F.hour(pickup) * clock.seconds_interval(
        clock.HOUR
    )


def append_new_rows(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    hours: Collection[datetime],
    timezone: str = "UTC",
    at_most: int | None = None,
) -> None:
    """Append the distinct ``batch`` rows not yet in ``table``, adding duration and calendar columns.

    ``hours`` are the batch's pickup hours in ``timezone``; only those hours of the table are read.
    A single aggregation deduplicates both within the batch and against existing rows. ``at_most``
    is an optional upper bound on the batch's row count, which enables a hash prefilter that
    excludes most existing rows from the aggregation.
    """
    key_cols = batch.columns
    existing = warehouse.read(table).filter(periods.in_hours(hours)).select(key_cols)
    if at_most is not None:
        existing = _filter_duplicate_candidates(existing, batch, at_most)
    combined = batch.withColumn("is_new", F.lit(True)).union(
        existing.withColumn("is_new", F.lit(False))
    )
    new_rows = (
        combined.groupBy(key_cols)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
    )
    warehouse.append(table, enrich(new_rows, timezone), hours)


def _filter_duplicate_candidates(
    existing: DataFrame, batch: DataFrame, at_most: int
) -> DataFrame:
    """Filter ``existing`` to possible duplicates of ``batch`` with a broadcast semi join on hashes.

    If the batch has too many hashes to broadcast, first reduce them to those found in ``existing``,
    which shuffles one hash per existing row. If there are still too many, return ``existing``
    unfiltered.
    """
    row_hash = F.xxhash64(*batch.columns)
    hashes = batch.select(row_hash.alias("hash"))
    if not can_broadcast(hashes, at_most):
        existing_hashes = existing.select(row_hash.alias("hash"))
        hashes = materialize(
            hashes.distinct().join(existing_hashes, "hash", "left_semi")
        )
        if not can_broadcast(hashes, hashes.count()):
            return existing
    return existing.join(F.broadcast(hashes), row_hash == F.col("hash"), "left_semi")


def _valid_pickup_hour(warehouse: Warehouse, rules: CleaningRules) -> Column:
    return F.when(rules.accepts(), pickup_hour(warehouse.reporting_zone()))


def _append_new_trips(
    warehouse: Warehouse, valid_rows: DataFrame, batch_stats: Delivery
) -> None:
    warehouse.declare(CLEAN_TRIPS_BY_MONTH)
    warehouse.publish({}, build_stale_markers(warehouse, batch_stats.hours))
    hours_by_table = group_hours_by_table(warehouse, batch_stats.hours)
    timezone = warehouse.reporting_zone()
    for table, hours in hours_by_table.items():
        table_rows = (
            enrich(valid_rows, timezone).filter(periods.in_hours(hours))
            if len(hours_by_table) > 1
            else valid_rows
        )
        append_new_rows(
            warehouse,
            table,
            table_rows.select(*TRIP_KEY),
            hours,
            timezone,
            batch_stats.rows_valid,
        )


def _count_trips_by_month(trips: DataFrame) -> dict[tuple[int, int], int]:
    return {
        (year, month): n
        for year, month, n in trips.groupBy(*MONTH_KEY).count().collect()
    }
