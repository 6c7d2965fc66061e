"""Incrementally refresh the trip summary tables by hour: KPIs, demand windows and busy spells.

Before modifying trips, a job marks their pickup hours as stale for every summary. A refresh reads
only the trips in those hours, rewrites the affected month partitions, and clears the marker in the
same commit. Summaries are recomputed rather than accumulated, so every step is idempotent and safe
to retry. A summary with no marker, because it is new or the trips were reloaded, is fully rebuilt.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import clock, periods
from ridemart.operators import activity, rollup
from ridemart.warehouse import tables
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.publish import publish_kpis_from_totals
from ridemart.warehouse.tables import BUSY_SPELLS, SUMMARY_TABLES, Table
from ridemart.warehouse.versions import Version

MaintenanceTask = Callable[[Warehouse], None]

_ONE_HOUR = timedelta(hours=1)


def build_stale_markers(
    warehouse: Warehouse, hours: Collection[datetime]
) -> dict[str, list[str]]:
    """Return the stale markers to publish before modifying the trips in ``hours``."""
    markers = warehouse.snapshot().marks
    changed_hours = {hour.isoformat() for hour in hours}
    keys = [
        _stale_marker_key(table)
        for table in SUMMARY_TABLES
        if _stale_marker_key(table) in markers
    ]
    return {key: sorted(changed_hours.union(markers[key])) for key in keys}


def build_rebuild_markers() -> dict[str, None]:
    """Return the marker updates that force a full rebuild when all trips are replaced."""
    return {_stale_marker_key(table): None for table in SUMMARY_TABLES}


@dataclass(frozen=True)
class HourlySummary:
    """A table of trip aggregates keyed by local pickup hour.

    If ``reaches_next_hour`` is set, a row may also include trips from the following hour.
    """

    table: Table
    summarise: Callable[[DataFrame], DataFrame]
    reaches_next_hour: bool = False

    def renew(self, warehouse: Warehouse) -> None:
        """Recompute the rows affected by trips in the stale hours."""
        local_pickup = clock.local_pickup_time(warehouse.reporting_zone())
        trips_df = warehouse.all_trips().withColumn("pickup_datetime", local_pickup)

        def stage_incremental(stale_hours: set[datetime]) -> Version:
            output_hours = (
                _with_previous_hours(stale_hours)
                if self.reaches_next_hour
                else stale_hours
            )
            input_hours = (
                _with_next_hours(output_hours)
                if self.reaches_next_hour
                else output_hours
            )
            is_output_hour = periods.in_hours(output_hours)
            recomputed_df = self.summarise(
                trips_df.filter(periods.in_hours(input_hours))
            ).filter(is_output_hour)
            unchanged_df = warehouse.read(self.table).filter(
                periods.in_months_of(output_hours) & ~is_output_hour
            )
            return warehouse.stage_months(
                self.table, unchanged_df.unionByName(recomputed_df), output_hours
            )

        _refresh_stale_table(
            warehouse, self.table, lambda: self.summarise(trips_df), stage_incremental
        )


HOURLY_TOTALS_SUMMARY = HourlySummary(tables.HOURLY_TOTALS, rollup.hourly_totals)
DEMAND_WINDOWS_SUMMARY = HourlySummary(
    tables.DEMAND_WINDOWS,
    lambda trips_df: activity.demand_windows(trips_df).withColumns(
        clock.hour_columns("window_start")
    ),
    reaches_next_hour=True,
)
HOURLY_SESSIONS_SUMMARY = HourlySummary(
    tables.HOURLY_SPELLS,
    lambda trips_df: activity.hourly_sessions(trips_df).withColumns(
        clock.hour_columns("spell_start")
    ),
)


def update_kpis(warehouse: Warehouse) -> None:
    """Refresh all four KPI tables from the live and archived trips."""
    HOURLY_TOTALS_SUMMARY.renew(warehouse)
    publish_kpis_from_totals(warehouse, warehouse.read(HOURLY_TOTALS_SUMMARY.table))


def update_demand_windows(warehouse: Warehouse) -> None:
    """Refresh the sliding windows that may contain changed trips."""
    DEMAND_WINDOWS_SUMMARY.renew(warehouse)


def update_busy_spells(warehouse: Warehouse) -> None:
    """Refresh the busy spells (zone activity sessions) that changed trips may extend, merge or split.

    A session in a busy zone can last for months, so sessions are also stored split at hour
    boundaries. Only the hourly sessions in stale hours are recomputed from trips, and only the
    sessions that overlap the months around those hours are merged again.
    """
    HOURLY_SESSIONS_SUMMARY.renew(warehouse)
    hourly_sessions_df = warehouse.read(HOURLY_SESSIONS_SUMMARY.table)

    def stage_incremental(stale_hours: set[datetime]) -> Version:
        stale_months = periods.distinct_months(
            _with_previous_hours(stale_hours) | _with_next_hours(stale_hours)
        )
        first_month = F.trunc(F.to_date("spell_start"), "month")
        session_months = F.sequence(
            first_month, F.to_date("spell_end"), F.expr("INTERVAL 1 MONTH")
        )
        is_affected = F.arrays_overlap(session_months, F.lit(sorted(stale_months)))

        published_df = warehouse.read(BUSY_SPELLS)
        affected_df = published_df.filter(
            periods.from_month_of(min(stale_months)) & is_affected
        )
        spans = [
            span for (span,) in affected_df.select(session_months).distinct().collect()
        ]
        input_months = stale_months.union(*spans)
        output_months = stale_months.union(span[-1] for span in spans)

        recomputed_df = _merge_hourly_sessions(
            hourly_sessions_df.filter(periods.in_months_of(input_months))
        ).filter(is_affected)
        unchanged_df = published_df.filter(
            periods.in_months_of(output_months) & ~is_affected
        )
        return warehouse.stage_months(
            BUSY_SPELLS, unchanged_df.unionByName(recomputed_df), output_months
        )

    _refresh_stale_table(
        warehouse,
        BUSY_SPELLS,
        lambda: _merge_hourly_sessions(hourly_sessions_df),
        stage_incremental,
    )


def update_all(warehouse: Warehouse) -> None:
    """Refresh the KPI tables, plus the demand window and busy spell tables if they exist."""
    update_kpis(warehouse)
    if warehouse.exists(tables.DEMAND_WINDOWS):
        update_demand_windows(warehouse)
    if warehouse.exists(BUSY_SPELLS):
        update_busy_spells(warehouse)


def _refresh_stale_table(
    warehouse: Warehouse,
    table: Table,
    build_full: Callable[[], DataFrame],
    stage_incremental: Callable[[set[datetime]], Version],
) -> None:
    stale_marker = warehouse.snapshot().marks.get(_stale_marker_key(table))
    if stale_marker is None:
        warehouse.publish(
            {table: warehouse.stage(table, build_full())},
            {_stale_marker_key(table): []},
        )
    elif stale_marker:
        stale_hours = set(map(datetime.fromisoformat, stale_marker))
        warehouse.publish(
            {table: stage_incremental(stale_hours)}, {_stale_marker_key(table): []}
        )


def _merge_hourly_sessions(hourly_sessions_df: DataFrame) -> DataFrame:
    return activity.merge_sessions(hourly_sessions_df).withColumns(
        clock.hour_columns("spell_end")
    )


def _stale_marker_key(table: Table) -> str:
    return f"stale_hours.{table.name}"


def _with_previous_hours(hours: set[datetime]) -> set[datetime]:
    return hours | {hour - _ONE_HOUR for hour in hours if hour > datetime.min}


def _with_next_hours(hours: set[datetime]) -> set[datetime]:
    return hours | {
        hour + _ONE_HOUR for hour in hours if hour < datetime.max - _ONE_HOUR
    }
