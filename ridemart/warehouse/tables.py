"""Warehouse table definitions."""

from dataclasses import dataclass, replace

from ridemart.functions.money import SUBTOTAL_TYPE
from ridemart.operators.reversals import MATCH_COLUMNS, MATCH_KEY
from ridemart.rules import RULE_NAMES
from ridemart.schema import DAY_KEY, HOUR_KEY, SOURCE_COLUMNS, MONTH_KEY, TRIP_KEY


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns as 'name type' strings, and physical layout.

    A table with ``order_by`` is range-partitioned on those columns when written. This spreads a
    high-volume day across many tasks and keeps each file's value range narrow, so readers can skip
    most files.
    """

    name: str
    columns: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        """The column names in declared order."""
        return [column.split()[0] for column in self.columns]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(self.columns)


DAY_COLUMNS = tuple(f"{name} int" for name in DAY_KEY)
_HOUR_COLUMNS = tuple(f"{name} int" for name in HOUR_KEY)
_COLUMN_DDL_BY_NAME = {
    column.name: f"{column.name} {column.data_type}" for column in SOURCE_COLUMNS
}
_TRIP_COLUMNS = tuple(_COLUMN_DDL_BY_NAME.values())

CLEAN_TRIPS = Table(
    "taxi_trips_clean", (*_TRIP_COLUMNS, "trip_duration_min double", *_HOUR_COLUMNS)
)

# The same table, partitioned so that jobs can overwrite a single month or read a single day. This
# costs an extra shuffle per write, and the catalog lists the two partition columns last.
CLEAN_TRIPS_BY_MONTH = replace(CLEAN_TRIPS, partition_by=MONTH_KEY, order_by=TRIP_KEY)

TRIP_ARCHIVE = replace(CLEAN_TRIPS_BY_MONTH, name="taxi_trips_archive")

TRIPS_PER_HOUR = Table(
    "trips_per_hour",
    ("trip_year int", "trip_month int", "trip_hour int", "total_trips bigint"),
)

REVENUE_SUMMARY = Table(
    "revenue_summary",
    (
        *DAY_COLUMNS,
        "total_revenue double",
        "avg_fare double",
        "avg_duration_min double",
        "total_trips bigint",
    ),
)

TOP_PICKUP_ZONES = Table(
    "top_pickup_zones", ("pickup_location_id bigint", "total_trips bigint")
)

PAYMENT_SUMMARY = Table(
    "payment_summary",
    (
        "payment_type bigint",
        "payment_label string",
        "total_trips bigint",
        "total_revenue double",
        "avg_tip_amount double",
    ),
)

QUARANTINE = Table(
    "trip_quarantine",
    ("file_month date", *_TRIP_COLUMNS, "reason string", "broken_rules string"),
)

ROUTE_SKETCHES = Table(
    "daily_route_sketches", ("trip_date date", "row_count bigint", "sketch binary")
)


def _define_hourly_table(
    name: str, *columns: str, order_by: tuple[str, ...] = ()
) -> Table:
    return Table(name, (*columns, *_HOUR_COLUMNS), MONTH_KEY, order_by)


HOURLY_TOTALS = _define_hourly_table(
    "hourly_totals",
    "is_zone boolean",
    "pickup_location_id bigint",
    "payment_type bigint",
    "trips bigint",
    *(f"{name} {SUBTOTAL_TYPE}" for name in ("revenue", "fares", "minutes", "tips")),
    "known_tips bigint",
)

_ACTIVITY_COLUMNS = ("total_trips bigint", "total_revenue double")
_WINDOW_COLUMNS = (
    "window_start timestamp_ntz",
    "window_end timestamp_ntz",
    "pickup_location_id bigint",
)
_SESSION_COLUMNS = (
    "pickup_location_id bigint",
    "spell_start timestamp_ntz",
    "spell_end timestamp_ntz",
)

DEMAND_WINDOWS = _define_hourly_table(
    "zone_demand_windows", *_WINDOW_COLUMNS, *_ACTIVITY_COLUMNS
)
HOURLY_SPELLS = _define_hourly_table(
    "zone_hourly_spells", *_SESSION_COLUMNS, *_ACTIVITY_COLUMNS
)

# Keyed by session end hour, so extending an ongoing session rewrites only the current month.
BUSY_SPELLS = _define_hourly_table(
    "zone_busy_spells", *_SESSION_COLUMNS, *_ACTIVITY_COLUMNS
)

_REVERSAL_MATCH_COLUMNS = tuple(_COLUMN_DDL_BY_NAME[name] for name in MATCH_COLUMNS)

FEED_CHARGES = _define_hourly_table(
    "feed_charges",
    *_REVERSAL_MATCH_COLUMNS,
    "is_reversal boolean",
    "received_at timestamp_ntz",
    order_by=MATCH_KEY,
)
REVERSAL_MATCHES = _define_hourly_table(
    "reversal_matches",
    *_REVERSAL_MATCH_COLUMNS,
    "charged_at timestamp_ntz",
    "reversed_at timestamp_ntz",
)

FEED_QUALITY = Table(
    "feed_quality",
    (
        "hour_start timestamp_ntz",
        "vendor_id bigint",
        "rows_received bigint",
        *(f"removed_{rule} bigint" for rule in RULE_NAMES),
        "reject_share double",
    ),
)

KPI_TABLES = (TRIPS_PER_HOUR, REVENUE_SUMMARY, TOP_PICKUP_ZONES, PAYMENT_SUMMARY)
CORE_TABLES = (CLEAN_TRIPS, *KPI_TABLES)
SUMMARY_TABLES = (HOURLY_TOTALS, DEMAND_WINDOWS, HOURLY_SPELLS, BUSY_SPELLS)
