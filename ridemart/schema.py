"""The trip schema and its source-to-warehouse column mapping.

Two terms are used throughout the package.

A *record* is one source row, which may be invalid or a duplicate. It has the twelve mapped columns
under their warehouse names, plus ``trip_duration_min`` and ``has_times``. The latter indicates
whether both timestamps were present in the source, distinguishing unparseable from missing values.

A *trip* is a deduplicated record that passes the cleaning rules. Trips have no id: the twelve
mapped columns form their composite key.
"""

from typing import NamedTuple


class SourceColumn(NamedTuple):
    """A mapping from a source column to its warehouse column."""

    source_name: str
    name: str
    data_type: str
    required: bool


# The twelve mapped columns: source name, warehouse name and stored type.
SOURCE_COLUMNS = (
    SourceColumn("VendorID", "vendor_id", "bigint", required=False),
    SourceColumn(
        "tpep_pickup_datetime", "pickup_datetime", "timestamp_ntz", required=True
    ),
    SourceColumn(
        "tpep_dropoff_datetime", "dropoff_datetime", "timestamp_ntz", required=True
    ),
    SourceColumn("passenger_count", "passenger_count", "bigint", required=False),
    SourceColumn("trip_distance", "trip_distance", "double", required=True),
    SourceColumn("RatecodeID", "rate_code_id", "bigint", required=False),
    SourceColumn("PULocationID", "pickup_location_id", "bigint", required=True),
    SourceColumn("DOLocationID", "dropoff_location_id", "bigint", required=False),
    SourceColumn("payment_type", "payment_type", "bigint", required=True),
    SourceColumn("fare_amount", "fare_amount", "double", required=True),
    SourceColumn("tip_amount", "tip_amount", "double", required=True),
    SourceColumn("total_amount", "total_amount", "double", required=True),
)

TRIP_COLUMNS = tuple(column.name for column in SOURCE_COLUMNS)

# The same columns, ordered for use as a grouping or join key. When Spark sorts rows for a spill or
# merge, it does a cheap prefix comparison on the first key and reads the others only on a tie.
TRIP_KEY = (
    "pickup_datetime",
    *(name for name in TRIP_COLUMNS if name != "pickup_datetime"),
)

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
MONTH_KEY = ("trip_year", "trip_month")
DAY_KEY = (*MONTH_KEY, "trip_day")
HOUR_KEY = (*DAY_KEY, "trip_hour")
