"""Test helpers for building small trip tables and comparing results. All rows are synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ridemart.operators import kpis
from ridemart.operators.audits import OTHER_CHARGES
from ridemart.operators.cleaning import clean_trips
from ridemart.sources import dataset
from ridemart.sources.conform import conform
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.tables import KPI_TABLES

NOON = datetime(2025, 1, 15, 12)
NAN = float("nan")
INF = float("inf")

_SOURCE_FIELDS = [
    ("VendorID", pa.int64()),
    ("tpep_pickup_datetime", pa.timestamp("us")),
    ("tpep_dropoff_datetime", pa.timestamp("us")),
    ("passenger_count", pa.int64()),
    ("trip_distance", pa.float64()),
    ("RatecodeID", pa.int64()),
    ("store_and_fwd_flag", pa.string()),
    ("PULocationID", pa.int64()),
    ("DOLocationID", pa.int64()),
    ("payment_type", pa.int64()),
    *((name, pa.float64()) for name in ("fare_amount", "tip_amount", "total_amount")),
    *((name, pa.float64()) for name in OTHER_CHARGES),
]
MONTHLY_SCHEMA = pa.schema([*_SOURCE_FIELDS, ("file_month", pa.date32())])
ARRIVAL_SCHEMA = pa.schema([*_SOURCE_FIELDS, ("received_at", pa.timestamp("us"))])


def make_row(
    at=NOON,
    seconds=600,
    zone=1,
    to=2,
    miles=2.0,
    fare=10.0,
    tip=2.0,
    total=12.0,
    **overrides,
):
    """Build a raw trip row with valid defaults; ``overrides`` are keyed by source column name."""
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": at,
        "tpep_dropoff_datetime": at + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": miles,
        "RatecodeID": 1,
        "PULocationID": zone,
        "DOLocationID": to,
        "payment_type": 1,
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": total,
        "file_month": date(2025, 1, 1),
        "received_at": at + timedelta(seconds=seconds + 60),
        **overrides,
    }


def noon_plus(**offset):
    return NOON + timedelta(**offset)


def to_arrow_table(rows, schema=MONTHLY_SCHEMA):
    return pa.Table.from_pylist(list(rows), schema)


def replace_arrow_column(table, name, values):
    """Return the Arrow table with one column replaced; the column's type may change."""
    return table.set_column(table.schema.get_field_index(name), name, pa.array(values))


def to_legacy_export(rows):
    """Convert rows to an Arrow table with the legacy export schema.

    It has string timestamps, different numeric types, a lowercase ``vendorid`` and no rate code.
    """
    table = to_arrow_table(rows).drop_columns(["RatecodeID", "file_month"])
    legacy_types = {
        "tpep_pickup_datetime": pa.string(),
        "tpep_dropoff_datetime": pa.string(),
        "passenger_count": pa.float64(),
        "payment_type": pa.int32(),
    }
    for name, data_type in legacy_types.items():
        table = replace_arrow_column(
            table, name, table[name].combine_chunks().cast(data_type)
        )
    return table.rename_columns({"VendorID": "vendorid"})


def write_parquet(path, rows, schema=MONTHLY_SCHEMA):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else to_arrow_table(rows, schema), path
    )


def to_spark_df(spark, table):
    """Convert an Arrow table to a DataFrame, mapping naive timestamps to TIMESTAMP_NTZ."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_records_df(spark, rows):
    return conform(
        to_spark_df(spark, to_arrow_table(rows)), "file_month", *OTHER_CHARGES
    )


def make_trips_df(spark, rows):
    return clean_trips(make_records_df(spark, rows))


def collect_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in selected.columns), strict=True))


def group_by_key(items, key_func):
    """Group items into a dictionary of lists keyed by ``key_func(item)``."""
    groups = {}
    for item in items:
        groups.setdefault(key_func(item), []).append(item)
    return groups


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, with float tolerance and NaN equal to NaN."""
    actual, expected = (
        sorted(
            result if isinstance(result, list) else collect_tuples(result),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_kpis_match_trips(warehouse):
    """Assert that each KPI table matches the same-named function applied to the stored trips."""
    for table in KPI_TABLES:
        assert_same_rows(
            warehouse.read(table), getattr(kpis, table.name)(warehouse.all_trips())
        )


def reopen_in_new_catalog(warehouse):
    """Reopen the warehouse location as a new database to simulate a process with no metastore."""
    return Warehouse.open(
        warehouse.spark, f"{warehouse.database}_new", warehouse.location
    )


def assert_matches_sql(df, statement, data_dir):
    """Assert that column names, types and rows match the DuckDB query result on the dataset."""
    trip_sources = (
        dataset.MONTHLY_FILES,
        dataset.REISSUED_FILES,
        dataset.FEED,
        dataset.LEGACY_EXPORT,
    )
    with duckdb.connect() as conn:
        for name in (*trip_sources, dataset.ZONES, dataset.RULE_SETS):
            conn.sql(
                f"CREATE TABLE {name} AS FROM '{dataset.table_path(data_dir, name)}'"
            )
        expected = conn.sql(statement).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted


def _sort_key(values):
    def normalize(value):
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, round(value, 6) if isinstance(value, float) else value)

    return [normalize(value) for value in values]
