"""Compact the small files that appended batches leave in month partitions."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart import storage
from ridemart.functions import periods
from ridemart.schema import MONTH_KEY
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.tables import CLEAN_TRIPS_BY_MONTH

TARGET_FILE_BYTES = 256 * 2**20


def get_monthly_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``files`` and total ``bytes`` per month partition of the trip table."""
    data_dirs = warehouse.by_month(CLEAN_TRIPS_BY_MONTH).data_folders
    patterns = [
        storage.escape_glob(f"{warehouse.location}/{folder}") for folder in data_dirs
    ]
    partition_cols = [
        F.regexp_extract("path", rf"/{c}=(-?\d+)/", 1).cast("int").alias(c)
        for c in MONTH_KEY
    ]
    return (
        storage.list_files(warehouse.spark, *patterns)
        .groupBy(*partition_cols)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact_trips(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact month partitions with over twice their target file count, sorting by pickup time.

    Returns the compacted months. The data is unchanged, but no other job may write to the table
    during compaction.
    """
    target_file_count = F.ceil(F.col("bytes") / target_file_bytes)
    fragmented_months = get_monthly_file_stats(warehouse).filter(
        F.col("files") > 2 * target_file_count
    )
    bytes_by_month = dict(
        fragmented_months.select(F.make_date(*MONTH_KEY, F.lit(1)), "bytes").collect()
    )
    if bytes_by_month:
        trips = warehouse.trips().filter(periods.in_months_of(bytes_by_month))
        num_ranges = math.ceil(sum(bytes_by_month.values()) / target_file_bytes)
        compacted = warehouse.stage_months(
            CLEAN_TRIPS_BY_MONTH, trips, bytes_by_month, num_ranges
        )
        warehouse.publish({CLEAN_TRIPS_BY_MONTH: compacted})
    return sorted(bytes_by_month)
