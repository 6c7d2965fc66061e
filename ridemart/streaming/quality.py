"""Streaming counts of records rejected by the cleaning rules, by arrival hour and vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import clock
from ridemart.operators.cleaning import rejection_counts
from ridemart.rules import RULE_NAMES, STANDARD_RULES, CleaningRules
from ridemart.sources.conform import conform
from ridemart.streaming.feed import StreamJob
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.tables import FEED_QUALITY

# Counts are aggregated map-side, and the state is one row per hour and vendor (~50,000 a year).
# More state store partitions would only add files to commit with every batch.
_STATE_PARTITIONS = 2


def monitor_quality(
    feed_df: DataFrame, warehouse: Warehouse, rules: CleaningRules = STANDARD_RULES
) -> StreamJob:
    """Overwrite the rejection counts after each batch. With no watermark, no hour is ever final."""
    records_df = conform(feed_df, "received_at")
    records_df = records_df.withColumn(
        "hour_start", clock.time_bucket_start("received_at", clock.HOUR)
    )
    rejected_count = sum(F.col(f"removed_{rule}") for rule in RULE_NAMES)
    counts_df = rejection_counts(records_df, rules, by=("hour_start", "vendor_id"))
    counts_df = counts_df.withColumn(
        "reject_share", rejected_count / F.col("rows_received")
    )

    def write_counts(totals_df: DataFrame, _batch_id: int) -> None:
        Warehouse(totals_df.sparkSession, warehouse.database).write(
            FEED_QUALITY, totals_df
        )

    writer = counts_df.writeStream.outputMode("complete").foreachBatch(write_counts)
    settings = {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    return StreamJob(feed_df.sparkSession, writer, settings)
