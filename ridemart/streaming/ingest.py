"""Streaming ingestion that keeps the clean trips and their derived tables up to date.

Duplicates can arrive arbitrarily late, and clock errors can date a trip decades ahead, so no
watermark is safe for deduplication. Without one, the state store would have to hold every trip ever
seen. The trip table already holds them, so each micro-batch is merged into it, and derived tables
are recomputed for the affected pickup hours. Replaying a batch is therefore idempotent and
completes any work left unfinished by the first attempt.
"""

from pyspark.sql import DataFrame

from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.sources.conform import conform
from ridemart.streaming.feed import StreamJob
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.incremental import merge_records
from ridemart.warehouse.summaries import MaintenanceTask


def ingest_trips(
    feed_df: DataFrame,
    warehouse: Warehouse,
    *tasks: MaintenanceTask,
    rules: CleaningRules = STANDARD_RULES
) -> StreamJob:
    """Store each incoming trip exactly once, and run the maintenance ``tasks`` after every batch.

    The ``update_`` functions of ``warehouse.summaries`` can be combined freely.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        target = Warehouse(batch_df.sparkSession, warehouse.database)
        merge_records(target, batch_df, rules)
        for task in tasks:
            task(target)

    valid_df = conform(feed_df).filter(rules.accepts())
    return StreamJob(
        feed_df.sparkSession, valid_df.writeStream.foreachBatch(process_batch)
    )
