"""Match incoming reversals to the charges they cancel, regardless of arrival order.

Files can arrive out of order and timestamps can be decades off, so any watermark would lose
matches. Instead, charges and reversals are stored by pickup hour, which both sides of a match
share, and each micro-batch reads only the affected hours. Replaying a batch is idempotent and
completes any work left unfinished by the first attempt.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import periods
from ridemart.operators.joins import join_null_safe
from ridemart.operators.reversals import MATCH_KEY, reversed_charges
from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.schema import HOUR_KEY
from ridemart.sources.conform import conform
from ridemart.streaming.feed import StreamJob
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.incremental import append_new_rows, pickup_hour
from ridemart.warehouse.tables import FEED_CHARGES, REVERSAL_MATCHES


def match_reversals(
    feed_df: DataFrame,
    warehouse: Warehouse,
    within_hours: int = 72,
    rules: CleaningRules = STANDARD_RULES,
) -> StreamJob:
    """Store each distinct charge-reversal pair received at most ``within_hours`` apart."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        target = Warehouse(batch_df.sparkSession, warehouse.database)
        incoming_df = _select_charges_and_reversals(batch_df, rules)
        counts_by_hour = dict(incoming_df.groupBy(pickup_hour("UTC")).count().collect())
        if counts_by_hour:
            append_new_rows(
                target,
                FEED_CHARGES,
                incoming_df,
                counts_by_hour,
                at_most=sum(counts_by_hour.values()),
            )
            stored_df = target.read(FEED_CHARGES).filter(
                periods.in_hours(counts_by_hour)
            )
            append_new_rows(
                target,
                REVERSAL_MATCHES,
                _join_charges_to_reversals(stored_df, within_hours),
                counts_by_hour,
            )

    warehouse.declare(FEED_CHARGES, REVERSAL_MATCHES)
    writer = conform(feed_df, "received_at").writeStream.foreachBatch(process_batch)
    return StreamJob(feed_df.sparkSession, writer)


def read_matches(warehouse: Warehouse) -> DataFrame:
    """Read the stored charge-reversal matches."""
    return warehouse.read(REVERSAL_MATCHES).drop(*HOUR_KEY)


def _select_charges_and_reversals(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Select valid charges and reversals, with reversals normalized to the charge's values."""
    charges_df = df.withColumn("is_reversal", F.lit(False))
    reversals_df = reversed_charges(df).withColumn("is_reversal", F.lit(True))
    valid_df = charges_df.union(reversals_df).filter(rules.accepts())
    return valid_df.select(*MATCH_KEY, "is_reversal", "received_at")


def _join_charges_to_reversals(df: DataFrame, within_hours: int) -> DataFrame:
    charges_df = df.filter("NOT is_reversal").selectExpr(
        *MATCH_KEY, "received_at AS charged_at"
    )
    reversals_df = df.filter("is_reversal").selectExpr(
        *MATCH_KEY, "received_at AS reversed_at"
    )
    matched_df = join_null_safe(charges_df, reversals_df, MATCH_KEY)
    return matched_df.filter(
        f"abs(reversed_at - charged_at) <= INTERVAL {within_hours} HOURS"
    )
