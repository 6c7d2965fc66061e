"""Streaming jobs that replay the recorded feed, stopping and restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession

from ridemart.schema import HOUR_KEY
from ridemart.sources.dataset import FEED, load_table
from ridemart.storage import new_scratch_path
from ridemart.streaming import reversals, routing
from ridemart.streaming.feed import replay_feed
from ridemart.streaming.ingest import ingest_trips
from ridemart.streaming.quality import monitor_quality
from ridemart.warehouse import tables
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.summaries import (
    MaintenanceTask,
    update_busy_spells,
    update_demand_windows,
    update_kpis,
)


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records as they arrive and write each trip exactly once.

    Returns the stored table, which matches the output of a batch job over the whole feed.
    """
    return _ingest_feed(spark, data_dir).trips()


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four KPI tables as files arrive and return the final daily revenue.

    The dashboard stays current without a full refresh. A late-arriving trip updates the KPIs for
    its pickup date.
    """
    return _ingest_feed(spark, data_dir, update_kpis).read(tables.REVENUE_SUMMARY)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pickups and revenue per zone over one-hour windows that slide every 15 minutes.

    This gives dispatchers a live view of demand. Each trip falls in four windows, and windows stay
    open to late data indefinitely.
    """
    return (
        _ingest_feed(spark, data_dir, update_demand_windows)
        .read(tables.DEMAND_WINDOWS)
        .drop(*HOUR_KEY)
    )


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain session windows of pickups per zone, merging sessions bridged by late trips.

    A session ends after a gap of more than 15 minutes; a single pickup also counts as a session.
    """
    return (
        _ingest_feed(spark, data_dir, update_busy_spells)
        .read(tables.BUSY_SPELLS)
        .drop(*HOUR_KEY)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records rejected by each cleaning rule, per arrival hour and vendor.

    A rising ``reject_share`` reveals a vendor's faulty meters within the hour.
    """
    warehouse = Warehouse.scratch(spark)
    replay_feed(
        load_table(spark, data_dir, FEED), lambda feed: monitor_quality(feed, warehouse)
    )
    return warehouse.read_or_empty(tables.FEED_QUALITY)


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records to on-time, late, future-dated and undated outputs, and summarize each.

    A record is late if it arrives more than a day after its dropoff. Late records are stored
    unchanged for a later merge.
    """
    output_path = new_scratch_path(spark, "lanes")
    replay_feed(
        load_table(spark, data_dir, FEED),
        lambda feed: routing.route_by_delay(feed, output_path),
    )
    return routing.summarize_lanes(routing.read_routed_records(spark, output_path))


def stream_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming reversals to the charges they cancel.

    The two may arrive in either order, at most 72 hours apart.
    """
    warehouse = Warehouse.scratch(spark)
    recorded_feed = load_table(spark, data_dir, FEED)
    replay_feed(recorded_feed, lambda feed: reversals.match_reversals(feed, warehouse))
    return reversals.read_matches(warehouse)


def _ingest_feed(
    spark: SparkSession, data_dir: str, *upkeep: MaintenanceTask
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    replay_feed(
        load_table(spark, data_dir, FEED),
        lambda feed: ingest_trips(feed, warehouse, *upkeep),
    )
    return warehouse
