"""CLI command handlers. Each handler's docstring is used as its help text."""

import json
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from ridemart.graph import communities, pagerank, paths
from ridemart.models import anomalies, tariffs, zone_types
from ridemart.operators import (
    clipping,
    demand,
    distributions,
    revenue,
    routes,
    sampling,
    timeline,
)
from ridemart.plans import discover_queries
from ridemart.rules import CleaningRules
from ridemart.session import get_or_create_session
from ridemart.sources.files import TripFiles
from ridemart.streaming.feed import StreamJob, read_feed
from ridemart.streaming.ingest import ingest_trips
from ridemart.streaming.quality import monitor_quality
from ridemart.streaming.reversals import match_reversals
from ridemart.streaming.routing import route_by_delay
from ridemart.warehouse import reports, summaries
from ridemart.warehouse.archive import archive_trips
from ridemart.warehouse.backfill import backfill_reissued_files
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.compaction import compact_trips
from ridemart.warehouse.incremental import Delivery, merge_records
from ridemart.warehouse.inventory import build_column_inventory
from ridemart.warehouse.publish import bootstrap
from ridemart.warehouse.quarantine import quarantine_rejects, reprocess_quarantined
from ridemart.warehouse.refresh import refresh, roll_back, find_unreferenced_dirs
from ridemart.warehouse.tables import (
    BUSY_SPELLS,
    CORE_TABLES,
    DEMAND_WINDOWS,
    QUARANTINE,
)

STREAMING_TABLES = {table.name: table for table in (DEMAND_WINDOWS, BUSY_SPELLS)}

# Analyses that only require cleaned trips, keyed by query name.
ANALYSES = {
    "fare_bound_clipping": clipping.clipped_fare_rates,
    "fare_tariff_fit": tariffs.fit_tariffs,
    "monthly_distribution_drift": distributions.monthly_drift,
    "monthly_zone_ranking": demand.monthly_zone_ranking,
    "next_pickup_wait": timeline.next_pickup_waits,
    "peak_concurrent_trips": timeline.peak_concurrency,
    "revenue_cube": revenue.revenue_cube,
    "revenue_trend": revenue.revenue_trend,
    "route_fare_outliers": routes.fare_outliers,
    "route_matrix": routes.route_matrix,
    "route_travel_times": routes.travel_times,
    "stratified_trip_sample": sampling.stratified_sample,
    "trip_anomaly_scores": anomalies.score_by_own_norms,
    "vendor_reporting_gaps": timeline.reporting_gaps,
    "weekday_hour_demand": demand.weekday_hour_demand,
    "zone_communities": communities.service_areas,
    "zone_demand_spikes": demand.demand_spikes,
    "zone_fastest_paths": paths.fastest_paths,
    "zone_flow_rank": pagerank.flow_rank,
    "zone_net_flow": demand.zone_net_flow,
    "zone_profile_clusters": zone_types.cluster_zones,
}


def set_up(options: Namespace) -> None:
    """Create the database and its five tables where absent; loaded data is left alone."""
    _print_json(bootstrap(_open_warehouse(options), options.by_month))


def full_refresh(options: Namespace) -> None:
    """Replace the clean trips and the four KPI tables from trip files."""
    last_table = next(
        table for table in CORE_TABLES if table.name == options.stop_after
    )
    warehouse = _open_warehouse(options)
    rules = _build_cleaning_rules(options)
    _print_json(
        refresh(
            warehouse, options.input, rules, last_table, options.by_month, options.zone
        )
    )


def rollback(options: Namespace) -> None:
    """Restore the tables as they were before the last refresh, without the trip files."""
    roll_back(_open_warehouse(options))
    list_tables(options)


def merge(options: Namespace) -> None:
    """Add the trips that are not stored yet, and update the other tables for their hours."""
    warehouse = _open_warehouse(options)
    records = TripFiles.find(warehouse.spark, options.input).records()
    _finalize_load(
        warehouse, merge_records(warehouse, records, _build_cleaning_rules(options))
    )


def backfill(options: Namespace) -> None:
    """Swap corrected monthly files in for those among the input, and repair the months touched."""
    warehouse = _open_warehouse(options)
    original = TripFiles.find(warehouse.spark, options.input).monthly_records()
    reissued = TripFiles.find(warehouse.spark, options.reissued).monthly_records()
    if options.merged:
        merged = TripFiles.find(warehouse.spark, options.merged).records()
        original = original.unionByName(merged, allowMissingColumns=True)
    months = backfill_reissued_files(
        warehouse, original, reissued, _build_cleaning_rules(options)
    )
    summaries.update_all(warehouse)
    _print_json({"months_rebuilt": [f"{month:%Y-%m}" for month in months]})


def quarantine(options: Namespace) -> None:
    """Replace the quarantine table by the input rows that cleaning rejects, with the reasons."""
    warehouse = _open_warehouse(options)
    records = TripFiles.find(warehouse.spark, options.input).monthly_records()
    quarantine_rejects(warehouse, records, _build_cleaning_rules(options))
    _print_json(
        dict(sorted(warehouse.read(QUARANTINE).groupBy("reason").count().collect()))
    )


def readmit(options: Namespace) -> None:
    """Merge the quarantined rows that the given limits accept, and update the other tables."""
    warehouse = _open_warehouse(options)
    _finalize_load(
        warehouse, reprocess_quarantined(warehouse, _build_cleaning_rules(options))
    )


def compact(options: Namespace) -> None:
    """Rewrite the months of the trip table that merges have left in many small files."""
    months = compact_trips(_open_warehouse(options))
    _print_json({"months_compacted": [f"{month:%Y-%m}" for month in months]})


def archive(options: Namespace) -> None:
    """Move the trips picked up before a date to the archive; the KPI tables keep covering them."""
    archive_trips(_open_warehouse(options), options.before)
    list_tables(options)


def list_unused(options: Namespace) -> None:
    """List the folders of old table versions, which may be removed while no job is running."""
    _print_json(find_unreferenced_dirs(_open_warehouse(options)))


def list_tables(options: Namespace) -> None:
    """List the tables of the database with their row counts."""
    row_counts = build_column_inventory(_open_warehouse(options)).select(
        "table_name", "table_rows"
    )
    _print_json(dict(sorted(row_counts.collect())))


def dashboard(options: Namespace) -> None:
    """Print every card, series and table of the dashboard as one JSON document."""
    _print_json(reports.build_dashboard_payload(_open_warehouse(options)))


def export(options: Namespace) -> None:
    """Export the formatted monthly table and its column titles as JSON lines."""
    reports.export_monthly_table(_open_warehouse(options), options.to)


def sql(options: Namespace) -> None:
    """Run SQL text against the database."""
    _write_or_show(_open_warehouse(options).sql(options.text), options)


def analyse(options: Namespace) -> None:
    """Run an analysis on the stored trips, without cleaning them again."""
    _write_or_show(ANALYSES[options.name](_open_warehouse(options).trips()), options)


def list_queries(_options: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name:28}{query_fn.__doc__.splitlines()[0]}")


def query(options: Namespace) -> None:
    """Run a named query from start to end on a dataset folder."""
    # Use an in-memory catalog to keep the queries' temporary warehouses out of a shared metastore.
    spark = get_or_create_session(
        {"spark.sql.catalogImplementation": "in-memory", **dict(options.conf)}
    )
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def stream_trips(options: Namespace) -> None:
    """Clean arriving files, store each trip once, and keep the other tables current."""
    warehouse = _open_warehouse(options)
    for name in options.add:
        warehouse.declare(STREAMING_TABLES[name])
    job = ingest_trips(
        _read_input_stream(options),
        warehouse,
        summaries.update_all,
        rules=_build_cleaning_rules(options),
    )
    _run_streaming_job(job, options)


def stream_quality(options: Namespace) -> None:
    """Count what each cleaning rule rejects, per hour of arrival and vendor."""
    _run_streaming_job(
        monitor_quality(
            _read_input_stream(options),
            _open_warehouse(options),
            _build_cleaning_rules(options),
        ),
        options,
    )


def stream_lanes(options: Namespace) -> None:
    """Sort arriving records into timely, late, future-dated and undated lanes."""
    _run_streaming_job(route_by_delay(_read_input_stream(options), options.to), options)


def stream_reversals(options: Namespace) -> None:
    """Pair arriving refunds with the charges they reverse."""
    _run_streaming_job(
        match_reversals(
            _read_input_stream(options),
            _open_warehouse(options),
            rules=_build_cleaning_rules(options),
        ),
        options,
    )


def _spark(options: Namespace) -> SparkSession:
    return get_or_create_session(dict(options.conf))


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse.open(_spark(options), options.database, options.location)


def _build_cleaning_rules(options: Namespace) -> CleaningRules:
    return CleaningRules(
        *(getattr(options, field.name) for field in fields(CleaningRules))
    )


def _finalize_load(warehouse: Warehouse, delivery: Delivery) -> None:
    summaries.update_all(warehouse)
    received = delivery.rows_received
    rejected = delivery.rows_rejected
    days = delivery.days
    _print_json(
        {
            "rows_received": received,
            "rows_rejected": rejected,
            "days_touched": len(days),
        }
    )


def _read_input_stream(options: Namespace) -> DataFrame:
    return read_feed(_spark(options), options.inbox, options.files_per_batch)


def _run_streaming_job(job: StreamJob, options: Namespace) -> None:
    job.run(options.checkpoint, options.every)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show(options.rows, truncate=False)


def _print_json(payload: object) -> None:
    print(json.dumps(payload, indent=2, ensure_ascii=False))
