"""Test physical plan properties that matter at scale but are not visible in small results."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from ridemart import storage
from ridemart.functions import periods
from ridemart.operators import kpis, routes
from ridemart.plans import discover_queries
from ridemart.session import temporary_settings
from ridemart.sources.dataset import load_trips
from ridemart.warehouse import catalog
from ridemart.warehouse.incremental import merge_records
from ridemart.warehouse.summaries import update_kpis
from ridemart.warehouse.tables import CLEAN_TRIPS_BY_MONTH
from tests.support import make_records_df, make_row, make_trips_df, collect_tuples

# Matches a shuffle on all twelve retained columns, with the most selective column first.
TRIP_SHUFFLE_PATTERN = re.compile(
    r"(?<!, )Exchange hashpartitioning\(pickup_datetime.*tip_amount"
)


@pytest.fixture
def plan_of(spark, capsys):
    """Execute a DataFrame and return its final physical plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield get_final_plan


def test_load_trips_pushes_down_filters_and_prunes_columns(spark, town, plan_of):
    plan = plan_of(load_trips(spark, town.folder))
    assert "GreaterThanOrEqual(trip_distance,0.1)" in plan
    assert "LessThanOrEqual(fare_amount,1000.0)" in plan
    assert "tolls_amount" not in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_funnel",
        "duplicate_trip_groups",
        "next_pickup_wait",
        "revenue_cube",
        "rule_set_comparison",
    ],
)
def test_monthly_files_are_scanned_and_shuffled_once(spark, town, plan_of, name):
    plan = plan_of(discover_queries()[name](spark, town.folder))
    assert (
        plan.count("raw_trips.parquet") == len(TRIP_SHUFFLE_PATTERN.findall(plan)) == 1
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["monthly_distribution_drift", "zone_demand_forecast", "zone_demand_spikes"]
)
def test_reused_counts_are_not_recomputed(spark, town, plan_of, name):
    assert "raw_trips.parquet" not in plan_of(
        discover_queries()[name](spark, town.folder)
    )


@pytest.mark.parametrize("name", ["route_fare_outliers", "stratified_trip_sample"])
def test_second_pass_applies_semi_join_before_shuffle(spark, town, plan_of, name):
    _, pre_shuffle_plan = TRIP_SHUFFLE_PATTERN.split(
        plan_of(discover_queries()[name](spark, town.folder))
    )
    assert "LeftSemi" in pre_shuffle_plan


def test_fare_outliers_uses_skew_join_when_broadcast_is_disabled(spark, plan_of):
    rows = [
        make_row(tip=i / 100, zone=i % 200 if i % 3 == 0 else 1) for i in range(12_000)
    ]
    rows.append(make_row(fare=99.0))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with temporary_settings(spark, settings):
        assert "skew=true" in plan_of(routes.fare_outliers(make_trips_df(spark, rows)))


def test_single_day_read_prunes_partitions_and_columns_and_pushes_down_filter(
    spark, town, warehouse, plan_of
):
    warehouse.write(CLEAN_TRIPS_BY_MONTH, load_trips(spark, town.folder))
    day_df = warehouse.trips().filter(periods.on_days([date(2025, 1, 15)]))
    plan = plan_of(kpis.trips_per_hour(day_df))
    assert re.search(r"PartitionFilters: \[[^\]]*make_date\(trip_year", plan)
    assert "EqualTo(trip_day,15)" in plan
    assert "ReadSchema: struct<trip_day:int,trip_hour:int>" in plan


def test_merge_and_kpi_update_scan_only_batch_pickup_hours(
    spark, town, warehouse, plan_of, monkeypatch
):
    warehouse.write(CLEAN_TRIPS_BY_MONTH, load_trips(spark, town.folder))
    update_kpis(warehouse)
    plans, original_arranged = [], catalog._arranged

    def capture_plan(table, rows, *ranges):
        plans.append(plan_of(rows))
        return original_arranged(table, rows, *ranges)

    monkeypatch.setattr(catalog, "_arranged", capture_plan)
    merge_records(warehouse, make_records_df(spark, [make_row()]))
    update_kpis(warehouse)
    scans = re.findall(r"FileScan parquet \S+taxi_trips_clean\[.*", "".join(plans))
    assert len(scans) == 2
    for scan in scans:
        assert re.search(r"PartitionFilters: \[[^\]]*make_date\(trip_year", scan)
        assert "EqualTo(trip_day,15), EqualTo(trip_hour,12)" in scan


def test_trips_with_same_timestamp_are_spread_across_write_tasks(spark, warehouse):
    skewed_df = make_trips_df(
        spark, [make_row(tip=cents / 100) for cents in range(4000)]
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.write(CLEAN_TRIPS_BY_MONTH, skewed_df)
    rows_per_file_df = warehouse.trips().groupBy("_metadata.file_path").count()
    assert max(collect_tuples(rows_per_file_df, "count")) < (1000,)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = storage.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_materialize_result_deletes_only_its_own_intermediate_files(spark):
    existing_df = storage.materialize(spark.range(3))
    intermediate_files = []

    def build_union():
        intermediate_df = storage.materialize_result(
            lambda: storage.materialize(existing_df)
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(existing_df)

    assert storage.materialize_result(build_union).count() == 6
    assert intermediate_files and not any(
        storage.exists(spark, file) for file in intermediate_files
    )
    assert existing_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_session = SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(fake_session, "stage")
