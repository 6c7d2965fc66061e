import logging
from collections import Counter
from datetime import date

import pytest

from ridemart.errors import (
    MissingColumnsError,
    NothingToRollBackError,
    UnreadableInputError,
)
from ridemart.plans import loading
from ridemart.rules import CleaningRules
from ridemart.sources.files import TripFiles
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.incremental import merge_records
from ridemart.warehouse.inventory import compute_table_totals
from ridemart.warehouse.publish import bootstrap
from ridemart.warehouse.refresh import refresh, roll_back, find_unreferenced_dirs
from ridemart.warehouse.summaries import update_kpis
from ridemart.warehouse.tables import CLEAN_TRIPS, CLEAN_TRIPS_BY_MONTH, REVENUE_SUMMARY
from tests.support import (
    to_arrow_table,
    to_legacy_export,
    assert_kpis_match_trips,
    assert_same_rows,
    reopen_in_new_catalog,
    noon_plus,
    make_records_df,
    make_row,
    collect_tuples,
    replace_arrow_column,
    write_parquet,
)
from tests.town import clean_rows


@pytest.fixture
def pattern(tmp_path):
    """Write two monthly files and return their glob pattern.

    They contain three distinct valid trips, one duplicated across both files, and one row below
    the minimum fare.
    """
    write_parquet(
        tmp_path / "trips_2025-01.parquet",
        [make_row(), make_row(zone=2), make_row(fare=1.0)],
    )
    write_parquet(
        tmp_path / "trips_2025-02.parquet",
        [make_row(), make_row(at=noon_plus(days=31))],
    )
    return f"{tmp_path}/*.parquet"


def trips_covered(warehouse):
    return {
        trip_count
        for (trip_count,) in collect_tuples(
            compute_table_totals(warehouse), "trips_covered"
        )
    }


def test_refresh_reads_all_files_and_reconciles_row_counts(
    warehouse, pattern, tmp_path
):
    pickup_times = ["2025-01-15 12:00:00", "15/01/2025", None]
    legacy_table = replace_arrow_column(
        to_legacy_export([make_row()] * 3), "tpep_pickup_datetime", pickup_times
    )
    write_parquet(tmp_path / "export.parquet", legacy_table)
    assert refresh(warehouse, pattern) == {
        "rows_received": 8,
        "removed_missing": 1,
        "removed_distance": 0,
        "removed_fare": 1,
        "removed_duration": 1,
        "removed_duplicate": 1,
        "trips_stored": 4,
    }
    assert_kpis_match_trips(warehouse)


def test_second_refresh_overwrites_tables_and_preserves_partitioning(
    warehouse, pattern, tmp_path
):
    bootstrap(warehouse, by_month=True)
    refresh(warehouse, pattern)
    refresh(warehouse, str(tmp_path / "trips_2025-01.parquet"))
    assert trips_covered(warehouse) == {2}
    assert warehouse.has_layout(CLEAN_TRIPS_BY_MONTH)


def test_invalid_input_leaves_tables_unchanged(warehouse, pattern, tmp_path):
    refresh(warehouse, pattern)
    with pytest.raises(UnreadableInputError):
        refresh(warehouse, f"{tmp_path}/*.orc")
    write_parquet(
        tmp_path / "short.parquet",
        to_arrow_table([make_row()]).drop_columns("fare_amount"),
    )
    with pytest.raises(MissingColumnsError):
        refresh(warehouse, pattern)
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("this download was cut short")
    with pytest.raises(UnreadableInputError, match="broken.parquet"):
        refresh(warehouse, pattern)
    assert trips_covered(warehouse) == {3}


def test_failed_write_leaves_tables_unchanged_and_restart_does_not_reread_input(
    warehouse, pattern, monkeypatch
):
    original_stage = Warehouse.stage

    def failing_stage(self, table, rows):
        if table == REVENUE_SUMMARY:
            raise OSError("disk full")
        return original_stage(self, table, rows)

    refresh(warehouse, pattern.replace("*", "*01"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Warehouse, "stage", failing_stage)
        refresh(warehouse, pattern)
    assert trips_covered(warehouse) == {2}

    monkeypatch.delattr(TripFiles, "records")
    reopened_warehouse = reopen_in_new_catalog(warehouse)
    assert refresh(reopened_warehouse, pattern)["trips_stored"] == 3
    assert trips_covered(reopened_warehouse) == {3}


def test_refresh_replaces_outdated_schema_and_changes_partitioning(warehouse, pattern):
    warehouse.sql(
        "CREATE TABLE taxi_trips_clean USING PARQUET AS SELECT 1.5 AS minutes"
    )
    for by_month, expected_table in [
        (True, CLEAN_TRIPS_BY_MONTH),
        (False, CLEAN_TRIPS),
    ]:
        refresh(warehouse, pattern, by_month=by_month)
        actual_table = warehouse.describe(expected_table.name)
        assert set(actual_table.columns) == set(expected_table.columns)
        assert actual_table.partition_by == expected_table.partition_by
        assert trips_covered(warehouse) == {3}
    [backup_name] = [name for name in warehouse.table_names() if "replaced" in name]
    assert warehouse.sql(f"SELECT minutes FROM {backup_name}").count() == 1


def test_each_rollback_reverts_one_refresh_and_subsequent_changes(
    spark, warehouse, pattern
):
    refresh(warehouse, pattern, by_month=True)
    merge_records(warehouse, make_records_df(spark, [make_row(zone=9)]))
    update_kpis(warehouse)
    expected = collect_tuples(warehouse.trips())

    refresh(warehouse, pattern.replace("*", "*01"), by_month=False)
    merge_records(warehouse, make_records_df(spark, [make_row(zone=8)]))
    roll_back(warehouse)
    assert_same_rows(warehouse.trips(), expected)
    assert trips_covered(warehouse) == {4}
    roll_back(warehouse)
    assert warehouse.table_names() == []
    with pytest.raises(NothingToRollBackError):
        roll_back(warehouse)


def test_only_dirs_older_than_previous_refresh_are_unreferenced(warehouse, pattern):
    dirs_per_refresh = []
    for _ in range(3):
        refresh(warehouse, pattern)
        versions = warehouse.snapshot().tables.values()
        dirs_per_refresh.append(
            {f"{warehouse.location}/{version.folder}" for version in versions}
        )
    assert set(find_unreferenced_dirs(warehouse)) == dirs_per_refresh[0]


def test_restart_reloads_input_when_rules_or_files_change(
    warehouse, pattern, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "ridemart")
    lenient_rules = CleaningRules(min_fare=0)
    assert refresh(warehouse, pattern, stop_after=CLEAN_TRIPS)["trips_stored"] == 3
    assert warehouse.table_names() == []
    assert (
        refresh(warehouse, pattern, lenient_rules, stop_after=CLEAN_TRIPS)[
            "trips_stored"
        ]
        == 4
    )
    write_parquet(tmp_path / "trips_2025-03.parquet", [make_row(at=noon_plus(days=60))])
    assert refresh(warehouse, pattern, lenient_rules)["trips_stored"] == 5
    assert "3 input file(s) with schema" in caplog.text
    assert "resuming" not in caplog.text


def test_restarted_refresh_matches_uninterrupted_refresh(spark, town):
    old_count = len(
        clean_rows(r for r in town.rows if r["file_month"] < date(2025, 3, 1))
    )
    new_count = len(town.trips)

    def count_distinct(key):
        return len(Counter(map(key, town.trips)))

    result_df = loading.warehouse_refresh_restart(spark, town.folder)
    assert {name: counts for name, *counts in collect_tuples(result_df)} == {
        "taxi_trips_clean": [old_count, old_count, new_count, new_count],
        "trips_per_hour": [
            old_count,
            old_count,
            new_count,
            count_distinct(lambda t: f"{t.pickup_datetime:%Y%m%H}"),
        ],
        "revenue_summary": [
            old_count,
            old_count,
            new_count,
            count_distinct(lambda t: t.pickup_datetime.date()),
        ],
        "top_pickup_zones": [
            old_count,
            old_count,
            new_count,
            count_distinct(lambda t: t.pickup_location_id),
        ],
        "payment_summary": [
            old_count,
            old_count,
            new_count,
            count_distinct(lambda t: t.payment_type),
        ],
    }
