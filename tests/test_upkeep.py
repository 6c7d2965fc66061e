from collections import Counter
from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridemart.commit_log import CommitLog
from ridemart.errors import PartitionLayoutError
from ridemart.operators import activity, joins, kpis
from ridemart.plans import upkeep
from ridemart.rules import CleaningRules
from ridemart.schema import HOUR_KEY, MONTH_KEY
from ridemart.sources.dataset import MONTHLY_FILES, table_path
from ridemart.warehouse import catalog, summaries, tables
from ridemart.warehouse.archive import archive_trips
from ridemart.warehouse.backfill import backfill_reissued_files
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.compaction import compact_trips, get_monthly_file_stats
from ridemart.warehouse.incremental import merge_records, upsert_revenue_summary
from ridemart.warehouse.publish import publish_kpis_from_stored_trips
from ridemart.warehouse.quarantine import quarantine_rejects, reprocess_quarantined
from ridemart.warehouse.refresh import refresh, find_unreferenced_dirs
from ridemart.warehouse.tables import CLEAN_TRIPS, CLEAN_TRIPS_BY_MONTH
from ridemart.warehouse.versions import month_partition
from tests.support import (
    NAN,
    NOON,
    assert_kpis_match_trips,
    assert_same_rows,
    reopen_in_new_catalog,
    noon_plus,
    make_records_df,
    make_row,
    make_trips_df,
    collect_tuples,
    write_parquet,
)

FEBRUARY = date(2025, 2, 1)


def merge_rows(warehouse, rows):
    return merge_records(warehouse, make_records_df(warehouse.spark, rows))


def lose_storage(*_):
    raise OSError("storage went away")


def list_partition_files(warehouse, month, table=CLEAN_TRIPS):
    return {
        file
        for file in warehouse.read(table).inputFiles()
        if f"trip_month={month}/" in file
    }


def test_merge_inserts_only_new_trips_and_is_idempotent(spark, warehouse):
    existing_rows = [
        make_row(tip=NAN, VendorID=None),
        make_row(tip=0.0),
        make_row(at=datetime(2003, 5, 1)),
    ]
    new_rows = [make_row(VendorID=0, tip=NAN), make_row(at=noon_plus(days=50))]
    batch = [
        *existing_rows,
        make_row(tip=-0.0),
        *new_rows,
        *new_rows,
        make_row(fare=-1.0),
    ]
    merge_rows(warehouse, existing_rows)
    for _ in range(2):
        assert merge_rows(warehouse, batch) == (
            9,
            1,
            {datetime(2003, 5, 1), NOON, noon_plus(days=50)},
        )
        assert_same_rows(
            warehouse.trips(), make_trips_df(spark, existing_rows + new_rows)
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 100], ids=["no hash fits", "stored hashes fit"]
)
def test_merge_deduplicates_batch_too_large_to_broadcast(
    spark, warehouse, monkeypatch, broadcast_bytes
):
    rows = [
        make_row(at=noon_plus(seconds=i), tip=NAN, VendorID=None) for i in range(40)
    ]
    merge_rows(warehouse, [*rows[:20], make_row(tip=0.0)])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    merge_rows(warehouse, [*rows[17:], make_row(tip=-0.0)] * 2)
    assert_same_rows(
        warehouse.trips(), make_trips_df(spark, [*rows, make_row(tip=0.0)])
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "during commit"]
)
def test_merge_retry_after_crash_creates_no_duplicates(spark, warehouse, committed):
    existing_rows = [make_row()]
    batch = [make_row(at=noon_plus(days=31)), make_row(at=noon_plus(days=32))]
    merge_rows(warehouse, existing_rows)
    warehouse.append(CLEAN_TRIPS_BY_MONTH, make_trips_df(spark, []), [FEBRUARY])
    version = warehouse.by_month(CLEAN_TRIPS)
    partition = month_partition(FEBRUARY)
    output_dir = (
        version.months[partition]
        if committed
        else f"{version.folder}/_temporary/0/task_1_m_0"
    )
    partial_output = make_trips_df(spark, batch[:1]).drop(*MONTH_KEY).toArrow()
    write_parquet(
        f"{urlparse(warehouse.location).path}/{output_dir}/{partition}/part-0.parquet",
        partial_output,
    )
    merge_rows(warehouse, batch)
    assert_same_rows(warehouse.trips(), make_trips_df(spark, existing_rows + batch))


def test_merge_deduplicates_against_table_with_narrower_types(warehouse):
    narrow_schema = CLEAN_TRIPS.schema.replace("bigint", "int").replace(
        "timestamp_ntz", "timestamp"
    )
    warehouse.sql(f"CREATE TABLE {CLEAN_TRIPS.name} ({narrow_schema}) USING PARQUET")
    merge_rows(warehouse, [make_row()])
    merge_rows(warehouse, [make_row(), make_row(zone=2)])
    assert_same_rows(
        warehouse.trips(),
        make_trips_df(warehouse.spark, [make_row(), make_row(zone=2)]),
    )


def test_upsert_changes_only_days_with_new_trips(warehouse):
    def merge_and_upsert(rows):
        changes = upsert_revenue_summary(warehouse, merge_rows(warehouse, rows).days)
        return dict(collect_tuples(changes, "trip_day", "change_kind"))

    merge_rows(warehouse, [make_row(at=noon_plus(days=i)) for i in range(3)])
    publish_kpis_from_stored_trips(warehouse, only=[tables.REVENUE_SUMMARY])
    batch = [
        make_row(at=noon_plus(days=1)),
        make_row(at=noon_plus(days=2), fare=15.0),
        make_row(at=noon_plus(days=3)),
    ]
    assert merge_and_upsert(batch) == {
        15: "unchanged",
        16: "unchanged",
        17: "updated",
        18: "inserted",
    }
    assert set(merge_and_upsert(batch).values()) == {"unchanged"}
    stored_fares = collect_tuples(
        warehouse.read(tables.REVENUE_SUMMARY), "trip_day", "avg_fare"
    )
    assert dict(stored_fares) == {15: 10.0, 16: 10.0, 17: 12.5, 18: 10.0}


def initialize_summaries(warehouse):
    warehouse.declare(tables.DEMAND_WINDOWS, tables.BUSY_SPELLS)
    summaries.update_all(warehouse)


def assert_summaries_match_trips(warehouse):
    trips = warehouse.all_trips()
    windows, sessions = (
        warehouse.read(t) for t in (tables.DEMAND_WINDOWS, tables.BUSY_SPELLS)
    )
    assert_same_rows(windows.drop(*HOUR_KEY), activity.demand_windows(trips))
    assert_same_rows(
        sessions.drop(*HOUR_KEY),
        activity.merge_sessions(activity.hourly_sessions(trips)),
    )
    assert_kpis_match_trips(warehouse)


def test_late_trip_at_month_boundary_does_not_rewrite_other_partitions(warehouse):
    pickups = [
        datetime(2025, 1, 31, 23, 50),
        datetime(2025, 2, 1, 0, 20),
        datetime(2025, 1, 31, 0),
    ]
    pickups += [datetime(2025, 2, 2, 0, 5), datetime(2025, 6, 15)]
    merge_rows(warehouse, [make_row(at=pickup) for pickup in pickups])
    initialize_summaries(warehouse)
    june_files = [
        list_partition_files(warehouse, 6, table) for table in tables.SUMMARY_TABLES
    ]

    warehouse = reopen_in_new_catalog(warehouse)
    merge_rows(warehouse, [make_row(at=datetime(2025, 2, 1, 0, 5))])
    summaries.update_all(warehouse)
    sessions = warehouse.read(tables.BUSY_SPELLS).drop(*HOUR_KEY)
    assert (1, pickups[0], pickups[1], 3, 36.0) in collect_tuples(sessions)
    assert_summaries_match_trips(warehouse)
    assert (
        all(june_files)
        and [
            list_partition_files(warehouse, 6, table) for table in tables.SUMMARY_TABLES
        ]
        == june_files
    )


def test_multi_month_session_merges_on_insert_and_splits_on_delete(spark, warehouse):
    session_rows = [
        make_row(at=noon_plus(minutes=15 * i), file_month=FEBRUARY)
        for i in range(96 * 100)
    ]
    connecting_row = session_rows.pop(96 * 30) | {"file_month": date(2025, 1, 1)}
    merge_rows(
        warehouse,
        [*session_rows, make_row(zone=2), make_row(zone=2, at=noon_plus(days=90))],
    )
    initialize_summaries(warehouse)

    merge_rows(warehouse, [connecting_row])
    summaries.update_all(warehouse)
    assert warehouse.read(tables.BUSY_SPELLS).count() == 3
    assert_summaries_match_trips(warehouse)

    invalid_records = make_records_df(spark, [make_row(fare=0.0)])
    backfill_reissued_files(
        warehouse, make_records_df(spark, [connecting_row]), invalid_records
    )
    summaries.update_all(warehouse)
    assert warehouse.read(tables.BUSY_SPELLS).count() == 4
    assert_summaries_match_trips(warehouse)


def test_hours_remain_stale_until_update_succeeds(warehouse, monkeypatch):
    merge_rows(warehouse, [make_row()])
    summaries.update_kpis(warehouse)
    merge_rows(warehouse, [make_row(at=noon_plus(days=1))])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Warehouse, "publish", lose_storage)
        summaries.update_kpis(warehouse)
    merge_rows(warehouse, [make_row(at=noon_plus(days=2))])
    summaries.update_kpis(warehouse)
    assert_kpis_match_trips(warehouse)


def test_full_refresh_invalidates_previous_totals(warehouse, tmp_path):
    merge_rows(warehouse, [make_row()])
    summaries.update_kpis(warehouse)
    write_parquet(tmp_path / "trips.parquet", [make_row(at=noon_plus(days=1))])
    refresh(warehouse, str(tmp_path))
    merge_rows(warehouse, [make_row(at=noon_plus(days=2))])
    summaries.update_kpis(warehouse)
    assert sorted(
        collect_tuples(warehouse.read(tables.REVENUE_SUMMARY), "trip_day")
    ) == [(16,), (17,)]


def test_merges_and_summaries_use_reporting_time_zone(warehouse, tmp_path):
    night_row = make_row(at=datetime(2025, 2, 1, 3))
    write_parquet(tmp_path / "trips.parquet", [night_row])
    refresh(warehouse, str(tmp_path), by_month=True, zone="America/Chicago")
    initialize_summaries(warehouse)
    merge_rows(warehouse, [night_row, night_row | {"tip_amount": 5.0}])
    summaries.update_all(warehouse)
    assert collect_tuples(warehouse.read(tables.TRIPS_PER_HOUR)) == [(2025, 1, 21, 2)]
    sessions = collect_tuples(
        warehouse.read(tables.BUSY_SPELLS), "spell_start", "total_trips"
    )
    assert sessions == [(datetime(2025, 1, 31, 21), 2)]


def test_backfill_rewrites_only_changed_partitions(spark, warehouse):
    cross_file_duplicate = make_row(zone=5)
    removed_row = make_row(zone=6)
    other_file_rows = [
        make_row(at=noon_plus(days=20), file_month=FEBRUARY),
        make_row(zone=5, file_month=FEBRUARY),
    ]
    original_rows = [
        *other_file_rows,
        cross_file_duplicate,
        removed_row,
        make_row(zone=7, at=datetime(2003, 1, 15)),
    ]
    reissued_rows = [make_row(zone=7), make_row(zone=8, at=datetime(2024, 12, 31))]
    merge_rows(warehouse, original_rows)
    summaries.update_kpis(warehouse)
    february_files = list_partition_files(warehouse, 2)

    for n_changed_months in (3, 0):
        versions = make_records_df(spark, original_rows), make_records_df(
            spark, reissued_rows
        )
        assert len(backfill_reissued_files(warehouse, *versions)) == n_changed_months
        summaries.update_all(warehouse)
        assert_same_rows(
            warehouse.trips(), make_trips_df(spark, other_file_rows + reissued_rows)
        )
    assert_kpis_match_trips(warehouse)
    assert february_files and list_partition_files(warehouse, 2) == february_files
    assert warehouse.sql("SHOW PARTITIONS taxi_trips_clean").count() == 3


def test_backfill_preserves_merged_and_reprocessed_trips(spark, warehouse, tmp_path):
    original_rows = [make_row(zone=1), make_row(zone=2, tip=NAN, to=None)]
    original_rows += [make_row(zone=3, fare=1.0), make_row(zone=4, fare=1.0)]
    write_parquet(tmp_path / "trips.parquet", original_rows)
    refresh(warehouse, str(tmp_path))
    refresh(warehouse, str(tmp_path), by_month=True)
    merge_rows(warehouse, [make_row(zone=5)])
    quarantine_rejects(warehouse, make_records_df(spark, original_rows))
    reprocess_quarantined(warehouse, CleaningRules(min_fare=0))

    reissued_rows = [
        make_row(zone=1),
        make_row(zone=3, fare=1.0),
        make_row(zone=6),
        make_row(zone=7, fare=1.0),
    ]
    backfill_reissued_files(
        warehouse,
        make_records_df(spark, original_rows),
        make_records_df(spark, reissued_rows),
    )
    assert sorted(collect_tuples(warehouse.trips(), "pickup_location_id")) == [
        (1,),
        (3,),
        (5,),
        (6,),
    ]


def test_quarantine_reprocessing_matches_full_refresh_with_relaxed_rules(
    spark, town, warehouse
):
    refresh(warehouse, table_path(town.folder, MONTHLY_FILES), upkeep.RELAXED_RULES)
    expected = (
        warehouse.trips().groupBy(*MONTH_KEY).agg(kpis.trip_count(), kpis.revenue())
    )
    actual = upkeep.quarantine_readmission(spark, town.folder)
    assert_same_rows(
        actual.select(*MONTH_KEY, "trips_after", "revenue_after"), expected
    )
    assert not actual.filter("trips_after > trips_before").isEmpty()


def test_archiving_moves_trips_preserves_kpis_and_routes_late_arrivals(
    spark, warehouse
):
    def read_day_offsets(table):
        pickups = collect_tuples(warehouse.read(table), "pickup_datetime")
        return sorted((pickup - NOON).days for (pickup,) in pickups)

    existing_rows = [
        make_row(at=noon_plus(days=offset)) for offset in (-9000, 0, 20, 30, 50, 80)
    ]
    merge_rows(warehouse, existing_rows)
    initialize_summaries(warehouse)
    march_files = list_partition_files(warehouse, 3)
    for cutoff in (date(2025, 2, 10), date(2025, 2, 10), date(2025, 1, 1)):
        archive_trips(warehouse, cutoff)
        assert read_day_offsets(tables.TRIP_ARCHIVE) == [-9000, 0, 20]
        assert read_day_offsets(CLEAN_TRIPS) == [30, 50, 80]
    archive_trips(warehouse, date(2025, 4, 1))
    assert (
        march_files
        and list_partition_files(warehouse, 3, tables.TRIP_ARCHIVE) == march_files
    )

    merge_rows(
        warehouse,
        [
            *existing_rows,
            make_row(at=noon_plus(days=1)),
            make_row(at=noon_plus(days=81)),
        ],
    )
    backfill_reissued_files(
        warehouse,
        make_records_df(spark, existing_rows),
        make_records_df(spark, existing_rows[2:-1]),
    )
    summaries.update_all(warehouse)
    assert (read_day_offsets(tables.TRIP_ARCHIVE), read_day_offsets(CLEAN_TRIPS)) == (
        [1, 20, 30, 50],
        [81],
    )
    assert_summaries_match_trips(warehouse)


def test_archiving_unpartitioned_table_recovers_from_failure_after_each_commit(
    spark, warehouse, monkeypatch
):
    trips = make_trips_df(spark, [make_row(), make_row(at=noon_plus(days=31))])
    original_commit = CommitLog.commit
    warehouse.write(CLEAN_TRIPS, trips)
    monkeypatch.setattr(
        CommitLog, "commit", lambda *args: original_commit(*args) or lose_storage()
    )
    for _ in range(3):
        with pytest.raises(OSError):
            archive_trips(warehouse, FEBRUARY)
        assert_same_rows(warehouse.all_trips(), trips)
    archive_trips(warehouse, FEBRUARY)
    assert warehouse.trips().count() == warehouse.read(tables.TRIP_ARCHIVE).count() == 1


def test_backfill_rejects_unpartitioned_table(spark, warehouse):
    warehouse.write(
        CLEAN_TRIPS, make_trips_df(spark, [make_row(), make_row(at=noon_plus(days=31))])
    )
    with pytest.raises(PartitionLayoutError):
        backfill_reissued_files(
            warehouse,
            make_records_df(spark, [make_row()]),
            make_records_df(spark, [make_row()]),
        )
    assert warehouse.trips().count() == 2


def test_compaction_merges_files_in_fragmented_partitions_and_preserves_trips(
    spark, warehouse
):
    rows = [
        make_row(at=noon_plus(days=31)),
        *(make_row(zone=zone, tip=NAN) for zone in (None, 1, 2, 3, 4)),
    ]
    for record in rows:
        warehouse.write(CLEAN_TRIPS_BY_MONTH, make_trips_df(spark, [record]), "append")
    february_files = list_partition_files(warehouse, 2)
    assert compact_trips(warehouse) == [date(2025, 1, 1)]
    assert (
        len(list_partition_files(warehouse, 1)),
        list_partition_files(warehouse, 2),
    ) == (1, february_files)
    assert_same_rows(warehouse.trips(), make_trips_df(spark, rows))
    assert compact_trips(warehouse) == []
    [unreferenced_dir] = find_unreferenced_dirs(warehouse)
    assert not any(
        urlparse(unreferenced_dir).path in file
        for file in warehouse.trips().inputFiles()
    )


@pytest.mark.parametrize("n_files", [1, 3])
def test_compaction_writes_large_sorted_files_from_small_sort_partitions(
    spark, warehouse, monkeypatch, n_files
):
    rows = [
        make_row(at=noon_plus(minutes=i), tip=NAN, VendorID=None) for i in range(1160)
    ]
    rows += [make_row(at=noon_plus(days=31, minutes=i)) for i in range(40)]
    for batch_index in range(7):
        warehouse.write(
            CLEAN_TRIPS_BY_MONTH, make_trips_df(spark, rows[batch_index::7]), "append"
        )
    partition_sizes = []
    original_arranged = catalog._arranged

    def record_partition_sizes(*args):
        sorted_trips = original_arranged(*args)
        partition_sizes.extend(
            Counter(sorted_trips.select(F.spark_partition_id()).collect()).values()
        )
        return sorted_trips

    monkeypatch.setattr(catalog, "_arranged", record_partition_sizes)
    monkeypatch.setattr(catalog, "SORT_ROWS", 100, raising=False)
    [(stored_bytes,)] = get_monthly_file_stats(warehouse).agg(F.sum("bytes")).collect()
    assert compact_trips(warehouse, stored_bytes // n_files + 1) == [
        date(2025, 1, 1),
        FEBRUARY,
    ]

    assert max(partition_sizes) <= 150
    assert (
        len(list_partition_files(warehouse, 1)),
        len(list_partition_files(warehouse, 2)),
    ) == (n_files, 1)
    files = (
        pq.ParquetFile(urlparse(uri).path)
        for uri in sorted(warehouse.trips().inputFiles())
    )
    pickups = [
        pickup
        for file in files
        for pickup in file.read()["pickup_datetime"].to_pylist()
    ]
    assert pickups == sorted(pickups)
    assert_same_rows(warehouse.trips(), make_trips_df(spark, rows))


def test_failed_compaction_causes_no_data_loss(spark, warehouse, monkeypatch):
    rows = [make_row(zone=zone) for zone in range(3)]
    for record in rows:
        merge_rows(warehouse, [record])
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Warehouse, "publish", lose_storage)
        compact_trips(warehouse)
    assert_same_rows(warehouse.trips(), make_trips_df(spark, rows))
    assert compact_trips(warehouse) == [date(2025, 1, 1)]
    assert_same_rows(warehouse.trips(), make_trips_df(spark, rows))


def test_compaction_query_preserves_monthly_trip_counts(spark, town):
    pickups = [trip.pickup_datetime for trip in town.feed_trips]
    monthly_stats = upkeep.trip_table_compaction(spark, town.folder).collect()
    trip_counts = {
        (month.trip_year, month.trip_month): month.total_trips
        for month in monthly_stats
    }
    assert trip_counts == Counter((pickup.year, pickup.month) for pickup in pickups)
    assert all(
        1 <= month.files_after <= min(month.files_before, 2) for month in monthly_stats
    )
    assert any(month.files_after < month.files_before for month in monthly_stats)
