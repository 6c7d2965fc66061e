import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ridemart.streaming.feed import read_feed
from ridemart.streaming.ingest import ingest_trips
from ridemart.streaming.quality import monitor_quality
from ridemart.streaming.reversals import match_reversals, read_matches
from ridemart.streaming.routing import read_routed_records, route_by_delay
from ridemart.warehouse.summaries import update_busy_spells, update_kpis
from ridemart.warehouse.tables import BUSY_SPELLS, FEED_QUALITY
from tests.support import (
    ARRIVAL_SCHEMA,
    NAN,
    NOON,
    assert_kpis_match_trips,
    assert_same_rows,
    noon_plus,
    make_row,
    make_trips_df,
    collect_tuples,
    write_parquet,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write any given rows to a new inbox file, then run a streaming job on all available input."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_job(build_job, *rows):
        if rows:
            write_parquet(
                inbox / f"{len(list(inbox.iterdir()))}.parquet", rows, ARRIVAL_SCHEMA
            )
        build_job(read_feed(spark, str(inbox))).run(str(tmp_path / "progress"))

    return run_job


def test_ingest_is_exactly_once_despite_clock_skew_and_late_arrivals(
    spark, warehouse, deliver
):
    def build_job(feed):
        return ingest_trips(feed, warehouse)

    initial_rows = [make_row(tip=NAN, zone=None), make_row(at=datetime(2041, 1, 1))]
    old_row = make_row(at=datetime(2003, 1, 1))
    deliver(build_job, make_row(fare=0.0))
    assert warehouse.trips().isEmpty()
    deliver(build_job, *initial_rows)
    deliver(build_job, old_row, initial_rows[0] | {"received_at": noon_plus(days=900)})
    assert_same_rows(warehouse.trips(), make_trips_df(spark, [*initial_rows, old_row]))


def test_file_with_old_modification_time_is_ingested(warehouse, tmp_path, deliver):
    deliver(lambda feed: ingest_trips(feed, warehouse), make_row())
    write_parquet(
        tmp_path / "inbox" / "restored.parquet", [make_row(zone=2)], ARRIVAL_SCHEMA
    )
    os.utime(tmp_path / "inbox" / "restored.parquet", (10**9, 10**9))
    deliver(lambda feed: ingest_trips(feed, warehouse))
    assert warehouse.trips().count() == 2


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, warehouse, tmp_path
):
    write_parquet(tmp_path / "inbox" / "first.parquet", [make_row()], ARRIVAL_SCHEMA)
    write_parquet(
        tmp_path / "second.parquet", [make_row(), make_row(zone=2)], ARRIVAL_SCHEMA
    )
    job = ingest_trips(
        read_feed(spark, str(tmp_path / "inbox")), warehouse, update_kpis
    )
    query = job.start(str(tmp_path / "progress"), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert warehouse.trips().count() == 1
        (tmp_path / "inbox" / "second.parquet").hardlink_to(tmp_path / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.trips().count() == 2
    assert_kpis_match_trips(warehouse)


def test_partially_failed_batch_is_replayed_without_duplicates(warehouse, deliver):
    def simulate_crash(_warehouse):
        raise OSError("power cut")

    deliver(lambda feed: ingest_trips(feed, warehouse, update_kpis), make_row())
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            lambda feed: ingest_trips(feed, warehouse, simulate_crash),
            make_row(at=noon_plus(days=1)),
        )
    assert warehouse.trips().count() == 2
    deliver(lambda feed: ingest_trips(feed, warehouse, update_kpis))
    assert warehouse.trips().count() == 2
    assert_kpis_match_trips(warehouse)


def test_late_trip_merges_two_published_sessions(warehouse, deliver):
    def build_job(feed):
        return ingest_trips(feed, warehouse, update_busy_spells)

    def read_sessions():
        return sorted(
            collect_tuples(warehouse.read(BUSY_SPELLS), "spell_start", "total_trips")
        )

    pickup_after_gap = noon_plus(minutes=45, microseconds=1)
    deliver(
        build_job,
        make_row(),
        make_row(at=noon_plus(minutes=30)),
        make_row(at=pickup_after_gap),
        make_row(zone=None),
    )
    assert read_sessions() == [
        (NOON, 1),
        (noon_plus(minutes=30), 1),
        (pickup_after_gap, 1),
    ]
    deliver(build_job, make_row(at=noon_plus(minutes=15)))
    assert read_sessions() == [(NOON, 3), (pickup_after_gap, 1)]


def test_quality_metrics_are_published_per_batch_and_include_late_rows(
    warehouse, deliver
):
    def build_job(feed):
        return monitor_quality(feed, warehouse)

    def read_metrics():
        published = warehouse.read(FEED_QUALITY)
        return sorted(
            collect_tuples(published, "hour_start", "rows_received", "reject_share")
        )

    deliver(build_job, make_row(), make_row(received_at=noon_plus(days=9), miles=0.0))
    assert read_metrics() == [(NOON, 1, 0.0), (noon_plus(days=9), 1, 1.0)]
    deliver(build_job, make_row(), make_row(fare=NAN), make_row(fare=1.0))
    assert read_metrics() == [(NOON, 4, 0.5), (noon_plus(days=9), 1, 1.0)]


def test_each_row_is_routed_to_its_delay_partition_exactly_once(
    spark, tmp_path, deliver
):
    def build_job(feed):
        return route_by_delay(feed, str(tmp_path / "lanes"))

    def make_delayed_row(zone, **delay):
        return make_row(zone=zone, seconds=0, received_at=NOON + timedelta(**delay))

    deliver(
        build_job,
        make_delayed_row(1),
        make_delayed_row(2, hours=24),
        make_delayed_row(3, hours=24, microseconds=1),
    )
    deliver(build_job)
    deliver(
        build_job,
        make_delayed_row(4, microseconds=-1),
        make_row(zone=5, tpep_dropoff_datetime=None),
    )
    actual = collect_tuples(
        read_routed_records(spark, str(tmp_path / "lanes")), "PULocationID", "lane"
    )
    assert [lane for _, lane in sorted(actual)] == ["on_time"] * 2 + [
        "late",
        "future",
        "undated",
    ]
    assert len(list((tmp_path / "lanes").glob("lane=*"))) == 4


def make_charge(zone, total=12.0, **offset):
    return make_row(
        zone=zone, VendorID=None, total=total, received_at=noon_plus(**offset)
    )


def make_reversal(zone, total=-12.0, **offset):
    return make_charge(zone, total, **offset) | {
        "fare_amount": -10.0,
        "payment_type": 4,
    }


def test_reversals_match_across_batches_in_either_order_within_time_limit(
    warehouse, deliver
):
    def build_job(feed):
        return match_reversals(feed, warehouse)

    deliver(
        build_job,
        make_charge(1),
        make_charge(1),
        make_charge(1, minutes=1),
        make_reversal(2),
        make_charge(3),
        make_charge(4, 0.0),
    )
    deliver(build_job, make_reversal(4, 0.0, hours=1), make_charge(9, hours=71))
    deliver(
        build_job,
        make_reversal(1, hours=72),
        make_charge(2, hours=72),
        make_reversal(3, hours=72, seconds=0.5),
    )
    actual = collect_tuples(
        read_matches(warehouse), "pickup_location_id", "charged_at", "reversed_at"
    )
    assert sorted(actual) == [
        (1, NOON, noon_plus(hours=72)),
        (1, noon_plus(minutes=1), noon_plus(hours=72)),
        (2, noon_plus(hours=72), NOON),
        (4, NOON, noon_plus(hours=1)),
    ]


FEED_ROWS = [
    make_charge(1),
    make_reversal(1, hours=2),
    make_charge(2, hours=40),
    make_charge(3, days=16 * 366),
]


@pytest.mark.parametrize(
    "batches",
    [[[0, 1, 2, 3]], [[3], [2], [1], [0]], [[0, 3], [2], [1], [0, 1]]],
    ids=["one batch", "reverse order", "after a row of 2041, and sent again"],
)
def test_reversal_matches_are_independent_of_batch_boundaries_and_order(
    warehouse, deliver, batches
):
    for batch in batches:
        deliver(
            lambda feed: match_reversals(feed, warehouse),
            *(FEED_ROWS[i] for i in batch),
        )
    actual = collect_tuples(
        read_matches(warehouse), "pickup_location_id", "charged_at", "reversed_at"
    )
    assert actual == [(1, NOON, noon_plus(hours=2))]
