import random
from datetime import date, timedelta

from ridemart.operators import audits, profiling
from ridemart.operators.near_duplicates import MATCH_COLUMNS, cluster_near_duplicates
from ridemart.operators.reversals import net_of_reversals
from ridemart.plans import quality
from tests.support import (
    INF,
    NAN,
    to_legacy_export,
    assert_same_rows,
    group_by_key,
    noon_plus,
    make_records_df,
    make_row,
    collect_tuples,
    replace_arrow_column,
    write_parquet,
)
from tests.town import clean_rows


def reference_duplicate_clusters(trips):
    def is_within_tolerance(a, b):
        deltas = (
            a.pickup_datetime - b.pickup_datetime,
            a.dropoff_datetime - b.dropoff_datetime,
        )
        return max(map(abs, deltas)) <= timedelta(seconds=10)

    trips_by_key = group_by_key(
        trips, lambda trip: tuple(getattr(trip, name) for name in MATCH_COLUMNS)
    )
    for match_key, unvisited in trips_by_key.items():
        while unvisited:
            cluster = [unvisited.pop()]
            for member in cluster:
                cluster += [
                    trip for trip in unvisited if is_within_tolerance(trip, member)
                ]
                unvisited = [
                    trip for trip in unvisited if not is_within_tolerance(trip, member)
                ]
            if len(cluster) > 1:
                pickup_times = [trip.pickup_datetime for trip in cluster]
                excess_amount = sum(sorted(trip.total_amount for trip in cluster)[:-1])
                yield (
                    *match_key,
                    min(pickup_times),
                    max(pickup_times),
                    len(cluster),
                    excess_amount,
                )


def test_near_duplicate_clusters_match_reference(spark, town):
    clusters_df = quality.near_duplicate_clusters(spark, town.folder)
    assert_same_rows(clusters_df, list(reference_duplicate_clusters(town.trips)))


def test_near_duplicate_clustering_handles_dense_groups_and_transitive_chains(spark):
    rng = random.Random(3)

    def jitter():
        return rng.randrange(70) + rng.choice([0, 0, 1e-6, 0.5])

    rows = [
        make_row(
            at=noon_plus(seconds=265 + jitter()),
            seconds=600 + jitter(),
            zone=zone,
            total=i - 2.0,
        )
        for zone in (None, *range(150))
        for i in range(12)
    ]
    rows += [make_row(at=noon_plus(seconds=10 * step), to=7) for step in range(200)]
    rows += [
        make_row(at=noon_plus(seconds=10.000001 * step), to=8) for step in range(200)
    ]
    rows += [make_row(total=total, to=9) for total in (INF, 1.0, 2.0)]
    rows += [make_row(total=total, to=10) for total in (1e18, 1.0, 2.0)]
    clusters_df = cluster_near_duplicates(make_records_df(spark, rows * 2))
    assert_same_rows(clusters_df, list(reference_duplicate_clusters(clean_rows(rows))))


def test_duplicate_groups_count_distinct_files_across_many_months(spark):
    months = [date(2010 + i // 12, i % 12 + 1, 1) for i in range(130)]
    rows = [make_row(zone=1, file_month=month) for month in months * 2]
    rows += [make_row(zone=2, file_month=months[i]) for i in (0, 64, 64, 128)] + [
        make_row(zone=3)
    ]
    duplicates_df = audits.find_duplicate_groups(make_records_df(spark, rows))
    assert sorted(collect_tuples(duplicates_df, "copies", "files", "last_file")) == [
        (4, 3, months[128]),
        (260, 130, months[129]),
    ]


def test_reversal_cancels_at_most_one_trip(spark):
    def make_reversal(zone, payment_type):
        return make_row(
            zone=zone, VendorID=None, fare=-10.0, total=-12.0, payment_type=payment_type
        )

    rows = [
        make_row(zone=1, VendorID=None, passenger_count=count) for count in (1, 2, 3)
    ]
    rows += [make_row(zone=2, VendorID=None), make_row(zone=3)]
    rows += [
        make_reversal(1, 4),
        make_reversal(1, 4),
        make_reversal(2, 3),
        make_reversal(2, 4),
        make_reversal(3, 4),
    ]
    assert collect_tuples(net_of_reversals(make_records_df(spark, rows))) == [
        (2025, 1, 5, 2, 60.0, 36.0)
    ]


def test_schema_drift_report_counts_values_lost_on_load(spark, tmp_path):
    export = to_legacy_export([make_row()] * 4)
    export = replace_arrow_column(export, "passenger_count", [1.5, NAN, 1e30, None])
    export = replace_arrow_column(
        export, "tpep_pickup_datetime", ["2024-09-01T08:00:00", "", "?", "?"]
    )
    export = export.append_column("odd.`name`", [["a", "", None, None]])
    write_parquet(tmp_path / "export_trips.parquet", export)
    write_parquet(
        tmp_path / "raw_trips.parquet", [make_row(tip=NAN), make_row(tip=None)]
    )
    report_rows = collect_tuples(quality.schema_drift_report(spark, str(tmp_path)))
    assert len(report_rows) == 20 + 21
    assert set(report_rows) >= {
        ("raw_trips", "tip_amount", "ok", "double", 1, 0),
        ("raw_trips", "file_month", "extra", "date", 2, 2),
        ("export_trips", "VendorID", "missing", None, 0, 0),
        ("export_trips", "vendorid", "extra", "bigint", 4, 4),
        ("export_trips", "odd.`name`", "extra", "string", 2, 2),
        ("export_trips", "payment_type", "retyped", "int", 4, 0),
        ("export_trips", "passenger_count", "retyped", "double", 3, 2),
        ("export_trips", "tpep_pickup_datetime", "retyped", "string", 4, 3),
    }


def test_profile_min_and_max_are_null_without_finite_values(spark):
    records_df = make_records_df(
        spark, [make_row(tip=tip) for tip in (NAN, INF, -INF, None)]
    )
    profile_df = profiling.profile_columns(
        records_df.select("file_month", "tip_amount"), "file_month"
    )
    assert collect_tuples(profile_df) == [
        (date(2025, 1, 1), "tip_amount", "double", 4, 1, 1, None, None)
    ]
