import math
from datetime import datetime

import pytest

from ridemart.operators import cleaning
from ridemart.rules import CleaningRules
from ridemart.schema import TRIP_COLUMNS
from ridemart.sources.conform import conform
from ridemart.sources.dataset import load_trips
from tests.support import (
    INF,
    NAN,
    to_spark_df,
    to_legacy_export,
    assert_same_rows,
    noon_plus,
    make_records_df,
    make_row,
    make_trips_df,
    collect_tuples,
    replace_arrow_column,
)

CASES = [
    (make_row(miles=0.1, fare=2.5, seconds=60), ""),
    (make_row(miles=200.0, fare=1000.0, seconds=18_000), ""),
    (make_row(at=noon_plus(milliseconds=900), seconds=59.2), ""),
    (make_row(at=datetime(2025, 3, 9, 1, 59), seconds=3660), ""),
    (
        make_row(
            at=datetime(2003, 1, 1),
            total=-5.0,
            tip=None,
            payment_type=None,
            VendorID=None,
        ),
        "",
    ),
    (make_row(total=INF), ""),
    (make_row(tpep_pickup_datetime=None), "missing"),
    (make_row(tpep_dropoff_datetime=None), "missing"),
    (make_row(miles=None), "missing"),
    (make_row(fare=NAN), "missing"),
    (make_row(total=NAN), "missing"),
    (make_row(miles=0.0999), "distance"),
    (make_row(miles=200.01), "distance"),
    (make_row(miles=INF), "distance"),
    (make_row(fare=2.49), "fare"),
    (make_row(fare=1000.01), "fare"),
    (make_row(seconds=59), "duration"),
    (make_row(seconds=18_001), "duration"),
    (make_row(seconds=-600), "duration"),
    (
        make_row(total=None, miles=0.0, fare=-3.0, seconds=0),
        "missing,distance,fare,duration",
    ),
    (make_row(miles=NAN, seconds=0), "missing,duration"),
]


@pytest.fixture(scope="module")
def cases(spark):
    """Return two copies of each test case, using the case index as the pickup zone ID."""
    rows = [record | {"PULocationID": i} for i, (record, _) in enumerate(CASES)]
    return make_records_df(spark, rows * 2)


def test_cleaning_bounds_are_inclusive(cases):
    valid_ids = collect_tuples(cleaning.clean_trips(cases), "pickup_location_id")
    assert sorted(valid_ids) == [
        (i,) for i, (_, violations) in enumerate(CASES) if not violations
    ]


def test_rejected_records_keep_duplicates_and_list_all_violations(cases):
    actual = collect_tuples(
        cleaning.rejected_records(cases), "pickup_location_id", "reason", "broken_rules"
    )
    expected = [
        (i, violations.split(",")[0], violations)
        for i, (_, violations) in enumerate(CASES)
        if violations
    ]
    assert_same_rows(actual, expected * 2)


def test_funnel_counts_each_row_at_first_failing_stage(cases):
    assert collect_tuples(cleaning.cleaning_funnel(cases)) == [
        (1, "missing", 42, 14, 28),
        (2, "distance", 28, 6, 22),
        (3, "fare", 22, 4, 18),
        (4, "duration", 18, 6, 12),
        (5, "duplicate", 12, 6, 6),
    ]


def test_rule_set_comparison_matches_individual_funnels(cases):
    rule_sets = {
        "open": CleaningRules(None, NAN, None, None, NAN, None),
        "swapped": CleaningRules(min_fare=50.0, max_fare=5.0),
        "one value": CleaningRules(2.0, 2.0, 10.0, 10.0, 10.0, 10.0),
    }
    actual = {
        name: metrics
        for name, *metrics in collect_tuples(
            cleaning.compare_rule_sets(cases, rule_sets)
        )
    }
    for name, rules in rule_sets.items():
        funnel = cleaning.cleaning_funnel(cases, rules).collect()
        assert actual[name][:6] == [
            *(stage.rows_removed for stage in funnel),
            funnel[-1].rows_out,
        ]
    assert (actual["open"][6], actual["swapped"][6]) == (INF, 0.0)


def test_empty_input_returns_one_row_per_stage_and_rule_set(spark):
    empty_df = make_records_df(spark, [])
    assert (
        collect_tuples(cleaning.cleaning_funnel(empty_df), "rows_in", "rows_out")
        == [(0, 0)] * 5
    )
    comparison_df = cleaning.compare_rule_sets(empty_df, {"standard": CleaningRules()})
    assert collect_tuples(comparison_df) == [("standard", 0, 0, 0, 0, 0, 0, 0.0)]
    assert cleaning.compare_rule_sets(empty_df, {}).isEmpty()


def test_deduplicates_on_retained_columns_only(spark):
    rows = [
        *(make_row(zone=1, extra=extra) for extra in (0.5, 1.0)),
        *(make_row(zone=2, tip=tip) for tip in (-0.0, 0.0)),
        *[make_row(zone=3, tip=NAN, VendorID=None)] * 2,
        *(make_row(zone=4, at=noon_plus(microseconds=offset)) for offset in (0, 1)),
    ]
    actual = collect_tuples(
        make_trips_df(spark, rows), "pickup_location_id", "tip_amount"
    )
    assert sorted(zone for zone, _ in actual) == [1, 2, 3, 4, 4]
    assert math.copysign(1, dict(actual)[2]) == 1


def test_unparseable_timestamp_is_rejected_for_duration_not_as_missing(spark):
    table = replace_arrow_column(
        to_legacy_export([make_row(), make_row()]),
        "tpep_pickup_datetime",
        ["soon", None],
    )
    rejected_df = cleaning.rejected_records(conform(to_spark_df(spark, table)))
    assert collect_tuples(rejected_df, "broken_rules") == [("duration",), ("missing",)]


def test_cleaned_trips_match_python_reference(spark, town):
    trips_df = load_trips(spark, town.folder)
    assert_same_rows(
        collect_tuples(trips_df, *TRIP_COLUMNS, "trip_duration_min"), town.trips
    )
