import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from operator import attrgetter

import pytest

from ridemart.operators import joins, routes, sketches
from ridemart.operators.clipping import clipped_fare_rates
from ridemart.operators.sampling import stratified_sample
from ridemart.plans import analytics, quality
from ridemart.schema import ROUTE_KEY, TRIP_COLUMNS
from tests.support import (
    assert_same_rows,
    group_by_key,
    noon_plus,
    make_records_df,
    make_row,
    make_trips_df,
    collect_tuples,
)
from tests.town import clean_rows, minutes_of, filter_valid_rows

get_pickup_zone = attrgetter("pickup_location_id")
get_route = attrgetter(*ROUTE_KEY)


def reference_sigma_clipping(trips, max_trims=10):
    for zone, zone_trips in group_by_key(trips, get_pickup_zone).items():
        rates, n_trims = [
            trip.fare_amount / trip.trip_distance for trip in zone_trips
        ], 0
        for _ in range(max_trims):
            mean, max_deviation = (
                statistics.fmean(rates),
                3 * statistics.pstdev(rates) + 1e-6,
            )
            inliers = [rate for rate in rates if abs(rate - mean) <= max_deviation]
            rates, n_trims = inliers, n_trims + (len(inliers) < len(rates))
        yield (
            zone,
            len(zone_trips),
            len(rates),
            n_trims,
            statistics.fmean(rates),
            min(rates),
            max(rates),
        )


def test_sigma_clipping_matches_reference_implementation(spark, town):
    actual = quality.fare_bound_clipping(spark, town.folder)
    assert_same_rows(actual, list(reference_sigma_clipping(town.trips)))


def test_sigma_clipping_stops_at_max_trims_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    fares = [10.0] * 30 + [12.0, 30.0, 150.0, 900.0]
    rows = [
        make_row(at=noon_plus(seconds=i), fare=fare, zone=None)
        for i, fare in enumerate(fares)
    ]
    rows += [
        make_row(at=noon_plus(seconds=i), fare=999.99, miles=0.3) for i in range(7)
    ]
    actual = clipped_fare_rates(make_trips_df(spark, rows), max_trims=3)
    assert_same_rows(
        actual, list(reference_sigma_clipping(clean_rows(rows), max_trims=3))
    )


@pytest.mark.parametrize("max_trims", [0, 5])
def test_zones_converging_at_different_iterations_are_reported_once(spark, max_trims):
    outliers = [10.0 + 0.01 * 5**power for power in range(8)]
    rows = [
        make_row(at=noon_plus(seconds=i), fare=fare, zone=zone)
        for zone, n_outliers in [(1, 0), (2, 3), (3, 4), (None, 8)]
        for i, fare in enumerate([10.0] * 30 + outliers[:n_outliers])
    ]
    actual = clipped_fare_rates(make_trips_df(spark, rows), max_trims=max_trims)
    assert_same_rows(
        actual, list(reference_sigma_clipping(clean_rows(rows), max_trims))
    )


def test_fare_equal_to_iqr_bound_is_not_an_outlier(spark):
    fares = [9.79, 9.8, *[10.1] * 4, *[10.3] * 4, 10.6, 10.61]
    rows = [
        make_row(at=noon_plus(seconds=i), fare=fare) for i, fare in enumerate(fares)
    ]
    actual = collect_tuples(
        routes.fare_outliers(make_trips_df(spark, rows * 2)), "fare_amount", "side"
    )
    assert sorted(actual) == [(9.79, "low"), (10.61, "high")]


def test_stratified_sample_meets_quota_for_each_zone(spark, town):
    sample = analytics.stratified_trip_sample(spark, town.folder)
    expected = [
        (zone, stratum_size, stratum_size / math.ceil(stratum_size / 100))
        for zone, stratum_size in Counter(map(get_pickup_zone, town.trips)).items()
        for _ in range(math.ceil(stratum_size / 100))
    ]
    assert_same_rows(
        collect_tuples(sample, "pickup_location_id", "stratum_trips", "weight"),
        expected,
    )


def test_stratified_sample_is_uniform_and_depends_on_seed_not_row_order(spark):
    def draw_sample(rows, seed):
        return sorted(
            collect_tuples(
                stratified_sample(make_trips_df(spark, rows), 10, seed), *TRIP_COLUMNS
            )
        )

    rows = [make_row(at=noon_plus(seconds=i)) for i in range(20_000)]
    sample = draw_sample(rows, seed=1)
    assert len(set(sample)) == 2000
    assert (
        sample
        == draw_sample(rows[::-1] + rows[:100], seed=1)
        != draw_sample(rows, seed=2)
    )
    for rank, (_, pickup, *_) in enumerate(sample):
        assert abs(
            (pickup - noon_plus(seconds=10 * rank)).total_seconds()
        ) < 2.5 * 10 * math.sqrt(2000)


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(spark, town):
    measures = {
        "trip_distance": lambda record: record["trip_distance"],
        "fare_amount": lambda record: record["fare_amount"],
        "trip_duration_min": minutes_of,
    }
    rows_by_month = group_by_key(town.rows, lambda record: record["file_month"])
    actual = collect_tuples(quality.approx_rule_quantiles(spark, town.folder))
    assert len(actual) == len(rows_by_month) * len(measures) * len(sketches.PERMILLES)
    for month, measure, permille, count, estimate in actual:
        values = map(measures[measure], rows_by_month[month])
        values = sorted(
            value for value in values if value is not None and math.isfinite(value)
        )
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.0005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_quantile_sketch_handles_large_input_and_skips_null_and_nan_columns(spark):
    count = 1_000_003
    records = spark.range(count, numPartitions=300).selectExpr(
        "DATE '2025-01-01' AS file_month",
        f"double(id * 7919 % {count} + 1) AS trip_distance",
        "double('nan') AS fare_amount",
        "double(NULL) AS trip_duration_min",
    )
    actual = collect_tuples(
        sketches.estimate_rule_quantiles(records), "measure", "value_count", "estimate"
    )
    assert actual == [
        (
            "trip_distance",
            count,
            pytest.approx(count * permille / 1000, abs=0.0005 * count),
        )
        for permille in sketches.PERMILLES
    ]


def test_distinct_routes_are_estimated_per_day_per_month_and_overall(spark, town):
    routes_by_period = {}
    for trip in filter_valid_rows(town.rows):
        day = trip.pickup_datetime.date().isoformat()
        if None not in get_route(trip):
            for period in (("day", day), ("month", day[:7]), ("all", "all")):
                routes_by_period.setdefault(period, []).append(get_route(trip))
    actual = collect_tuples(analytics.approx_distinct_routes(spark, town.folder))
    assert {(grain, period): metrics for grain, period, *metrics in actual} == {
        period: [
            len(period_routes),
            pytest.approx(len(set(period_routes)), rel=0.05, abs=2),
        ]
        for period, period_routes in routes_by_period.items()
    }


def test_frequent_routes_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(4)
    counts = Counter({(-1, 2**62): 9000, **{(0, i): 10 * i for i in range(1, 16)}})
    counts.update((i, i) for i in range(1, 30_000))
    rows = [
        make_row(zone=origin, to=destination)
        for origin, destination in counts.elements()
    ]
    rows += [make_row(zone=None), make_row(fare=0.0)] * 500
    rng.shuffle(rows)
    actual = collect_tuples(
        sketches.estimate_frequent_routes(make_records_df(spark, rows))
    )
    total = counts.total()
    estimates = {
        (origin, destination): count for origin, destination, count, _ in actual
    }
    assert {total_rows for *_, total_rows in actual} == {total}
    assert set(estimates) >= {
        route for route, count in counts.items() if count > 0.002 * total
    }
    for route, estimate in estimates.items():
        assert counts[route] >= 0.001 * total >= abs(estimate - counts[route])
    assert sketches.estimate_frequent_routes(make_records_df(spark, [])).isEmpty()
