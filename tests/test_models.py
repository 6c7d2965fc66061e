import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from operator import attrgetter

import numpy as np
import pytest

from ridemart.models import anomalies, tariffs, zone_types
from ridemart.models.forecast import forecast_zone_demand
from ridemart.plans import learning
from ridemart.sources.dataset import load_trips
from ridemart.storage import materialize
from tests.support import (
    group_by_key,
    noon_plus,
    make_row,
    make_trips_df,
    collect_tuples,
    write_parquet,
)
from tests.town import BASE_FARE, PER_MILE, PER_MINUTE

MARCH = datetime(2025, 3, 1)


def columns(df, *names):
    return map(np.array, zip(*collect_tuples(df, *names), strict=True))


def test_tariff_fit_matches_least_squares_and_recovers_rates(spark, town):
    actual = {
        rate_code: fit
        for rate_code, *fit in collect_tuples(
            learning.fare_tariff_fit(spark, town.folder)
        )
    }
    assert actual[1][1:4] == pytest.approx([BASE_FARE, PER_MILE, PER_MINUTE], abs=0.1)
    for rate_code, trips in group_by_key(
        town.trips, attrgetter("rate_code_id")
    ).items():
        design_matrix = np.array(
            [(1, trip.trip_distance, trip.minutes) for trip in trips]
        )
        coefficients, [rss], *_ = np.linalg.lstsq(
            design_matrix, [trip.fare_amount for trip in trips]
        )
        expected = pytest.approx(
            [len(trips), *coefficients, math.sqrt(rss / len(trips))], rel=1e-7
        )
        assert actual.get(rate_code) == (expected if len(trips) >= 30 else None)


def test_flat_tariff_has_zero_slopes_and_rank_deficient_fit_is_null(spark):
    flat_fare = [
        make_row(miles=1.0 + i, seconds=60 + i * i, fare=70.0) for i in range(30)
    ]
    collinear = [
        make_row(miles=0.3 * i, seconds=60 * i, RatecodeID=2) for i in range(1, 31)
    ]
    fixed_distance = [
        make_row(miles=0.7, seconds=60 * i, RatecodeID=3) for i in range(1, 31)
    ]
    assert sorted(
        collect_tuples(
            tariffs.fit_tariffs(
                make_trips_df(spark, flat_fare + collinear + fixed_distance)
            )
        )
    ) == [
        (1, 30, 70.0, 0.0, 0.0, 0.0),
        (2, 30, None, None, None, None),
        (3, 30, None, None, None, None),
    ]


def test_duration_model_beats_average_pace_baseline_on_holdout(spark, town):
    scored_df = learning.trip_duration_model(spark, town.folder)
    miles, actual, predicted = columns(
        scored_df, "trip_distance", *scored_df.columns[-2:]
    )
    train_trips = [trip for trip in town.trips if trip.pickup_datetime < MARCH]
    minutes_per_mile = sum(trip.minutes for trip in train_trips) / sum(
        trip.trip_distance for trip in train_trips
    )
    assert len(actual) == len(town.trips) - len(train_trips)
    assert 1 <= predicted.min() and predicted.max() <= 300
    assert (
        np.abs(predicted - actual).mean()
        < 0.6 * np.abs(minutes_per_mile * miles - actual).mean()
    )


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(spark, town):
    scored_df = learning.card_tip_model(spark, town.folder)
    tipped, probabilities = columns(scored_df, "tipped", "tip_probability")
    tips = [
        t.tip_amount
        for t in town.trips
        if t.payment_type == 1 and t.pickup_datetime >= MARCH
    ]
    assert Counter(tipped) == Counter(tip > 0 for tip in tips if tip is not None)
    roc_auc = (
        1 + np.sign(probabilities[tipped, None] - probabilities[~tipped]).mean()
    ) / 2
    assert roc_auc > 0.75
    assert abs(probabilities.mean() - tipped.mean()) < 0.06


def test_holdout_trips_do_not_leak_into_training(spark, town, tmp_path):
    rows = [
        make_row(at=MARCH, seconds=9000, tip=5.0, zone=zone) for zone in (None, 1, 999)
    ]
    write_parquet(tmp_path / "raw_trips.parquet", rows)
    (tmp_path / "taxi_zones.parquet").symlink_to(f"{town.folder}/taxi_zones.parquet")
    [minutes] = columns(
        learning.trip_duration_model(spark, str(tmp_path)), "predicted_minutes"
    )
    [probabilities] = columns(
        learning.card_tip_model(spark, str(tmp_path)), "tip_probability"
    )
    assert [*minutes, *probabilities] == pytest.approx([10] * 3 + [0.5] * 3)


def test_forecast_beats_seasonal_naive_baseline(spark, town):
    counts = Counter(
        (t.pickup_location_id, t.pickup_datetime.date()) for t in town.trips
    )
    zones = {zone for zone, day in counts if zone is not None and day < MARCH.date()}
    forecast_df = learning.zone_demand_forecast(spark, town.folder)
    assert sorted(collect_tuples(forecast_df.drop("predicted_trips"))) == [
        (
            zone,
            day,
            counts[zone, day],
            counts[zone, date(2025, 2, 22 + (day.day - 1) % 7)],
        )
        for zone in sorted(zones)
        for day in (MARCH.date() + timedelta(i) for i in range(28))
    ]
    actual, naive, predicted = columns(
        forecast_df, "actual_trips", "naive_trips", "predicted_trips"
    )
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).mean() < np.abs(naive - actual).mean()
    assert np.square(predicted - actual).mean() < np.square(naive - actual).mean()


def test_forecast_ignores_trips_outside_training_window(spark):
    history_rows = [make_row(at=MARCH - timedelta(days=i + 1)) for i in range(28)]
    out_of_window_rows = [
        make_row(at=datetime(year, 3, 4, hour))
        for year in (2003, 2025)
        for hour in range(24)
    ]
    forecast_df = forecast_zone_demand(
        make_trips_df(spark, history_rows + out_of_window_rows), MARCH.date()
    )
    [predicted] = columns(forecast_df, "predicted_trips")
    assert predicted == pytest.approx([1.0] * 28)


def test_each_zone_is_assigned_to_nearest_centroid(spark, town):
    hourly_counts = {
        zone: np.bincount(
            [trip.pickup_datetime.hour for trip in zone_trips], minlength=24
        )
        for zone, zone_trips in group_by_key(
            town.trips, attrgetter("pickup_location_id")
        ).items()
        if zone is not None and len(zone_trips) >= 20
    }
    profiles = {zone: counts / counts.sum() for zone, counts in hourly_counts.items()}
    actual = collect_tuples(learning.zone_profile_clusters(spark, town.folder))
    cluster_by_zone = {zone: cluster for zone, _, _, cluster, _ in actual}
    members = group_by_key(hourly_counts, cluster_by_zone.get)
    centroids = {
        key: np.mean([profiles[zone] for zone in zones], axis=0)
        for key, zones in members.items()
    }
    assert len(actual) == len(hourly_counts) and len(centroids) == 4
    for zone, trip_count, peak_hour, cluster, distance in actual:
        distances = {
            key: np.linalg.norm(profiles[zone] - centroid)
            for key, centroid in centroids.items()
        }
        assert (trip_count, peak_hour) == (
            hourly_counts[zone].sum(),
            hourly_counts[zone].argmax(),
        )
        assert cluster == min(members[cluster]) == min(distances, key=distances.get)
        assert distance == pytest.approx(distances[cluster])


def test_cluster_count_does_not_exceed_distinct_hourly_profiles(spark):
    rows = [make_row(at=noon_plus(hours=zone % 2), zone=zone) for zone in range(6)]
    clusters_df = zone_types.cluster_zones(make_trips_df(spark, rows), min_trips=1)
    assert sorted(collect_tuples(clusters_df)) == [
        (zone, 1, 12 + zone % 2, zone % 2, 0.0) for zone in range(6)
    ]


def test_every_trip_has_finite_anomaly_score(spark, town):
    [scores] = columns(
        learning.trip_anomaly_scores(spark, town.folder), "anomaly_score"
    )
    assert len(scores) == len(town.trips)
    assert np.isfinite(scores).all() and np.median(scores) < 2


def test_only_injected_anomalies_are_flagged_with_correct_reason(spark, town):
    def make_metered_row(trip_id, miles=2.0, seconds=660, markup=1.0, tip=2.5):
        fare = round(
            (BASE_FARE + PER_MILE * miles + PER_MINUTE * seconds / 60) * markup, 2
        )
        return make_row(
            seconds=seconds, miles=miles, fare=fare, tip=tip, passenger_count=trip_id
        )

    rng = random.Random(8)
    anomalous_rows = [
        make_metered_row(0, miles=9.0, seconds=2970),
        make_metered_row(1, seconds=3600),
        make_metered_row(2, markup=6.0),
    ]
    anomalous_rows.append(make_metered_row(3, tip=90.0))
    normal_rows = [
        make_metered_row(i, miles=rng.uniform(1.8, 2.2)) for i in range(4, 50)
    ]
    baselines_df = materialize(anomalies.fit_baselines(load_trips(spark, town.folder)))
    scored_df = anomalies.score_trips(
        make_trips_df(spark, anomalous_rows + normal_rows), baselines_df
    )
    flagged = collect_tuples(
        scored_df.filter("anomaly_score > 5"), "passenger_count", "main_reason"
    )
    assert sorted(flagged) == list(enumerate(["distance", "duration", "fare", "tip"]))


def test_distance_anomaly_is_flagged_on_route_with_two_trips(spark):
    rng = random.Random(9)
    rows = [
        make_row(at=noon_plus(minutes=i), to=i, miles=rng.uniform(1.5, 2.5))
        for i in range(40)
    ]
    rows += [make_row(to=0, miles=30.0, seconds=9000), make_row(zone=77, to=78)]
    scored_df = anomalies.score_by_own_norms(make_trips_df(spark, rows))
    flagged = collect_tuples(
        scored_df.filter("anomaly_score > 5"), "trip_distance", "main_reason"
    )
    assert flagged == [(30.0, "distance")]
    assert scored_df.dropna(
        subset=[f"{feature.name}_z" for feature in anomalies.ANOMALY_FEATURES]
    ).count() == len(rows)
