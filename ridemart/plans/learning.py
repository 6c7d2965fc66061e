"""Models fitted to the clean trips. Predictive models train on trips before a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridemart.models import anomalies, duration, tips
from ridemart.models.forecast import forecast_zone_demand
from ridemart.models.holdout import split_at
from ridemart.models.tariffs import fit_tariffs
from ridemart.models.zone_types import cluster_zones
from ridemart.schema import DAY_KEY, TRIP_COLUMNS
from ridemart.sources.dataset import ZONES, load_table, load_trips
from ridemart.storage import new_scratch_path

TRAIN_TEST_CUTOFF = date(2025, 3, 1)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each tariff's base charge, price per mile and price per minute by least squares.

    A large ``rmse`` indicates a tariff that does not follow this linear pricing model.
    """
    return fit_tariffs(load_trips(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Train and save a trip duration model, then score the test set.

    Features are limited to distance and values known at pickup, so the model can provide an ETA.
    """
    train_df, test_df = split_at(load_trips(spark, data_dir), cutoff)
    model_path = new_scratch_path(spark, "duration-model")
    duration.train_duration_model(train_df, model_path)
    predictions = duration.predict_durations(test_df, model_path)
    return predictions.select(*TRIP_COLUMNS, "trip_duration_min", "predicted_minutes")


def card_tip_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Train and save a classifier for whether card riders tip, then score the test set.

    Features exclude the tip and total to avoid target leakage. ``tipped`` is the ground-truth
    label, included for evaluation.
    """
    train_df, test_df = split_at(
        tips.label_card_trips(load_trips(spark, data_dir)), cutoff
    )
    zones = load_table(spark, data_dir, ZONES)
    model_path = new_scratch_path(spark, "tip-model")
    tips.train_tip_model(train_df, zones, model_path)
    return tips.predict_tips(test_df, zones, model_path).select(
        *TRIP_COLUMNS, "tipped", "tip_probability"
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Forecast daily pickups per zone for four weeks from the cutoff, alongside the actuals.

    ``naive_trips`` is the seasonal naive baseline to beat: the last week before the cutoff,
    repeated.
    """
    return forecast_zone_demand(load_trips(spark, data_dir), cutoff)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile.

    ``peak_hour`` helps label a cluster, and ``centre_distance`` measures how representative a zone
    is of its cluster.
    """
    return cluster_zones(load_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score per trip from its distance, duration, fare and tip.

    A typical trip scores about 1.5, and scores above 5 warrant review. ``main_reason`` names the
    feature with the largest deviation.
    """
    return anomalies.score_by_own_norms(load_trips(spark, data_dir)).drop(
        *DAY_KEY, "trip_hour"
    )
