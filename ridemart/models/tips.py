"""Binary classifier that predicts whether a rider paying by card will tip.

All features are categorical, so trips are pre-aggregated by feature combination and the logistic
regression uses the counts as sample weights. The input trips are scanned only once.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.operators.joins import with_zone_column
from ridemart.operators.revenue import CARD
from ridemart.session import create_local_dataframe
from ridemart.storage import materialize

# To avoid target leakage, do not use the tip or the total amount, which includes it.
_FEATURES = {
    "district": "pickup_district",
    "vendor": "vendor_id",
    "tariff": "rate_code_id",
    "hour": "hour(pickup_datetime)",
    "distance_band": "floor(2 * log1p(trip_distance))",
    "fare_band": "floor(2 * log1p(fare_amount))",
}
_FEATURE_SLOTS = 4096
_RIDGE = 0.005


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Select card trips with a known tip and add the ``tipped`` label. Cash tips are unrecorded."""
    tip = F.col("tip_amount")
    has_known_tip = (F.col("payment_type") == CARD) & tip.isNotNull() & ~F.isnan(tip)
    return trips.filter(has_known_tip).withColumn("tipped", tip > 0)


def train_tip_model(labelled_trips: DataFrame, zones: DataFrame, path: str) -> None:
    """Fit on :func:`label_card_trips` output and save to ``path``, which must not already exist."""
    label = F.col("tipped").cast("double").alias("label")
    observed_counts = (
        _with_categories(labelled_trips, zones).groupBy(*_FEATURES, label).count()
    )
    # Add-one smoothing keeps the odds finite when the input is empty or has only one class.
    prior = create_local_dataframe(
        labelled_trips.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    training_data = materialize(
        observed_counts.unionByName(prior, allowMissingColumns=True)
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=_RIDGE, tol=1e-4
    )
    estimator.fit(_hash_features(training_data)).save(path)


def predict_tips(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add ``tip_probability`` from the saved model; null and unseen categories carry no signal."""
    scored = LogisticRegressionModel.load(path).transform(
        _hash_features(_with_categories(trips, zones))
    )
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("tip_probability")
    )


def _with_categories(trips: DataFrame, zones: DataFrame) -> DataFrame:
    district = F.concat_ws("/", "district", "service_area")
    enriched = with_zone_column(
        trips, zones, "pickup_location_id", district, "pickup_district"
    )
    return enriched.selectExpr(
        "*", *(f"string({sql}) AS {name}" for name, sql in _FEATURES.items())
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_FEATURE_SLOTS, inputCols=[*_FEATURES], outputCol="features"
    )
    return hasher.transform(df)
