"""Trip duration prediction from features available at pickup time.

Distance, traffic and zones have multiplicative effects, so the model is linear in log duration.
The log transform also makes predictions robust to outliers such as a meter left running. Similar
trips are pre-aggregated and the fit is weighted by trip count, so the input is scanned only once.
"""

import math

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.rules import STANDARD_RULES
from ridemart.session import create_local_dataframe
from ridemart.storage import materialize

# Feature hashing needs no vocabulary, so it handles unseen and null zones at a fixed model size.
_CATEGORIES = ("pickup_location_id", "dropoff_location_id", "rate_code_id")
_CATEGORY_SLOTS = 1024

_DISTANCE_KNOTS = (0.0, 0.5, 2.0, 8.0)
_DAILY_HARMONICS = 4
_RIDGE = 0.01

# Fallback training example for empty input: a two-mile trip that takes ten minutes.
_PRIOR = (12, False, 2.0, math.log1p(10), 1)
_PRIOR_SCHEMA = (
    "hour int, is_weekend boolean, trip_distance double, label double, trips bigint"
)


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Fit the model on ``trips`` and save it to ``path``, which must not already exist."""
    distance_band = F.floor(4 * F.log("trip_distance"))
    training_data = materialize(
        _with_pickup_time_features(trips)
        .groupBy(
            *_CATEGORIES, "hour", "is_weekend", distance_band.alias("distance_band")
        )
        .agg(
            F.avg("trip_distance").alias("trip_distance"),
            F.avg(F.log1p("trip_duration_min")).alias("label"),
            F.count("*").alias("trips"),
        )
    )
    if training_data.isEmpty():
        prior = create_local_dataframe(trips.sparkSession, [_PRIOR], _PRIOR_SCHEMA)
        training_data = training_data.unionByName(prior, allowMissingColumns=True)
    estimator = LinearRegression(solver="normal", weightCol="trips", regParam=_RIDGE)
    estimator.fit(_with_features(training_data)).save(path)


def predict_durations(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_minutes`` from the saved model, clamped to the standard duration limits."""
    scored = LinearRegressionModel.load(path).transform(
        _with_features(_with_pickup_time_features(trips))
    )
    min_duration, max_duration = map(F.lit, STANDARD_RULES.limits["trip_duration_min"])
    minutes = F.least(F.greatest(F.expm1("prediction"), min_duration), max_duration)
    return scored.select(*trips.columns, minutes.alias("predicted_minutes"))


def _with_pickup_time_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "hour": F.hour("pickup_datetime"),
            "is_weekend": F.weekday("pickup_datetime") >= 5,
        }
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Assemble a log-distance linear spline, daily harmonics, weekend flag and hashed categories."""
    day_angle = F.col("hour") * (2 * math.pi / 24)
    terms = [
        *(
            F.log1p(F.greatest("trip_distance", F.lit(knot)))
            for knot in _DISTANCE_KNOTS
        ),
        *(
            trig_fn(day_angle * (n + 1))
            for n in range(_DAILY_HARMONICS)
            for trig_fn in (F.sin, F.cos)
        ),
        F.col("is_weekend").cast("double"),
    ]
    numeric_features = {f"term_{index}": term for index, term in enumerate(terms)}
    hasher = FeatureHasher(
        numFeatures=_CATEGORY_SLOTS,
        inputCols=_CATEGORIES,
        categoricalCols=_CATEGORIES,
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df.withColumns(numeric_features)))
