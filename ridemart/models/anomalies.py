"""Anomaly scoring for trips whose values are individually plausible but jointly unusual.

Each feature is compared with a baseline from trips in the same context: distance by route, pace by
distance band and time of day, fare by rate code, distance and duration, and tip by payment type.
Baselines use the median and interdecile range, so they are robust to outliers in the training data.
A context with too few trips falls back to a broader one, and ultimately to the global baseline, so
every trip can be scored on every feature.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.operators.distributions import quantile, ranked_values
from ridemart.storage import materialize


class AnomalyFeature(NamedTuple):
    """SQL expressions for a log-scale feature and its grouping contexts, most specific first."""

    name: str
    value: str
    contexts: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        """SQL expressions for each context's hash key, followed by the global context key."""
        hashes = (
            f"xxhash64({level}, {context})"
            for level, context in enumerate(self.contexts)
        )
        return [*hashes, _GLOBAL_CONTEXT]


_GLOBAL_CONTEXT = "0L"
_ZONE_PAIR = "coalesce(pickup_location_id, -1), coalesce(dropoff_location_id, -1)"
_DISTANCE_BAND = "floor(4 * ln(trip_distance))"

ANOMALY_FEATURES = (
    AnomalyFeature(
        "distance",
        "ln(trip_distance)",
        (
            _ZONE_PAIR,
            f"least({_ZONE_PAIR}), greatest({_ZONE_PAIR})",
            "pickup_location_id",
        ),
    ),
    AnomalyFeature(
        "duration",
        "ln(trip_duration_min) - ln(trip_distance)",
        (f"{_DISTANCE_BAND}, trip_hour DIV 3",),
    ),
    AnomalyFeature(
        "fare",
        "ln(fare_amount)",
        (
            f"rate_code_id, {_DISTANCE_BAND}, floor(2 * ln(trip_duration_min))",
            _DISTANCE_BAND,
        ),
    ),
    AnomalyFeature(
        "tip", "asinh(try_divide(tip_amount, fare_amount))", ("payment_type",)
    ),
)

# Lower bound on the spread; without it, any deviation from a flat fare has an infinite z-score.
_MIN_SPREAD = 0.1
# Standard deviations between the 10th and 90th percentiles of a normal distribution.
_INTERDECILE_STDDEVS = 2.563


def score_by_own_norms(trips: DataFrame) -> DataFrame:
    """Fit baselines on ``trips`` and score the same trips against them."""
    return score_trips(trips, materialize(fit_baselines(trips)))


def fit_baselines(trips: DataFrame, min_trips: int = 8) -> DataFrame:
    """Compute the median (``usual``) and ``spread`` per feature and context.

    Non-global contexts with fewer than ``min_trips`` trips are dropped, so scoring falls back to a
    broader one. Trips are aggregated once at the finest grain, then rolled up to broader contexts.
    """
    stack_args = ", ".join(
        f"'{feature.name}', array({', '.join(feature.keys)}), {_finite_or_null_sql(feature.value)}"
        for feature in ANOMALY_FEATURES
    )
    value_counts = (
        trips.selectExpr(
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (aspect, contexts, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("aspect", "contexts", F.expr("rint(value * 100) / 100 AS value"))
        .agg(F.count("*").alias("trips"))
        .withColumn("context", F.explode("contexts"))
    )
    spread = F.greatest(
        (quantile(0.9) - quantile(0.1)) / _INTERDECILE_STDDEVS, F.lit(_MIN_SPREAD)
    )
    # Small samples underestimate the spread, so inflate it for contexts with few trips.
    correction = 1 + min_trips / F.max("group_size")
    return (
        ranked_values(value_counts, ["aspect", "context"], "value", copies="trips")
        .filter(f"group_size >= {min_trips} OR context = {_GLOBAL_CONTEXT}")
        .groupBy("aspect", "context")
        .agg(quantile(0.5).alias("usual"), (spread * correction).alias("spread"))
    )


def score_trips(trips: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add per-feature z-scores, their Euclidean norm as ``anomaly_score``, and ``main_reason``.

    A null or non-finite feature value gets a null z-score and does not contribute to the score.
    """
    scored = trips
    for feature in ANOMALY_FEATURES:
        feature_baselines = baselines.filter(F.col("aspect") == feature.name)
        columns = scored.columns
        baseline_cols = [f"norm_{level}" for level in range(len(feature.keys))]
        for key, baseline in zip(feature.keys, baseline_cols, strict=True):
            lookup = feature_baselines.select(
                "context", F.struct("usual", "spread").alias(baseline)
            )
            if key == _GLOBAL_CONTEXT:
                global_baseline = (
                    lookup.filter(f"context = {key}").select(baseline).scalar()
                )
                scored = scored.withColumn(baseline, global_baseline)
            else:
                scored = scored.withColumn("context", F.expr(key)).join(
                    lookup, "context", "left"
                )
        baseline = f"coalesce({', '.join(baseline_cols)})"
        z_score = f"({_finite_or_null_sql(feature.value)} - {baseline}.usual) / {baseline}.spread"
        scored = scored.selectExpr(*columns, f"{z_score} AS {feature.name}_z")
    names = [feature.name for feature in ANOMALY_FEATURES]
    sum_squares = " + ".join(f"coalesce({name}_z * {name}_z, 0)" for name in names)
    max_abs_z = f"greatest({', '.join(f'abs({name}_z)' for name in names)})"
    reason_cases = " ".join(f"WHEN abs({name}_z) THEN '{name}'" for name in names)
    return scored.selectExpr(
        "*",
        f"sqrt({sum_squares}) AS anomaly_score",
        f"CASE {max_abs_z} {reason_cases} END AS main_reason",
    )


def _finite_or_null_sql(expr: str) -> str:
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"
