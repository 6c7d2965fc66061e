"""Typical fare per mile for each zone, estimated by iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.operators.joins import can_broadcast, join_null_safe
from ridemart.storage import materialize

# Prevents rounding error from clipping identical rates when the standard deviation is zero.
_TOLERANCE = 1e-6

_ZONE = "pickup_location_id"


def clipped_fare_rates(
    trips: DataFrame, deviations: float = 3.0, max_trims: int = 10
) -> DataFrame:
    """Return trip counts and fare rate statistics per pickup zone after sigma clipping.

    Each iteration permanently drops rates more than ``deviations`` standard deviations from the
    mean of the remaining rates; ``rounds`` counts the iterations that dropped any. The remaining
    rates always form one interval, so the state is one row per zone and each iteration is a single
    aggregation over the materialized rate counts. Converged zones do not change. Trips without a
    positive distance, which relaxed rules may allow, have no rate and are excluded.
    """
    if deviations < 1:
        raise ValueError("less than one deviation could trim every rate of a zone")
    rate_counts = materialize(
        trips.filter("trip_distance > 0")
        .groupBy((F.col("fare_amount") / F.col("trip_distance")).alias("rate"), _ZONE)
        .agg(F.count("*").alias("trips"))
    )
    zone_stats = rate_counts.groupBy(_ZONE).agg(
        F.sum("trips").alias("total_trips"),
        F.lit(0).alias("rounds"),
        *_shifted_moments(F.lit(0.0))
    )
    zone_count = zone_stats.count()

    rate, mean = F.col("rate"), F.col("mean_rate")
    was_retained = rate.between(F.col("min_rate"), F.col("max_rate"))
    is_inlier = F.abs(rate - mean) <= deviations * F.col("deviation") + _TOLERANCE
    has_trimmed = F.sum("trips") < F.max("kept_trips")
    next_state = [
        F.max("total_trips").alias("total_trips"),
        (F.max("rounds") + has_trimmed.cast("int")).alias("rounds"),
        *_shifted_moments(about=mean),
    ]
    for _ in range(max_trims):
        state = (
            F.broadcast(zone_stats)
            if can_broadcast(zone_stats, zone_count)
            else materialize(zone_stats)
        )
        inliers = join_null_safe(rate_counts, state, [_ZONE]).filter(
            was_retained & is_inlier
        )
        zone_stats = inliers.groupBy(_ZONE).agg(*next_state)
    return zone_stats.select(
        _ZONE,
        "total_trips",
        "kept_trips",
        "rounds",
        "mean_rate",
        "min_rate",
        "max_rate",
    )


def _shifted_moments(about: Column) -> list[Column]:
    """Compute moments about a value near the mean to avoid catastrophic cancellation."""
    trips = F.col("trips")
    offset = F.col("rate") - about
    mean_offset = F.sum(trips * offset) / F.sum(trips)
    variance = F.sum(trips * offset * offset) / F.sum(trips) - mean_offset * mean_offset
    return [
        F.sum(trips).alias("kept_trips"),
        (F.max(about) + mean_offset).alias("mean_rate"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("deviation"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    ]
