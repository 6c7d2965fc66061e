"""Deterministic stratified sampling of trips with an exact quota per pickup zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.operators.cleaning import trip_hash
from ridemart.schema import TRIP_COLUMNS
from ridemart.storage import materialize

_ZONE_COLUMN = "pickup_location_id"
_BUCKETS = 16_384


def stratified_sample(trips: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample ceil(n / ``one_in``) of each zone's n trips and add a sampling ``weight``.

    Each trip's values are hashed to a sample key and the lowest keys are selected, so the sample
    depends on the seed and the data but not on row order. Ranking a whole zone would put it on a
    single task, so keys are counted in narrow buckets instead. The lowest buckets are selected in
    full, and ranks matter only in the cutoff bucket, where the zone's quota is reached.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    sample_key = F.shiftrightunsigned(trip_hash(seed), 11) / 2**53
    # Keys above twice the sampling rate share one overflow bucket. Only small zones can need it
    # to fill their quota.
    bucket = F.least(F.floor(sample_key * (one_in / 2 * _BUCKETS)), F.lit(_BUCKETS))
    cutoffs = materialize(_compute_bucket_cutoffs(trips, bucket, one_in))

    same_zone = F.col(_ZONE_COLUMN).eqNullSafe(F.col("stratum"))
    bucket_window = Window.partitionBy("bucket", _ZONE_COLUMN).orderBy(
        "ticket", *TRIP_COLUMNS
    )
    # Spark pushes the semi join below deduplication, so only the selected buckets are reshuffled.
    return (
        trips.join(cutoffs, same_zone & (bucket <= F.col("last_bucket")), "left_semi")
        .withColumns({"ticket": sample_key, "bucket": bucket})
        .withColumn("place", F.row_number().over(bucket_window))
        .join(cutoffs, same_zone)
        .filter("bucket < last_bucket OR place <= places_in_last")
        .selectExpr(*TRIP_COLUMNS, "stratum_trips", "stratum_trips / quota AS weight")
    )


def _compute_bucket_cutoffs(trips: DataFrame, bucket: Column, one_in: int) -> DataFrame:
    """Return each zone's ``quota``, cutoff bucket, and number of rows to take from that bucket."""
    running_window = Window.partitionBy("stratum").orderBy("last_bucket")
    stratum_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_count = F.sum("count").over(running_window) - F.col("count")
    return (
        trips.groupBy(F.col(_ZONE_COLUMN).alias("stratum"), bucket.alias("last_bucket"))
        .count()
        .withColumns(
            {"below": prior_count, "stratum_trips": F.sum("count").over(stratum_window)}
        )
        .withColumn("quota", F.expr(f"(stratum_trips + {one_in - 1:d}) DIV {one_in:d}"))
        .withColumn("places_in_last", F.col("quota") - F.col("below"))
        .filter("places_in_last BETWEEN 1 AND count")
    )
