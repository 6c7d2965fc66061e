"""Time-based train/test split, so models are never evaluated on their training data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_at(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before ``cutoff`` and those picked up on or after it."""
    is_before_cutoff = F.col("pickup_datetime") < F.lit(cutoff).cast("timestamp_ntz")
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)
