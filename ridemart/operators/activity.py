"""Pickup activity per zone: sliding-window demand and sessionization.

Both pre-aggregate trips by zone and 15-minute bucket, which limits each zone to 96 rows per day
regardless of trip volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import clock, money
from ridemart.operators.kpis import revenue, trip_count

_ZONE = "pickup_location_id"
_QUARTER_HOUR = 15 * clock.MINUTE


def demand_windows(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per zone over one-hour windows that slide every 15 minutes."""
    window = F.window("first_pickup", "60 minutes", "15 minutes")
    return (
        _aggregate_by_quarter_hour(trips)
        .groupBy(window, _ZONE)
        .agg(*_total_aggregates())
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            _ZONE,
            "total_trips",
            "total_revenue",
        )
    )


def hourly_sessions(trips: DataFrame) -> DataFrame:
    """Sessionize pickups per non-null zone, splitting on the hour and at gaps over 15 minutes."""
    buckets = _aggregate_by_quarter_hour(
        trips.filter(F.isnotnull(_ZONE))
    ).withColumnsRenamed({"first_pickup": "spell_start", "last_pickup": "spell_end"})
    hour = clock.time_bucket_index("spell_start", clock.HOUR)
    return merge_sessions(buckets.withColumn("hour", hour), "hour").drop("hour")


def merge_sessions(sessions: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each zone's sessions that are at most 15 minutes apart. Sessions must not overlap."""
    window = Window.partitionBy(_ZONE, *partition_cols).orderBy("spell_start")
    gap = F.col("spell_start") - F.lag("spell_end").over(window)
    return (
        sessions.withColumn("is_break", gap > clock.seconds_interval(_QUARTER_HOUR))
        .withColumn("spell_no", F.count_if("is_break").over(window))
        .groupBy(_ZONE, *partition_cols, "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            *_total_aggregates(),
        )
        .drop("spell_no")
    )


def _aggregate_by_quarter_hour(trips: DataFrame) -> DataFrame:
    bucket = clock.time_bucket_index("pickup_datetime", _QUARTER_HOUR).alias("quarter")
    return trips.groupBy(_ZONE, bucket).agg(
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        trip_count(),
        revenue(),
    )


def _total_aggregates() -> list[Column]:
    return [
        F.sum("total_trips").alias("total_trips"),
        money.exact_sum("total_revenue").alias("total_revenue"),
    ]
