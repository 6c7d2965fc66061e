"""Operators that depend on event-time ordering.

Sorting all events for a vendor, day or zone would put a large share of the data on a single task.
To avoid this skew, each operator splits time into short buckets (slots), processes them in
parallel, and carries only a summary row from one slot to the next.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import clock

# At microsecond precision, a task sorts at most ten million distinct timestamps per slot.
SLOT_SECONDS = 10


def extract_trip_events(trips: DataFrame) -> DataFrame:
    """Unpivot trips to (``location_id``, ``time``, ``is_pickup``) events, dropping null zones."""
    return trips.selectExpr(
        "stack(2, pickup_location_id, pickup_datetime, true,"
        " dropoff_location_id, dropoff_datetime, false) AS (location_id, time, is_pickup)"
    ).filter("location_id IS NOT NULL")


def reporting_gaps(trips: DataFrame, longer_than_minutes: int = 60) -> DataFrame:
    """Find gaps between a vendor's consecutive pickups that exceed ``longer_than_minutes``.

    The slot width equals the threshold, so no such gap fits inside a slot and only the first and
    last pickup of each slot are needed.
    """
    threshold = longer_than_minutes * clock.MINUTE
    vendor_window = Window.partitionBy("vendor_id").orderBy("slot")
    return (
        trips.filter("vendor_id IS NOT NULL")
        .groupBy(
            "vendor_id",
            clock.time_bucket_index("pickup_datetime", threshold).alias("slot"),
        )
        .agg(
            F.min("pickup_datetime").alias("gap_end"),
            F.max("pickup_datetime").alias("last"),
        )
        .select(
            "vendor_id", F.lag("last").over(vendor_window).alias("gap_start"), "gap_end"
        )
        .filter(
            F.col("gap_end") - F.col("gap_start") > clock.seconds_interval(threshold)
        )
        .withColumn("gap_minutes", clock.minutes_between("gap_start", "gap_end"))
    )


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and the time it was first reached.

    A trip is active over the interval [pickup, dropoff). Each slot is reduced to its net change
    and local peak, and the daily peak is computed from the day's few thousand slot summaries.
    """
    slot_window = Window.partitionBy("slot").orderBy("time")
    slot_summaries = (
        _compute_occupancy_deltas(trips)
        .withColumn("slot", clock.time_bucket_index("time", SLOT_SECONDS))
        .withColumn("rise", F.sum("change").over(slot_window))
        .withColumn("highest", F.max("rise").over(Window.partitionBy("slot")))
        .groupBy("slot", "highest")
        .agg(
            F.sum("change").alias("change"),
            F.expr("min(time) FILTER (WHERE rise = highest) AS peak_at"),
        )
        .withColumn("trip_date", F.to_date("peak_at"))
    )
    day_window = Window.partitionBy("trip_date")
    active_at_start = F.sum("change").over(day_window.orderBy("slot")) - F.col("change")
    return (
        slot_summaries.withColumn("peak_trips", active_at_start + F.col("highest"))
        .withColumn(
            "place",
            F.row_number().over(day_window.orderBy(F.desc("peak_trips"), "slot")),
        )
        .filter("place = 1")
        .select("trip_date", "peak_trips", "peak_at")
    )


def _compute_occupancy_deltas(trips: DataFrame) -> DataFrame:
    """Compute the net change in active trips at each timestamp, starting each day from zero.

    Trips that cross midnight are split at the day boundary, so days can be processed independently.
    """
    last_date_sql = "to_date(dropoff_datetime - INTERVAL 1 MICROSECOND)"
    start_sql = "greatest(pickup_datetime, CAST(day AS TIMESTAMP_NTZ))"
    end_sql = "if(to_date(dropoff_datetime) = day, dropoff_datetime, NULL)"
    return (
        trips.filter("dropoff_datetime > pickup_datetime")
        .selectExpr(
            "*", f"explode(sequence(to_date(pickup_datetime), {last_date_sql})) AS day"
        )
        .selectExpr(f"stack(2, {start_sql}, 1, {end_sql}, -1) AS (time, change)")
        .filter("time IS NOT NULL")
        .groupBy("time")
        .agg(F.sum("change").alias("change"))
    )


def next_pickup_waits(
    trips: DataFrame, within_minutes: int = 60, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Count dropoffs followed by a same-zone pickup and their mean wait, per zone and hour of day.

    This is an as-of join that avoids generating row pairs: a zone's distinct timestamps are scanned
    in descending order to backfill the next pickup. Each slot is seeded with the first pickup after
    it and then processed independently. ``slot_seconds`` controls how finely a skewed zone is
    partitioned and does not affect the result.
    """
    events = extract_trip_events(trips).withColumn(
        "pickup", F.when(F.col("is_pickup"), F.col("time"))
    )
    slot = clock.time_bucket_index("time", slot_seconds).alias("slot")
    first_pickup = F.min("pickup").alias("pickup")
    events_by_time = (
        events.groupBy("time", "location_id")
        .agg(F.count_if(~F.col("is_pickup")).alias("dropoffs"), first_pickup)
        .withColumn("slot", slot)
    )
    boundary_pickups = (
        events.groupBy(slot, "location_id")
        .agg(first_pickup, F.bool_or(~F.col("is_pickup")).alias("has_dropoffs"))
        .withColumn("time", _next_pickup_time(within=["location_id"], after="slot"))
        .filter("has_dropoffs AND time IS NOT NULL")
        .selectExpr("location_id", "slot", "time", "0L AS dropoffs", "time AS pickup")
    )
    matched = F.when(F.col("wait") <= within_minutes, F.col("dropoffs")).otherwise(0)
    return (
        events_by_time.unionByName(boundary_pickups)
        .withColumn(
            "next_pickup",
            _next_pickup_time(within=["slot", "location_id"], after="time"),
        )
        .filter("dropoffs > 0")
        .withColumn("wait", clock.minutes_between("time", "next_pickup"))
        .withColumnRenamed("location_id", "dropoff_location_id")
        .groupBy("dropoff_location_id", F.hour("time").alias("dropoff_hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum(matched).alias("followed"),
            F.try_divide(F.sum(matched * F.col("wait")), F.sum(matched)).alias(
                "avg_wait_min"
            ),
        )
    )


def _next_pickup_time(within: list[str], after: str) -> Column:
    """Return the earliest ``pickup`` among later rows in the partition.

    Sorting in descending order allows an expanding window frame, which runs in linear time.
    """
    descending_window = Window.partitionBy(*within).orderBy(F.desc(after))
    return F.min("pickup").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
