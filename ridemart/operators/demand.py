"""Trip demand metrics by zone and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import clock
from ridemart.operators.kpis import TOP_ZONES, zone_ranking_order, trip_count
from ridemart.operators.timeline import extract_trip_events
from ridemart.storage import materialize


def daily_zone_trips(trips: DataFrame) -> DataFrame:
    """Return ``total_trips`` per pickup zone and ``trip_date``, including the null zone."""
    trip_date = clock.pickup_date().alias("trip_date")
    return trips.groupBy("pickup_location_id", trip_date).agg(trip_count())


def monthly_zone_ranking(trips: DataFrame, limit: int = TOP_ZONES) -> DataFrame:
    """Return each month's top zones with their previous calendar month's rank and trip count."""
    rank_window = Window.partitionBy("pickup_month").orderBy(zone_ranking_order())
    month_index = F.year("pickup_month") * 12 + F.month("pickup_month")
    prev_month = (
        Window.partitionBy("pickup_location_id")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    return (
        trips.groupBy(clock.pickup_month().alias("pickup_month"), "pickup_location_id")
        .agg(trip_count())
        .withColumn("zone_rank", F.row_number().over(rank_window))
        .select(
            "pickup_month",
            "zone_rank",
            "pickup_location_id",
            "total_trips",
            F.max("zone_rank").over(prev_month).alias("previous_rank"),
            F.coalesce(F.max("total_trips").over(prev_month), F.lit(0)).alias(
                "previous_trips"
            ),
        )
        .filter(F.col("zone_rank") <= limit)
    )


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Return total trips, trips per day and speed for all 168 hours of the week (Monday = 1)."""
    hourly_totals = (
        trips.groupBy(clock.pickup_date().alias("trip_date"), "trip_hour")
        .agg(
            F.count("*").alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("trip_duration_min").alias("minutes"),
        )
        .withColumn("weekday_no", F.weekday("trip_date") + 1)
    )
    hour_spine = trips.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id DIV 24 + 1) AS weekday_no", "int(id % 24) AS trip_hour", "0L AS trips"
    )
    weekday_window = Window.partitionBy("weekday_no")
    # Spine rows have a null date and rank first, so the max rank minus one counts distinct dates.
    date_rank = (
        F.dense_rank().over(weekday_window.orderBy(F.asc_nulls_first("trip_date"))) - 1
    )
    return (
        hourly_totals.unionByName(hour_spine, allowMissingColumns=True)
        .withColumn("date_no", date_rank)
        .withColumn("dates", F.max("date_no").over(weekday_window))
        .groupBy("weekday_no", "trip_hour")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.try_divide(F.sum("trips"), F.max("dates")).alias("trips_per_day"),
            F.try_divide(60 * F.sum("miles"), F.sum("minutes")).alias("speed_mph"),
        )
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Return hourly pickups and dropoffs per zone, with cumulative net inflow since midnight."""
    zone_day_window = Window.partitionBy("location_id", F.to_date("hour_start"))
    running_window = zone_day_window.orderBy("hour_start")
    return (
        extract_trip_events(trips)
        .groupBy(
            "location_id", clock.time_bucket_index("time", clock.HOUR).alias("hour_no")
        )
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .select(
            "location_id",
            clock.from_epoch_seconds(F.col("hour_no") * clock.HOUR).alias("hour_start"),
            "pickups",
            "dropoffs",
        )
        .withColumn(
            "day_surplus", F.expr("sum(dropoffs - pickups)").over(running_window)
        )
    )


def demand_spikes(
    trips: DataFrame, weeks: int = 4, min_score: float = 3.0
) -> DataFrame:
    """Find days when a zone's pickups far exceed its same-weekday mean over the prior ``weeks``.

    A date is eligible only if every baseline date has at least one trip in any zone, so that gaps
    and dates before the start of the data are not mistaken for low demand.
    """
    epoch_day = F.unix_date("trip_date")
    weekday = F.weekday("trip_date")
    lookback_window = Window.orderBy(epoch_day).rangeBetween(-7 * weeks, -7)
    baseline_window = lookback_window.partitionBy("pickup_location_id", weekday)

    daily_counts = materialize(daily_zone_trips(trips))
    eligible_dates = (
        daily_counts.select("trip_date")
        .distinct()
        .withColumn(
            "weeks_seen", F.count("*").over(lookback_window.partitionBy(weekday))
        )
        .filter(F.col("weeks_seen") == weeks)
    )
    expected_trips = (
        F.coalesce(F.sum("total_trips").over(baseline_window), F.lit(0)) / weeks
    )
    return (
        daily_counts.filter("pickup_location_id IS NOT NULL")
        .withColumn("expected_trips", expected_trips)
        .selectExpr(
            "*", "(total_trips - expected_trips) / sqrt(expected_trips + 1) AS score"
        )
        .filter(F.col("score") >= min_score)
        .join(eligible_dates, "trip_date", "left_semi")
        .select(
            "pickup_location_id", "trip_date", "total_trips", "expected_trips", "score"
        )
    )
