"""The four KPI tables, each computed as a single aggregation over cleaned trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import money, text
from ridemart.schema import DAY_KEY, MONTH_KEY

TOP_ZONES = 50


def trip_count() -> Column:
    """Return the ``total_trips`` aggregate."""
    return F.count("*").alias("total_trips")


def revenue() -> Column:
    """Return the unrounded ``total_revenue`` aggregate, including negative amounts."""
    return money.exact_sum("total_amount").alias("total_revenue")


def zone_ranking_order() -> list[Column]:
    """Return the zone ranking sort order: trips descending, then zone ID ascending, nulls last."""
    return [F.desc("total_trips"), F.asc_nulls_last("pickup_location_id")]


def trips_per_hour(trips: DataFrame) -> DataFrame:
    """Count trips by year, month and hour of day."""
    return trips.groupBy(*MONTH_KEY, "trip_hour").agg(trip_count())


def revenue_summary(trips: DataFrame) -> DataFrame:
    """Return revenue, mean fare, mean duration and trip count per pickup day, to two decimals."""
    return trips.groupBy(*DAY_KEY).agg(
        money.rounded_sum("total_amount").alias("total_revenue"),
        money.rounded_mean("fare_amount").alias("avg_fare"),
        money.rounded_mean("trip_duration_min").alias("avg_duration_min"),
        trip_count(),
    )


def top_pickup_zones(trips: DataFrame, limit: int = TOP_ZONES) -> DataFrame:
    """Return the top pickup zones by trip count. The null zone is included in the ranking."""
    zone_counts = trips.groupBy("pickup_location_id").agg(trip_count())
    return zone_counts.orderBy(zone_ranking_order()).limit(limit)


def payment_summary(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and mean tip per payment code, even when codes share a label."""
    return trips.groupBy("payment_type").agg(
        text.payment_label("payment_type").alias("payment_label"),
        trip_count(),
        money.rounded_sum("total_amount").alias("total_revenue"),
        money.rounded_mean("tip_amount").alias("avg_tip_amount"),
    )
