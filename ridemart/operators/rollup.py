"""Pre-aggregated totals for deriving all four KPI tables without rescanning trips.

The KPI tables cannot be updated incrementally because means are rounded and zones outside the top
50 are dropped. These totals store exact sums and counts in a few hundred rows per period, so each
period can be recomputed and replaced independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import money, text
from ridemart.operators.kpis import TOP_ZONES, zone_ranking_order
from ridemart.schema import DAY_KEY, HOUR_KEY, MONTH_KEY


def daily_totals(trips: DataFrame) -> DataFrame:
    """Aggregate by day and pickup zone (``is_zone``), and separately by hour and payment code."""
    return _aggregate_totals(trips, zones_by=DAY_KEY)


def hourly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate like :func:`daily_totals`, but with hourly zone totals so hours are independent."""
    return _aggregate_totals(trips, zones_by=HOUR_KEY)


def _aggregate_totals(trips: DataFrame, zones_by: tuple[str, ...]) -> DataFrame:
    grouping_sets = [[*zones_by, "pickup_location_id"], [*HOUR_KEY, "payment_type"]]
    return trips.groupingSets(
        grouping_sets, *HOUR_KEY, "pickup_location_id", "payment_type"
    ).agg(
        (F.grouping("pickup_location_id") == 0).alias("is_zone"),
        F.count("*").alias("trips"),
        money.subtotal("total_amount").alias("revenue"),
        money.subtotal("fare_amount").alias("fares"),
        money.subtotal("trip_duration_min").alias("minutes"),
        money.subtotal("tip_amount").alias("tips"),
        F.count("tip_amount").alias("known_tips"),
    )


def trips_per_hour(totals: DataFrame) -> DataFrame:
    """Compute ``kpis.trips_per_hour`` from pre-aggregated totals."""
    return (
        totals.filter("NOT is_zone")
        .groupBy(*MONTH_KEY, "trip_hour")
        .agg(_total_trips())
    )


def revenue_summary(totals: DataFrame) -> DataFrame:
    """Compute ``kpis.revenue_summary`` from pre-aggregated totals."""
    by_day = totals.filter("NOT is_zone").groupBy(*DAY_KEY)
    return by_day.agg(
        money.rounded_sum_of_subtotals("revenue").alias("total_revenue"),
        money.rounded_mean_of_subtotals("fares", counted_in="trips").alias("avg_fare"),
        money.rounded_mean_of_subtotals("minutes", counted_in="trips").alias(
            "avg_duration_min"
        ),
        _total_trips(),
    )


def top_pickup_zones(totals: DataFrame) -> DataFrame:
    """Compute ``kpis.top_pickup_zones`` from pre-aggregated totals."""
    zone_counts = (
        totals.filter("is_zone").groupBy("pickup_location_id").agg(_total_trips())
    )
    return zone_counts.orderBy(zone_ranking_order()).limit(TOP_ZONES)


def payment_summary(totals: DataFrame) -> DataFrame:
    """Compute ``kpis.payment_summary`` from pre-aggregated totals."""
    by_payment_type = totals.filter("NOT is_zone").groupBy("payment_type")
    return by_payment_type.agg(
        text.payment_label("payment_type").alias("payment_label"),
        _total_trips(),
        money.rounded_sum_of_subtotals("revenue").alias("total_revenue"),
        money.rounded_mean_of_subtotals("tips", counted_in="known_tips").alias(
            "avg_tip_amount"
        ),
    )


def _total_trips() -> Column:
    return F.sum("trips").alias("total_trips")
