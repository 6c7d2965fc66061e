"""Revenue trends and breakdowns by dimension and payment type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import clock, money
from ridemart.operators.joins import with_zone_column
from ridemart.operators.kpis import revenue, trip_count

CARD = 1
CASH = 2

CUBE_DIMENSIONS = ("pickup_month", "pickup_location_id", "vendor_id", "payment_type")


def revenue_trend(trips: DataFrame) -> DataFrame:
    """Return daily revenue with rolling 7-day and month-to-date totals and a week-over-week ratio.

    The windows use date ranges over one row per date, so missing dates do not shift the frames.
    """
    date_window = Window.orderBy(F.unix_date("trip_date"))
    month_window = date_window.partitionBy(F.trunc("trip_date", "month"))
    revenue_sum = F.sum("total_revenue")
    week_ago_revenue = revenue_sum.over(date_window.rangeBetween(-7, -7))
    ratio = F.when(
        F.round(week_ago_revenue, 2) != 0, F.col("total_revenue") / week_ago_revenue
    )
    return (
        trips.groupBy(clock.pickup_date().alias("trip_date"))
        .agg(revenue())
        .withColumns(
            {
                "revenue_7d": revenue_sum.over(date_window.rangeBetween(-6, 0)),
                "revenue_month_to_date": revenue_sum.over(month_window),
                "week_ratio": ratio,
            }
        )
    )


def revenue_cube(trips: DataFrame) -> DataFrame:
    """Return trip count, revenue and mean fare for all 16 subsets of :data:`CUBE_DIMENSIONS`.

    ``rolled_up`` is a bitmask of the omitted dimensions, which distinguishes subtotals from real
    nulls. Trips are pre-aggregated to the finest grain, so the cube's 16x expansion applies to the
    aggregates rather than to individual trips.
    """
    base_totals = (
        trips.withColumn("pickup_month", clock.pickup_month())
        .groupBy(*CUBE_DIMENSIONS)
        .agg(trip_count(), revenue(), F.sum("fare_amount").alias("fares"))
    )
    return (
        base_totals.cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("total_trips").alias("total_trips"),
            money.exact_sum("total_revenue").alias("total_revenue"),
            (F.sum("fares") / F.sum("total_trips")).alias("avg_fare"),
        )
        .select(
            "rolled_up", *CUBE_DIMENSIONS, "total_trips", "total_revenue", "avg_fare"
        )
    )


def zone_payment_and_tips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize payment types and card tips per pickup zone. Cash tips are not recorded."""
    payment_type = F.col("payment_type")
    card_count = F.count_if(payment_type == CARD)
    cash_count = F.count_if(payment_type == CASH)
    is_valid_tip = (payment_type == CARD) & money.is_finite("tip_amount")
    tip = F.when(is_valid_tip, F.col("tip_amount"))
    fare = F.when(is_valid_tip, F.col("fare_amount"))
    stats = trips.groupBy("pickup_location_id").agg(
        card_count.alias("card_trips"),
        cash_count.alias("cash_trips"),
        (F.count("*") - card_count - cash_count).alias("other_trips"),
        F.avg((tip > 0).cast("int")).alias("tipped_share"),
        F.try_divide(F.sum(tip), F.sum(fare)).alias("tip_rate"),
    )
    enriched = with_zone_column(
        stats, zones, "pickup_location_id", F.col("zone_name"), "zone_name"
    )
    return enriched.select("pickup_location_id", "zone_name", *stats.columns[1:])
