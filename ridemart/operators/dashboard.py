"""The dashboard's cards, series and monthly table, computed from the KPI tables.

A KPI table has at most one row per day, hour of a month, top zone or payment code, regardless of
trip volume. This bounded size makes the unpartitioned windows in this module safe.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import money, text
from ridemart.operators.kpis import zone_ranking_order
from ridemart.schema import DAY_KEY, MONTH_KEY

CHART_ZONES = 20
NOT_AVAILABLE = "N/A"


def headline_cards(revenue_summary: DataFrame) -> DataFrame:
    """Return one row with the four formatted headline metrics; all are 'N/A' for empty input.

    The two averages are unweighted means of daily means, so each day counts equally.
    """
    cards = revenue_summary.agg(*_period_totals()).select(*_format_period_totals())
    return cards.withColumnRenamed("avg_duration_min", "avg_duration").fillna(
        NOT_AVAILABLE
    )


def hour_of_day_profile(trips_per_hour: DataFrame) -> DataFrame:
    """Return trip counts by hour of day across all months, ordered by hour."""
    return (
        trips_per_hour.groupBy("trip_hour")
        .agg(text.hour_label("trip_hour").alias("hour_label"), _total_trips())
        .orderBy("trip_hour")
    )


def daily_revenue_series(revenue_summary: DataFrame) -> DataFrame:
    """Return daily revenue with rows numbered in chronological order."""
    return revenue_summary.select(
        F.row_number().over(Window.orderBy(*DAY_KEY)).alias("day_no"),
        text.date_label(*DAY_KEY).alias("date_label"),
        "total_revenue",
    )


def top_zones_chart(top_pickup_zones: DataFrame, limit: int = CHART_ZONES) -> DataFrame:
    """Return the top zones, busiest last, as the horizontal chart draws its last bar on top."""
    bar_order_window = Window.orderBy(
        "total_trips", F.desc_nulls_first("pickup_location_id")
    )
    return (
        top_pickup_zones.orderBy(zone_ranking_order())
        .limit(limit)
        .select(
            F.row_number().over(bar_order_window).alias("bar_no"),
            "pickup_location_id",
            text.zone_label("pickup_location_id").alias("zone_label"),
            "total_trips",
        )
    )


def payment_method_mix(payment_summary: DataFrame) -> DataFrame:
    """Return trip count, trip share and revenue per payment label, by descending trip count."""
    share = F.col("total_trips") / F.sum("total_trips").over(Window.partitionBy())
    return (
        payment_summary.groupBy("payment_label")
        .agg(_total_trips(), _total_revenue())
        .select(
            "payment_label", "total_trips", share.alias("trip_share"), "total_revenue"
        )
        .orderBy(F.desc("total_trips"), "payment_label")
    )


def monthly_summary(revenue_summary: DataFrame) -> DataFrame:
    """Return monthly totals with both unweighted and trip-weighted means of the daily means."""
    weighted_means = [
        F.expr(f"sum({column} * total_trips) / sum(total_trips) AS {column}_weighted")
        for column in ("avg_fare", "avg_duration_min")
    ]
    return (
        revenue_summary.groupBy(*MONTH_KEY)
        .agg(*_period_totals(), *weighted_means)
        .orderBy(*MONTH_KEY)
    )


def monthly_table(revenue_summary: DataFrame) -> DataFrame:
    """Return monthly totals formatted for display, in chronological order."""
    return monthly_summary(revenue_summary).select(*MONTH_KEY, *_format_period_totals())


def dashboard_cells(views: dict[str, DataFrame]) -> DataFrame:
    """Flatten dashboard views to one row per value: numbers in ``amount``, text in ``shown``."""
    cards, months = views["cards"], views["months"]
    cards = cards.unpivot([], cards.columns, "figure", "text")
    months = months.unpivot(list(MONTH_KEY), None, "figure", "text")
    months = months.withColumn(
        "figure", F.concat_ws(" ", text.month_label(*MONTH_KEY), "figure")
    )
    sections = [
        _build_section("cards", cards, "figure", shown="text"),
        _build_section("hours", views["hours"], "hour_label", amount="total_trips"),
        _build_section("days", views["days"], "date_label", amount="total_revenue"),
        _build_section("zones", views["zones"], "zone_label", amount="total_trips"),
        _build_section(
            "payment_share", views["payments"], "payment_label", amount="trip_share"
        ),
        _build_section(
            "payment_revenue",
            views["payments"],
            "payment_label",
            amount="total_revenue",
        ),
        _build_section("months", months, "figure", shown="text"),
    ]
    return reduce(DataFrame.unionByName, sections)


def _build_section(
    name: str, view: DataFrame, label: str, amount: str = "NULL", shown: str = "NULL"
) -> DataFrame:
    return view.selectExpr(
        f"'{name}' AS section",
        f"{label} AS label",
        f"CAST({amount} AS DOUBLE) AS amount",
        f"CAST({shown} AS STRING) AS shown",
    )


def _total_trips() -> Column:
    return F.sum("total_trips").alias("total_trips")


def _total_revenue() -> Column:
    return money.exact_sum("total_revenue").alias("total_revenue")


def _period_totals() -> list[Column]:
    means = [
        money.exact_mean(name).alias(name) for name in ("avg_fare", "avg_duration_min")
    ]
    return [_total_trips(), _total_revenue(), *means]


def _format_period_totals() -> list[Column]:
    formatters = {
        "total_trips": text.count_text,
        "total_revenue": text.revenue_text,
        "avg_fare": text.fare_text,
        "avg_duration_min": text.minutes_text,
    }
    return [formatter(name).alias(name) for name, formatter in formatters.items()]
