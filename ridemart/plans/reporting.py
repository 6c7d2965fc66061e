"""Dashboard and ad hoc reporting queries over the published tables."""

from pyspark.sql import DataFrame, SparkSession

from ridemart.operators import dashboard
from ridemart.plans import loading
from ridemart.sources.dataset import load_trips
from ridemart.storage import new_scratch_path
from ridemart.warehouse import reports
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.publish import publish_kpis, publish_kpis_from_stored_trips
from ridemart.warehouse.tables import CLEAN_TRIPS, REVENUE_SUMMARY

TRIPS_ABOVE_MEAN_FARE_SQL = """
    SELECT trip_year, trip_month, trip_day, days.avg_fare, days.total_trips,
           count_if(trips.fare_amount > days.avg_fare) AS trips_above,
           max(trips.fare_amount) AS max_fare
    FROM taxi_trips_clean AS trips
    JOIN revenue_summary AS days USING (trip_year, trip_month, trip_day)
    GROUP BY ALL
"""


def dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dashboard card, series point and table cell.

    Rows are keyed by ``section`` and ``label``. ``amount`` holds the number to plot and ``shown``
    holds the formatted text. All values come from the stored KPI tables.
    """
    warehouse = Warehouse.scratch(spark)
    publish_kpis(warehouse, load_trips(spark, data_dir))
    return dashboard.dashboard_cells(reports.build_dashboard_views(warehouse))


def headline_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline metrics as display text.

    The two averages are unweighted means of daily means, so a spurious day has the same weight as
    a busy one.
    """
    return dashboard.headline_cards(loading.revenue_summary(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts by hour of day, labelled in 12-hour format.

    Counts are summed across all months to show when in the day the fleet is needed.
    """
    return dashboard.hour_of_day_profile(loading.trips_per_hour(spark, data_dir))


def daily_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue in date order.

    ``day_no`` is the position on the chart's axis. Days without trips are not filled in.
    """
    return dashboard.daily_revenue_series(loading.revenue_summary(spark, data_dir))


def top_zones_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pickup zones by trip count, ordered for a horizontal bar chart.

    The chart draws its last bar at the top, so the busiest zone has the highest ``bar_no``.
    """
    return dashboard.top_zones_chart(loading.top_pickup_zones(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of trips and revenue by payment method.

    Unlike the stored table, this combines all codes labelled 'Unknown' into one row.
    """
    return dashboard.payment_method_mix(loading.payment_summary(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily KPIs by month, with unweighted and trip-weighted means.

    The dashboard shows the unweighted means. A difference between the two indicates that
    low-volume days are skewing the dashboard's value.
    """
    return dashboard.monthly_summary(loading.revenue_summary(spark, data_dir))


def monthly_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the formatted monthly table with its column headers and read the records back.

    The output is JSON Lines, preformatted for direct display in a web page or spreadsheet.
    """
    warehouse = Warehouse.scratch(spark)
    publish_kpis(warehouse, load_trips(spark, data_dir), only=[REVENUE_SUMMARY])
    return reports.export_monthly_table(warehouse, new_scratch_path(spark, "export"))


def adhoc_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL query counting each day's trips with a fare above that day's mean.

    This demonstrates ``Warehouse.sql``, which accepts any statement over the published tables.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.write(CLEAN_TRIPS, load_trips(spark, data_dir))
    publish_kpis_from_stored_trips(warehouse, only=[REVENUE_SUMMARY])
    return warehouse.sql(TRIPS_ABOVE_MEAN_FARE_SQL)
