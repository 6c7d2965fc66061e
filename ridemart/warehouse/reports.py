"""Build dashboard reports and exports from the stored tables."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import text
from ridemart.operators import dashboard
from ridemart.session import run_concurrently, create_local_dataframe
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.tables import (
    PAYMENT_SUMMARY,
    REVENUE_SUMMARY,
    TOP_PICKUP_ZONES,
    TRIPS_PER_HOUR,
)


def build_dashboard_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build every dashboard view from the currently published KPI tables.

    A missing table is treated as empty, so it does not break the other views.
    """
    revenue_summary = warehouse.read_or_empty(REVENUE_SUMMARY)
    return {
        "cards": dashboard.headline_cards(revenue_summary),
        "hours": dashboard.hour_of_day_profile(warehouse.read_or_empty(TRIPS_PER_HOUR)),
        "days": dashboard.daily_revenue_series(revenue_summary),
        "zones": dashboard.top_zones_chart(warehouse.read_or_empty(TOP_PICKUP_ZONES)),
        "payments": dashboard.payment_method_mix(
            warehouse.read_or_empty(PAYMENT_SUMMARY)
        ),
        "months": dashboard.monthly_table(revenue_summary),
    }


def build_dashboard_payload(warehouse: Warehouse) -> dict:
    """Collect the dashboard into a JSON-serializable dict. The largest view has one row per day."""
    views = build_dashboard_views(warehouse)
    records = run_concurrently(warehouse.spark, _collect_json_records, views.values())
    payload = dict(zip(views, records, strict=True))
    titles = {name: text.column_title(name) for name in views["months"].columns}
    return {**payload, "cards": payload["cards"][0], "month_titles": titles}


def export_monthly_table(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Export the monthly table as JSON Lines and return the records read back from the export.

    Writes one record per month in calendar order to ``output_dir/records``, and the ordered column
    names and titles to ``output_dir/columns``. Fails rather than overwriting an existing export.
    """
    spark = warehouse.spark
    monthly_summary = dashboard.monthly_table(warehouse.read_or_empty(REVENUE_SUMMARY))
    titles = [
        (position, name, text.column_title(name))
        for position, name in enumerate(monthly_summary.columns, 1)
    ]
    column_metadata = create_local_dataframe(
        spark, titles, "position int, name string, title string"
    )
    monthly_summary.write.json(f"{output_dir}/records")
    column_metadata.orderBy("position").write.json(f"{output_dir}/columns")
    return spark.read.schema(monthly_summary.schema).json(f"{output_dir}/records")


def _collect_json_records(view: DataFrame) -> list[dict]:
    """Collect rows as JSON-compatible dicts.

    Spark serializes NaN and infinities as strings, whereas Python would emit invalid JSON.
    """
    json_lines = view.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return [json.loads(line) for (line,) in json_lines.collect()]
