import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ridemart.operators import dashboard, kpis, rollup
from ridemart.session import create_local_dataframe
from ridemart.sources.dataset import load_trips
from ridemart.storage import materialize
from ridemart.warehouse import reports, tables
from ridemart.warehouse.publish import publish_kpis
from tests.support import (
    assert_same_rows,
    noon_plus,
    make_row,
    make_trips_df,
    collect_tuples,
)

TWO_MONTH_ROWS = [
    make_row(at=noon_plus(days=31), fare=10.0, total=-5.0),
    make_row(
        at=noon_plus(days=1), fare=40.0, total=1200.0, seconds=1200, payment_type=2
    ),
    *(make_row(at=noon_plus(minutes=i), fare=10.0, total=12.0) for i in range(3)),
]


def test_kpis_from_daily_totals_match_kpis_from_trips(spark, town):
    trips = materialize(load_trips(spark, town.folder))
    totals = materialize(rollup.daily_totals(trips))
    assert_same_rows(rollup.trips_per_hour(totals), kpis.trips_per_hour(trips))
    assert_same_rows(rollup.revenue_summary(totals), kpis.revenue_summary(trips))
    assert_same_rows(rollup.top_pickup_zones(totals), kpis.top_pickup_zones(trips))
    assert_same_rows(rollup.payment_summary(totals), kpis.payment_summary(trips))


@pytest.mark.parametrize("partitions", [1, 7])
def test_direct_and_rollup_means_round_half_up_for_large_subtotals(spark, partitions):
    trips = spark.range(0, 28 * 6000, 1, partitions).selectExpr(
        "2025 AS trip_year",
        "2 AS trip_month",
        "int(id div 6000 + 1) AS trip_day",
        "int(pmod(hash(id), 3)) AS trip_hour",
        "1L AS pickup_location_id",
        "1L AS payment_type",
        "(94000 + 37 * trip_day + id % 2) / 100 AS fare_amount",
        *(
            f"fare_amount AS {name}"
            for name in ("total_amount", "tip_amount", "trip_duration_min")
        ),
    )
    means = {
        day: Decimal(94000 + 37 * day) / 100 + Decimal("0.005") for day in range(1, 29)
    }
    expected = [
        (day, float(6000 * mean), float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)))
        for day, mean in means.items()
    ]
    totals = materialize(rollup.daily_totals(trips))
    for daily_revenue in (kpis.revenue_summary(trips), rollup.revenue_summary(totals)):
        assert (
            sorted(
                collect_tuples(daily_revenue, "trip_day", "total_revenue", "avg_fare")
            )
            == expected
        )


def test_revenue_card_keeps_cent_precision_at_tens_of_trillions(spark):
    rng = random.Random(1)
    revenues = [Decimal(rng.randint(10**11, 14 * 10**11)) / 100 for _ in range(3650)]
    daily_revenue = create_local_dataframe(
        spark,
        [(float(revenue), 1, 1.0, 1.0) for revenue in revenues],
        "total_revenue double, total_trips bigint, avg_fare double, avg_duration_min double",
    )
    cards = dashboard.headline_cards(daily_revenue.repartition(5)).first()
    assert cards.total_revenue == f"${sum(revenues):,.2f}"


def test_top_zones_break_ties_by_ascending_id_with_nulls_last(spark):
    rows = [make_row(zone=zone) for zone in (None, *range(60))]
    rows += [make_row(zone=zone, at=noon_plus(hours=1)) for zone in (None, 59)]
    top_zones = kpis.top_pickup_zones(make_trips_df(spark, rows))
    assert collect_tuples(top_zones, "pickup_location_id") == list(
        zip([59, None, *range(48)])
    )
    bars = collect_tuples(dashboard.top_zones_chart(top_zones), "bar_no", "zone_label")
    assert bars[:1] + bars[-3:] == [
        (1, "Zone 17"),
        (18, "Zone 0"),
        (19, None),
        (20, "Zone 59"),
    ]


def test_payment_codes_are_grouped_by_label_only_on_dashboard(spark):
    rows = [make_row(payment_type=code) for code in (1, 0, 5, 7, None)]
    summary = kpis.payment_summary(make_trips_df(spark, rows))
    assert summary.count() == 5
    assert collect_tuples(dashboard.payment_method_mix(summary)) == [
        ("Unknown", 4, 0.8, 48.0),
        ("Credit Card", 1, 0.2, 12.0),
    ]


def test_monthly_summary_reports_mean_of_daily_means_and_weighted_mean(spark):
    daily_revenue = kpis.revenue_summary(make_trips_df(spark, TWO_MONTH_ROWS))
    actual = collect_tuples(
        dashboard.monthly_summary(daily_revenue),
        "trip_month",
        "avg_fare",
        "avg_fare_weighted",
    )
    assert actual == [(1, 25.0, 17.5), (2, 10.0, 10.0)]


def test_dashboard_payload_reflects_currently_published_tables(spark, warehouse):
    trips = make_trips_df(spark, TWO_MONTH_ROWS)
    publish_kpis(warehouse, trips, only=[tables.TRIPS_PER_HOUR])
    partial_payload = reports.build_dashboard_payload(warehouse)
    assert set(partial_payload["cards"].values()) == {"N/A"}
    assert partial_payload["hours"] == [
        {"trip_hour": 12, "hour_label": "12 PM", "total_trips": 5}
    ]
    assert (
        partial_payload["days"]
        == partial_payload["zones"]
        == partial_payload["payments"]
        == partial_payload["months"]
        == []
    )

    publish_kpis(warehouse, trips)
    full_payload = reports.build_dashboard_payload(warehouse)
    assert full_payload["cards"] == {
        "total_trips": "5",
        "total_revenue": "$1,231.00",
        "avg_fare": "$20.00",
        "avg_duration": "13.3 min",
    }
    assert [day["date_label"] for day in full_payload["days"]] == [
        "2025-01-15",
        "2025-01-16",
        "2025-02-15",
    ]


def test_monthly_export_is_chronological_and_includes_column_titles(
    spark, warehouse, tmp_path
):
    def read_json_lines(subdir):
        [file] = (tmp_path / subdir).glob("*.json")
        return [json.loads(line) for line in file.read_text().splitlines()]

    publish_kpis(
        warehouse, make_trips_df(spark, TWO_MONTH_ROWS), only=[tables.REVENUE_SUMMARY]
    )
    reports.export_monthly_table(warehouse, str(tmp_path))
    assert [month["total_revenue"] for month in read_json_lines("records")] == [
        "$1,236.00",
        "$-5.00",
    ]
    assert [column["name"] for column in read_json_lines("columns")] == list(
        read_json_lines("records")[0]
    )
    assert read_json_lines("columns")[-1]["title"] == "Avg Duration Min"
    with pytest.raises(Exception, match="already exists"):
        reports.export_monthly_table(warehouse, str(tmp_path))
