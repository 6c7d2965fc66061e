"""Test named queries on small synthetic datasets against hand-calculated results."""

from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pytest

from ridemart.plans import analytics, quality, upkeep
from tests.support import (
    ARRIVAL_SCHEMA,
    INF,
    NAN,
    NOON,
    to_legacy_export,
    assert_same_rows,
    noon_plus,
    make_row,
    collect_tuples,
    write_parquet,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
APRIL = date(2025, 4, 1)
IN_FEBRUARY = noon_plus(days=31)
IN_APRIL = noon_plus(days=90)

ZONE_LOOKUP = {
    "location_id": [1, 2, 3],
    "district": ["Harbour", "harbour ", None],
    "zone_name": ["Quay", "Quay", "Moor"],
    "service_area": ["core", "core", None],
}


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on a dataset containing only the given rows."""

    def run_query(query, monthly, feed=(), reissued=(), exported=()):
        write_parquet(tmp_path / "raw_trips.parquet", monthly)
        write_parquet(tmp_path / "trip_feed.parquet", feed, ARRIVAL_SCHEMA)
        write_parquet(tmp_path / "reissued_trips.parquet", reissued)
        write_parquet(tmp_path / "export_trips.parquet", to_legacy_export(exported))
        write_parquet(tmp_path / "taxi_zones.parquet", pa.table(ZONE_LOOKUP))
        return query(spark, str(tmp_path))

    return run_query


def test_route_matrix(answer):
    rows = [
        make_row(),
        make_row(),
        make_row(miles=4.0, seconds=1200, total=20.0),
        make_row(to=None),
        make_row(zone=2, to=1),
    ]
    assert_same_rows(
        answer(analytics.route_matrix, rows),
        [
            (1, 2, 2, 32.0, 3.0, 15.0, 2 / 3),
            (1, None, 1, 12.0, 2.0, 10.0, 1 / 3),
            (2, 1, 1, 12.0, 2.0, 10.0, 1.0),
        ],
    )


def test_route_travel_times(answer):
    durations_and_fares = [(10, 8.0), (10, 9.0), (20, 12.0), (40, 30.0)]
    rows = [
        make_row(seconds=60 * minutes, fare=fare)
        for minutes, fare in durations_and_fares
    ]
    actual = answer(
        analytics.route_travel_times, [*rows, make_row(zone=2, to=1), make_row(to=None)]
    )
    # The 0.95 quantile is interpolated at index 2.85: 20 + 0.85 * (40 - 20).
    assert_same_rows(actual, [(1, 2, 4, 15.0, 37.0, 10.5), (2, 1, 1, 10.0, 10.0, 10.0)])


def test_district_flows(answer):
    rows = [
        make_row(),
        make_row(to=3),
        make_row(to=99, miles=6.0),
        make_row(to=None, fare=20.0),
        make_row(at=IN_FEBRUARY),
    ]
    assert_same_rows(
        answer(analytics.district_flows, rows),
        [
            (JANUARY, "Harbour", "harbour ", 1, 12.0, 5.0),
            (JANUARY, "Harbour", "Unknown", 3, 36.0, 4.0),
            (FEBRUARY, "Harbour", "harbour ", 1, 12.0, 5.0),
        ],
    )


def test_monthly_zone_ranking(answer):
    rows = [make_row(zone=zone) for zone in (*range(1, 56), None)]
    rows += [make_row(at=IN_FEBRUARY, zone=zone) for zone in (None, 99, 55)]
    rows += [make_row(at=IN_FEBRUARY, zone=99, tip=0.0), make_row(at=IN_APRIL, zone=99)]
    assert_same_rows(
        answer(analytics.monthly_zone_ranking, rows),
        [
            *((JANUARY, zone, zone, 1, None, 0) for zone in range(1, 51)),
            (FEBRUARY, 1, 99, 2, None, 0),
            (FEBRUARY, 2, 55, 1, 55, 1),
            (FEBRUARY, 3, None, 1, 56, 1),
            (APRIL, 1, 99, 1, None, 0),
        ],
    )


def test_weekday_hour_demand(answer):
    wednesday_rows = [
        make_row(),
        make_row(miles=7.0, seconds=1200),
        make_row(at=noon_plus(days=7, hours=1)),
    ]
    expected = {
        (weekday, hour): (0, 0.0 if weekday == 3 else None, None)
        for weekday in range(1, 8)
        for hour in range(24)
    }
    expected |= {(3, 12): (2, 1.0, 18.0), (3, 13): (1, 0.5, 12.0)}
    actual = answer(analytics.weekday_hour_demand, wednesday_rows)
    assert_same_rows(actual, [(*key, *metrics) for key, metrics in expected.items()])


def test_zone_net_flow(answer):
    rows = [
        make_row(),
        make_row(at=noon_plus(hours=1), zone=None, to=1),
        make_row(at=noon_plus(hours=11, minutes=55)),
    ]
    assert_same_rows(
        answer(analytics.zone_net_flow, rows),
        [
            (1, NOON, 1, 0, -1),
            (1, noon_plus(hours=1), 0, 1, 0),
            (1, noon_plus(hours=11), 1, 0, -1),
            (2, NOON, 0, 1, 1),
            (2, noon_plus(hours=12), 0, 1, 1),
        ],
    )


def test_revenue_cube(answer):
    cube = collect_tuples(
        answer(
            analytics.revenue_cube,
            [make_row(), make_row(zone=None, fare=20.0, total=30.0)],
        )
    )
    assert Counter(cell[0] for cell in cube) == {
        grouping_id: 1 if grouping_id & 4 else 2 for grouping_id in range(16)
    }
    assert {
        (0, JANUARY, None, 1, 1, 1, 30.0, 20.0),
        (4, JANUARY, None, 1, 1, 2, 42.0, 15.0),
        (11, None, 1, None, None, 1, 12.0, 10.0),
        (15, None, None, None, None, 2, 42.0, 15.0),
    } <= set(cube)


def test_zone_payment_and_tips(answer):
    rows = [make_row(tip=tip) for tip in (5.0, 0.0, -1.0, 2.0, NAN, INF, None)]
    rows += [make_row(zone=2, payment_type=2), make_row(zone=9, payment_type=None)]
    assert_same_rows(
        answer(analytics.zone_payment_and_tips, rows),
        [
            (1, "Quay", 7, 0, 0, 0.5, 0.15),
            (2, "Quay", 0, 1, 0, None, None),
            (9, None, 0, 0, 1, None, None),
        ],
    )


def test_monthly_distribution_drift(answer):
    rows = [make_row(fare=fare) for fare in (5.0, 6.0, 7.0, 8.0)]
    rows += [make_row(at=IN_FEBRUARY, fare=fare, miles=3.0) for fare in (7.0, 9.0)]
    assert_same_rows(
        answer(quality.monthly_distribution_drift, [*rows, make_row(at=IN_APRIL)]),
        [
            ("fare_amount", FEBRUARY, 2, 4, 0.5),
            ("trip_distance", FEBRUARY, 2, 4, 1.0),
            ("trip_duration_min", FEBRUARY, 2, 4, 0.0),
        ],
    )


def test_export_overlap_audit(answer):
    monthly_rows = [
        make_row(),
        make_row(VendorID=2),
        make_row(tip=NAN, to=None, total=5.0),
    ]
    exported_rows = [
        make_row(),
        make_row(),
        monthly_rows[2],
        make_row(tip=3.0),
        make_row(at=noon_plus(days=1)),
    ]
    assert_same_rows(
        answer(quality.export_overlap_audit, monthly_rows, exported=exported_rows),
        [(NOON.date(), 3, 2, 17.0), (noon_plus(days=1).date(), 1, 0, 0.0)],
    )


def test_reissued_month_diff(answer):
    monthly_rows = [
        make_row(fare=9.0),
        make_row(tip=NAN),
        make_row(tip=NAN),
        make_row(tip=0.0),
        make_row(file_month=FEBRUARY),
    ]
    reissued_rows = [
        make_row(fare=9.5),
        make_row(tip=NAN, extra=1.0),
        make_row(tip=-0.0),
        make_row(fare=1.0),
    ]
    actual = answer(quality.reissued_month_diff, monthly_rows, reissued=reissued_rows)
    assert_same_rows(
        actual.select("file_month", "change_kind", "fare_amount"),
        [(JANUARY, "removed", 9.0), (JANUARY, "added", 9.5)],
    )


def test_vendor_quality_scorecard(answer):
    rows = [
        make_row(),
        make_row(),
        make_row(fare=1.0, total=-1.0),
        make_row(total=-1.0, passenger_count=0, to=99),
    ]
    rows.append(
        make_row(VendorID=None, payment_type=7, passenger_count=None, zone=None)
    )
    assert_same_rows(
        answer(quality.vendor_quality_scorecard, rows),
        [(JANUARY, 1, 4, 1, 0.25, 1, 1, 0, 1), (JANUARY, None, 1, 0, 0.0, 0, 1, 1, 1)],
    )


def test_stray_date_audit(answer):
    rows = [
        make_row(),
        make_row(),
        make_row(tip=0.0),
        make_row(at=datetime(2023, 12, 31)),
        make_row(at=IN_APRIL),
    ]
    assert_same_rows(
        answer(quality.stray_date_audit, [*rows, make_row(file_month=FEBRUARY)]),
        [
            (JANUARY, JANUARY, 0, 2, 24.0, 0.5),
            (JANUARY, date(2023, 12, 1), 13, 1, 12.0, 0.25),
            (JANUARY, APRIL, -3, 1, 12.0, 0.25),
            (FEBRUARY, JANUARY, 1, 1, 12.0, 1.0),
        ],
    )


def test_charge_total_audit(answer):
    unverifiable_rows = [make_row(total=None), make_row(tip=NAN), make_row(extra=INF)]
    balanced_rows = [
        make_row(),
        make_row(),
        make_row(extra=0.1, tax_amount=0.2, total=12.3),
        make_row(total=12.004),
    ]
    unbalanced_rows = [
        make_row(total=12.5),
        make_row(tip=None),
        make_row(airport_fee=1.25),
    ]
    actual = answer(
        quality.charge_total_audit, unverifiable_rows + balanced_rows + unbalanced_rows
    )
    assert_same_rows(actual, [(JANUARY, 1, 3, 4, 2, 1, 3.75)])


def test_mart_reconciliation(answer):
    feed_rows = [make_row(), make_row(at=IN_FEBRUARY, total=5.0), make_row(at=IN_APRIL)]
    assert_same_rows(
        answer(
            upkeep.mart_reconciliation,
            [make_row(), make_row(at=IN_FEBRUARY)],
            feed_rows,
        ),
        [
            (2025, 1, 1, 12.0, 1, 1, 12.0, False),
            (2025, 2, 2, 17.0, 1, 1, 12.0, True),
            (2025, 4, 1, 12.0, 0, 0, 0.0, True),
        ],
    )


def test_incremental_trip_merge_reports_weekly_counts(answer):
    sunday_night = datetime(2025, 4, 6, 23, 59, 59)
    monday = datetime(2025, 4, 7)
    first_week_rows = [
        make_row(),
        make_row(tip=NAN),
        make_row(tip=NAN),
        make_row(fare=1.0),
        make_row(fare=1.0),
    ]
    feed_rows = [record | {"received_at": sunday_night} for record in first_week_rows]
    feed_rows += [make_row(tip=tip, received_at=monday) for tip in (NAN, None, 1.0)]
    assert_same_rows(
        answer(upkeep.incremental_trip_merge, [make_row()], feed_rows),
        [(date(2025, 3, 31), 5, 2, 1, 2, 2), (monday.date(), 3, 0, 2, 1, 4)],
    )
