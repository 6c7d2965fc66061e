from datetime import date

import pytest

from ridemart.operators import demand, revenue, timeline
from tests.support import NOON, noon_plus, make_row, make_trips_df, collect_tuples


def test_reporting_gap_must_exceed_threshold(spark):
    pickups = [NOON, noon_plus(minutes=60), noon_plus(minutes=120, milliseconds=600)]
    rows = [
        make_row(at=pickup, VendorID=vendor)
        for pickup in pickups
        for vendor in (1, None)
    ]
    assert collect_tuples(timeline.reporting_gaps(make_trips_df(spark, rows))) == [
        (1, *pickups[1:], 60.01)
    ]


def test_peak_concurrency_uses_half_open_intervals_and_spans_midnight(spark):
    back_to_back = [make_row(), make_row(at=noon_plus(seconds=600))]
    ends_at_midnight = [make_row(at=noon_plus(hours=11), seconds=3600)]
    overnight = [
        make_row(at=noon_plus(days=2, hours=11, seconds=offset), seconds=7200)
        for offset in (0, 30)
    ]
    peaks = timeline.peak_concurrency(
        make_trips_df(spark, back_to_back + ends_at_midnight + overnight)
    )
    assert sorted(collect_tuples(peaks)) == [
        (date(2025, 1, 15), 1, NOON),
        (date(2025, 1, 17), 2, noon_plus(days=2, hours=11, seconds=30)),
        (date(2025, 1, 18), 2, noon_plus(days=2, hours=12)),
    ]


@pytest.mark.parametrize("slot_seconds", [10, 60, 600, 86_400])
def test_next_pickup_is_strictly_after_dropoff(spark, slot_seconds):
    dropoffs = [
        make_row(at=noon_plus(minutes=-10), zone=None, to=zone) for zone in (1, 2, 3, 4)
    ]
    waits = [(1, 0), (1, 30), (1, 900), (2, 3600), (3, 3600.000001), (4, -1)]
    pickups = [
        make_row(at=noon_plus(seconds=wait), zone=zone, to=None) for zone, wait in waits
    ]
    trips = make_trips_df(spark, dropoffs + pickups)
    assert sorted(
        collect_tuples(timeline.next_pickup_waits(trips, slot_seconds=slot_seconds))
    ) == [
        (1, 12, 1, 1, 0.5),
        (2, 12, 1, 1, 60.0),
        (3, 12, 1, 0, None),
        (4, 12, 1, 0, None),
    ]


def test_spike_detection_requires_four_weeks_of_trip_history(spark):
    baseline_rows = [make_row(at=noon_plus(weeks=week), zone=None) for week in range(4)]
    spike_rows = [
        make_row(at=noon_plus(days=day, minutes=i), zone=day)
        for day in (21, 28)
        for i in range(3)
    ]
    spikes = demand.demand_spikes(make_trips_df(spark, baseline_rows + spike_rows))
    assert collect_tuples(spikes) == [(28, date(2025, 2, 12), 3, 0.0, 3.0)]


def test_revenue_trend_uses_calendar_days_and_null_ratio_for_zero_denominator(spark):
    totals = {10: 0.0, 16: 5.0, 17: 7.0, 24: 14.0}
    rows = [
        make_row(at=noon_plus(days=day), total=total) for day, total in totals.items()
    ]
    assert sorted(
        collect_tuples(revenue.revenue_trend(make_trips_df(spark, rows)))
    ) == [
        (date(2025, 1, 25), 0.0, 0.0, 0.0, None),
        (date(2025, 1, 31), 5.0, 5.0, 5.0, None),
        (date(2025, 2, 1), 7.0, 12.0, 7.0, None),
        (date(2025, 2, 8), 14.0, 14.0, 21.0, 2.0),
    ]
