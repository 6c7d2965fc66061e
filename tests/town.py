"""Synthetic taxi data with known patterns and injected faults, plus plain-Python reference cleaning.

Twelve zones form three districts, and most trips stay within their district. Each zone has one of
four peak hours, daytime speeds are lower, fares follow a fixed tariff, and tip probability varies
by district.
"""

import math
import random
from collections import namedtuple
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pyarrow as pa

from ridemart.schema import SOURCE_COLUMNS, TRIP_COLUMNS
from tests.support import (
    ARRIVAL_SCHEMA,
    INF,
    NAN,
    to_legacy_export,
    make_row,
    write_parquet,
)

ZONES = range(1, 13)
BUSY_HOURS = (2, 8, 14, 20)
BASE_FARE, PER_MILE, PER_MINUTE = 3.0, 2.0, 0.5
JANUARY = date(2025, 1, 1)

Trip = namedtuple("Trip", [*TRIP_COLUMNS, "minutes"])

_FAULT_OVERRIDES = [
    *({column.source_name: None} for column in SOURCE_COLUMNS),
    *({"trip_distance": miles} for miles in (NAN, INF, -1.0, 0.0, 0.09, 0.1, 200.01)),
    *(
        {"fare_amount": fare, "RatecodeID": 5}
        for fare in (NAN, 2.49, 2.5, 1000.0, 1000.01)
    ),
    *({"total_amount": total} for total in (NAN, -4.5, 0.0, -0.0)),
    {"tip_amount": -0.0},
    {"tip_amount": NAN, "payment_type": 4},
    {"PULocationID": 2**62},
    {"DOLocationID": -3},
    {"payment_type": 7},
    {"passenger_count": 0},
]


@dataclass(frozen=True)
class SyntheticDataset:
    """A dataset directory, its raw monthly rows, and the cleaned monthly and feed trips."""

    folder: str
    rows: list[dict]
    trips: list[Trip]
    feed_trips: list[Trip]

    @classmethod
    def build(cls, folder):
        rng = random.Random(7)
        rows = _generate_raw_rows(rng, 7000, datetime(2024, 12, 1), days=121)
        feed = _generate_raw_rows(
            rng, 900, datetime(2025, 3, 29), days=18
        ) + rng.sample(rows, 40)
        feed = [
            {**record, "received_at": _generate_arrival_time(rng, record)}
            for record in feed
        ]
        reissued = [
            {**record, "fare_amount": 77.0} if rng.random() < 0.03 else record
            for record in rows
            if record["file_month"] == JANUARY and rng.random() < 0.95
        ]
        legacy_rows = (
            _generate_raw_rows(rng, 300, datetime(2024, 11, 20), days=10) + rows[:60]
        )

        write_parquet(folder / "raw_trips.parquet", rows)
        write_parquet(folder / "trip_feed.parquet", feed, ARRIVAL_SCHEMA)
        write_parquet(folder / "reissued_trips.parquet", reissued)
        write_parquet(folder / "export_trips.parquet", to_legacy_export(legacy_rows))
        write_parquet(folder / "taxi_zones.parquet", _make_zone_lookup())
        write_parquet(folder / "rule_sets.parquet", _make_rule_sets())
        return cls(str(folder), rows, clean_rows(rows), clean_rows(feed))


def get_district_index(zone):
    return (zone - 1) // 4


def minutes_of(record):
    start = record["tpep_pickup_datetime"]
    end = record["tpep_dropoff_datetime"]
    if start is None or end is None:
        return None
    duration = end.replace(microsecond=0) - start.replace(microsecond=0)
    return round(duration.total_seconds() / 60, 2)


def filter_valid_rows(rows):
    """Return the rows that pass the standard validation rules as trips, including duplicates."""
    trips = [
        Trip(*(r[c.source_name] for c in SOURCE_COLUMNS), minutes_of(r)) for r in rows
    ]
    return [
        trip
        for trip in trips
        if None
        not in (trip.minutes, trip.trip_distance, trip.fare_amount, trip.total_amount)
        and not math.isnan(trip.total_amount)
        and 0.1 <= trip.trip_distance <= 200
        and 2.5 <= trip.fare_amount <= 1000
        and 1 <= trip.minutes <= 300
    ]


def clean_rows(rows):
    """Return deduplicated valid trips. All NaNs share one object, so they match within tuples."""
    return list(dict.fromkeys(filter_valid_rows(rows)))


def _generate_trip_row(rng, start, days):
    pickup_zone = rng.choice([1] * 4 + list(ZONES))
    district_zones = [
        zone
        for zone in ZONES
        if get_district_index(zone) == get_district_index(pickup_zone)
    ]
    dropoff_zone = rng.choice(district_zones if rng.random() < 0.9 else ZONES)
    hour = rng.gauss(BUSY_HOURS[pickup_zone % 4] + 0.5, 1.5) % 24
    pickup_at = start + timedelta(days=rng.randrange(days), seconds=int(hour * 3600))
    miles = round((1 + abs(pickup_zone - dropoff_zone)) * rng.uniform(0.85, 1.15), 2)
    seconds = round(
        miles * (330 if 6 <= pickup_at.hour < 18 else 140) * rng.uniform(0.9, 1.1)
    )
    fare = round(BASE_FARE + PER_MILE * miles + PER_MINUTE * seconds / 60, 2)
    payment_type = rng.choice([1, 1, 1, 1, 1, 2, 2, 0, 3, 5, 6])
    is_tipped = (
        payment_type == 1
        and rng.random() < (0.9, 0.5, 0.15)[get_district_index(pickup_zone)]
    )
    tip = round(fare / 5, 2) * is_tipped
    return make_row(
        pickup_at,
        seconds,
        pickup_zone,
        dropoff_zone,
        miles,
        fare,
        tip,
        round(fare + tip + 0.5, 2),
    ) | {
        "VendorID": rng.choice([1, 1, 2]),
        "payment_type": payment_type,
        "tax_amount": rng.choice([0.5] * 8 + [None, 1.0]),
        "file_month": pickup_at.date().replace(day=1),
    }


def _generate_raw_rows(rng, count, start, days):
    rows = []
    for _ in range(count):
        record, fault_draw = _generate_trip_row(rng, start, days), rng.random()
        if fault_draw < 0.08:
            record |= rng.choice(_FAULT_OVERRIDES)
        elif fault_draw < 0.083:
            record = _shift_timestamps(
                record, days=rng.choice([-21_000, -8_000, 6_000])
            )
        elif fault_draw < 0.12:
            record = _shift_timestamps(record, milliseconds=rng.randrange(1000))
        elif fault_draw < 0.14:
            rows += [
                _shift_timestamps(record, seconds=7 * step)
                for step in range(1, rng.randint(2, 4))
            ]
        elif fault_draw < 0.17:
            negated = {name: -record[name] for name in ("fare_amount", "total_amount")}
            rows += [record | negated | {"payment_type": 4}] * rng.randint(1, 2)
        rows.append(record)
        if rng.random() < 0.03:
            rows += [record | {"extra": 1.0}, record | {"file_month": date(2025, 3, 1)}]
    return rows


def _shift_timestamps(record, **offset):
    timestamp_columns = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return record | {
        name: record[name] + timedelta(**offset) for name in timestamp_columns
    }


def _generate_arrival_time(rng, record):
    delay = timedelta(hours=rng.choice([0] * 12 + [30, 72, 80]))
    return max(record["received_at"], datetime(2025, 4, 1)).replace(second=0) + delay


def _make_zone_lookup():
    district_names = ["Old Town", "Île Verte", None]
    return pa.table(
        {
            "location_id": list(ZONES),
            "district": [district_names[get_district_index(zone)] for zone in ZONES],
            "zone_name": [f"Square {zone // 2} " for zone in ZONES],
            "service_area": ["core" if zone < 5 else None for zone in ZONES],
        }
    )


def _make_rule_sets():
    return pa.table(
        {
            "rule_set": ["standard", "open", "swapped", "narrow"],
            "min_distance": [0.1, None, 200.0, 2.0],
            "max_distance": [200.0, NAN, 0.1, 2.0],
            "min_fare": [2.5, None, 2.5, -50.0],
            "max_fare": [1000.0, None, 1000.0, 12.0],
            "min_minutes": [1.0, NAN, 1.0, 4.5],
            "max_minutes": [300.0, None, 300.0, INF],
        }
    )
