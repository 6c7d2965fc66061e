import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ridemart.functions import clock, money, periods, text
from ridemart.session import create_local_dataframe
from tests.support import INF, NAN, NOON, collect_tuples


def aggregate_groups(spark, groups, *agg_exprs):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    df = create_local_dataframe(spark, rows, "no int, x double").repartition(5)
    return [
        values
        for _, *values in collect_tuples(df.groupBy("no").agg(*agg_exprs).orderBy("no"))
    ]


def round_to_cents(amount):
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [
            Decimal(rng.randint(-90_000, 90_000)) / scale
            for _ in range(rng.choice([2, 4, 7]))
        ]
        for scale in (100, 100, 1000)
        for _ in range(200)
    ]
    agg_exprs = money.exact_sum("x"), money.rounded_sum("x"), money.rounded_mean("x")
    assert aggregate_groups(
        spark, [map(float, group) for group in groups], *agg_exprs
    ) == [
        [
            float(sum(group)),
            round_to_cents(sum(group)),
            round_to_cents(sum(group) / len(group)),
        ]
        for group in groups
    ]


def test_aggregates_keep_cent_precision_across_magnitudes(spark):
    rng = random.Random(3)
    groups = [
        [
            Decimal(rng.randint(-(2**bits), 2**bits)) / 100
            for _ in range(rng.choice([2, 6]))
        ]
        for bits in range(15, 50)
        for _ in range(100)
    ]
    agg_exprs = money.exact_sum("x"), money.rounded_mean("x")
    assert aggregate_groups(
        spark, [map(float, group) for group in groups], *agg_exprs
    ) == [
        [float(sum(group)), round_to_cents(sum(group) / len(group))] for group in groups
    ]


def test_mean_just_below_half_cent_rounds_down(spark):
    amounts_df = spark.range(2_000_001).selectExpr(
        "if(id < 1000000, 12.35D, 12.34D) AS x"
    )
    assert amounts_df.agg(money.rounded_mean("x")).first()[0] == 12.34


def test_aggregates_skip_nulls_and_propagate_extreme_values(spark):
    groups = [[None], [None, 1.5], [1.0, NAN], [1.0, INF], [INF, -INF], [1e300, 1.0]]
    groups.append([1e18, 0.03, -1e18])
    actual = aggregate_groups(
        spark, groups, money.rounded_sum("x"), money.rounded_mean("x")
    )
    assert str(actual) == str(
        [
            [None, None],
            [1.5, 1.5],
            [NAN, NAN],
            [INF, INF],
            [NAN, NAN],
            [1e300, 5e299],
            [0.03, 0.01],
        ]
    )


def test_trip_duration_minutes_rounds_half_up(spark):
    durations = range(-100, 20_000)
    timestamps = [(NOON, NOON + timedelta(seconds=seconds)) for seconds in durations]
    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    actual = collect_tuples(
        create_local_dataframe(spark, timestamps, schema).select(
            clock.trip_duration_minutes()
        )
    )
    assert actual == [(round_to_cents(Decimal(seconds) / 60),) for seconds in durations]


def test_time_buckets_ignore_dst_and_support_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    df = create_local_dataframe(spark, zip(timestamps), "time timestamp_ntz")
    assert collect_tuples(df.select(clock.time_bucket_start("time", clock.HOUR))) == [
        (datetime(2025, 3, 9, 2),),
        (datetime(1969, 12, 31, 23),),
    ]


def test_day_filter_matches_only_requested_dates(spark):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(400)]
    df = create_local_dataframe(spark, zip(days), "day date").withColumns(
        clock.hour_columns("day")
    )
    target_days = [date(2024, 2, 29), date(2025, 1, 3)]
    assert collect_tuples(df.filter(periods.on_days(target_days)), "day") == list(
        zip(target_days)
    )
    assert df.filter(periods.on_days([])).isEmpty()


def test_hour_filter_matches_only_requested_hours(spark):
    target_hours = [
        datetime(1, 1, 1),
        datetime(2025, 1, 9, 23),
        datetime(2025, 3, 9, 2),
    ]
    hours = [
        target_hours[0],
        *(datetime(2025, 1, 1) + timedelta(hours=i) for i in range(2000)),
    ]
    df = create_local_dataframe(spark, zip(hours), "at timestamp_ntz")
    df = df.withColumns(clock.hour_columns("at"))
    assert collect_tuples(df.filter(periods.in_hours(target_hours)), "at") == list(
        zip(target_hours)
    )
    assert df.filter(periods.in_hours([])).isEmpty()


def test_number_formatting_matches_python(spark):
    rng = random.Random(2)
    values = [0.125, 0.375, 2.675, 0.25, -5.0, 1234567.895]
    values += [rng.randint(10**3, 10**7) / 1000 for _ in range(2000)]
    df = create_local_dataframe(spark, zip(values), "x double").withColumn(
        "n", F.floor("x")
    )
    formatted_columns = (
        text.revenue_text("x"),
        text.fare_text("x"),
        text.minutes_text("x"),
    )
    assert collect_tuples(df.select(*formatted_columns, text.count_text("n"))) == [
        (f"${x:,.2f}", f"${x:.2f}", f"{x:.1f} min", f"{math.floor(x):,}")
        for x in values
    ]


def test_hour_zone_payment_and_column_labels(spark):
    df = create_local_dataframe(spark, zip([0, 1, 5, 12, 23]), "n int")
    labels = text.hour_label("n"), text.zone_label("n"), text.payment_label("n")
    assert collect_tuples(df.select(*labels)) == [
        ("12 AM", "Zone 0", "Unknown"),
        ("1 AM", "Zone 1", "Credit Card"),
        ("5 AM", "Zone 5", "Unknown"),
        ("12 PM", "Zone 12", "Unknown"),
        ("11 PM", "Zone 23", "Unknown"),
    ]
    assert text.column_title("avg_duration_min") == "Avg Duration Min"
