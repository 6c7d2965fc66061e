"""Data quality audits of source files, for issues that cleaning silently drops or misses."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.errors import MissingColumnsError
from ridemart.functions import clock, money
from ridemart.functions.text import PAYMENT_LABELS
from ridemart.operators.cleaning import distinct_valid_trips
from ridemart.operators.joins import with_zone_column
from ridemart.operators.kpis import revenue, trip_count
from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.schema import ROUTE_KEY, TRIP_COLUMNS, TRIP_KEY
from ridemart.storage import materialize

# Source charge columns dropped by cleaning; with the fare and tip they should sum to the total.
OTHER_CHARGES = (
    "extra",
    "tax_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

_VENDOR_FILE_KEY = ("file_month", "vendor_id")


def find_duplicate_groups(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return duplicated valid trips with their row count, file count, and first and last file."""
    return (
        records.filter(rules.accepts())
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("copies"),
            _count_files(file_months(records)).alias("files"),
            F.min("file_month").alias("first_file"),
            F.max("file_month").alias("last_file"),
        )
        .filter("copies > 1")
        .select(*TRIP_COLUMNS, "copies", "files", "first_file", "last_file")
    )


def _count_files(months: list[date]) -> Column:
    """Count distinct files per group with a bitmap; ``count_distinct`` would add a shuffle."""
    file_index = (
        F.array_position(F.lit(months).cast("array<date>"), F.col("file_month")) - 1
    )
    word = F.floor(file_index / 64)
    bit = (file_index % 64).cast("int")
    flag = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    masks = [
        F.bit_or(F.when(word == i, flag).otherwise(0))
        for i in range(len(months) // 64 + 1)
    ]
    return sum(map(F.bit_count, masks)).cast("bigint")


def vendor_scorecard(
    records: DataFrame, zones: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count rejected rows, and valid rows with suspect values, per file and vendor.

    Records are pre-aggregated by route, so the zone lookup joins to routes instead of raw records.
    """
    is_known_payment = f"payment_type IN ({', '.join(map(str, PAYMENT_LABELS))})"
    quality_checks = {
        "negative_totals": "total_amount < 0",
        "no_passengers": "(passenger_count >= 1) IS NOT TRUE",
        "unmapped_payments": f"({is_known_payment}) IS NOT TRUE",
    }
    routes = (
        records.withColumn("passes", rules.accepts())
        .groupBy(*_VENDOR_FILE_KEY, *ROUTE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("passes").alias("passed"),
            *(
                F.expr(f"count_if(passes AND {condition}) AS {name}")
                for name, condition in quality_checks.items()
            ),
        )
    )
    routes = with_zone_column(
        routes, zones, "pickup_location_id", F.lit(True), "from_listed"
    )
    routes = with_zone_column(
        routes, zones, "dropoff_location_id", F.lit(True), "to_listed"
    )
    row_count = F.sum("row_count")
    rejected_count = F.expr("sum(row_count - passed)")
    return routes.groupBy(*_VENDOR_FILE_KEY).agg(
        row_count.alias("row_count"),
        rejected_count.alias("rejected"),
        (rejected_count / row_count).alias("reject_share"),
        *(F.sum(name).alias(name) for name in quality_checks),
        F.expr("sum(if(from_listed AND to_listed, 0, passed)) AS unlisted_zones"),
    )


def audit_pickup_months(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Break down each file's trips by actual pickup month, cleaning each file independently."""
    months_late = F.expr(
        "(year(file_month) - year(pickup_month)) * 12 + month(file_month) - month(pickup_month)"
    )
    file_trip_count = F.sum("total_trips").over(Window.partitionBy("file_month"))
    return (
        distinct_valid_trips(records, rules, within=("file_month",))
        .withColumn("pickup_month", clock.pickup_month())
        .groupBy("file_month", "pickup_month")
        .agg(months_late.alias("months_late"), trip_count(), revenue())
        .withColumn("file_share", F.col("total_trips") / file_trip_count)
    )


def reconcile_charges(records: DataFrame) -> DataFrame:
    """Count totals equal to, above and below the sum of their charges, per file and vendor.

    ``records`` must include :data:`OTHER_CHARGES`. Null charges are treated as 0. Rows with a null
    total or a non-finite amount are counted as unchecked.
    """
    charge_cols = ("fare_amount", "tip_amount", *OTHER_CHARGES)
    gap_sql = (
        f"total_amount - ({' + '.join(f'coalesce({name}, 0)' for name in charge_cols)})"
    )
    return (
        records.withColumn(
            "gap_cents", F.when(money.is_finite(gap_sql), money.cents(gap_sql))
        )
        .groupBy(*_VENDOR_FILE_KEY)
        .agg(
            F.expr("count_if(gap_cents IS NULL) AS rows_unchecked"),
            F.expr("count_if(gap_cents = 0) AS rows_balanced"),
            F.expr("count_if(gap_cents > 0) AS rows_over"),
            F.expr("count_if(gap_cents < 0) AS rows_under"),
            F.expr("coalesce(sum(abs(gap_cents)), 0) / 100 AS absolute_gap"),
        )
    )


def diff_reissued_files(
    original: DataFrame, reissued: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the trips added or removed by each reissued file.

    A single aggregation deduplicates and compares both versions, whereas two set differences would
    shuffle each version twice.
    """
    superseded = original.filter(F.col("file_month").isin(file_months(reissued)))
    versions = superseded.withColumn("is_new", F.lit(False)).unionByName(
        reissued.withColumn("is_new", F.lit(True))
    )
    return (
        versions.filter(rules.accepts())
        .groupBy(*TRIP_KEY, "file_month")
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
        .filter("in_new != in_old")
        .selectExpr(
            "file_month", "if(in_new, 'added', 'removed') AS change_kind", *TRIP_COLUMNS
        )
    )


def file_months(records: DataFrame) -> list[date]:
    """Return the sorted distinct ``file_month`` values in ``records``."""
    months = [month for (month,) in records.select("file_month").distinct().collect()]
    if None in months:
        raise MissingColumnsError(
            "a monthly file needs a file_month column or YYYY-MM in its name"
        )
    return sorted(months)


def export_overlap(
    export: DataFrame,
    loaded: DataFrame,
    ignored_cols: tuple[str, ...] = ("vendor_id", "rate_code_id"),
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Count the export's trips per pickup date, and how many already exist in ``loaded``.

    Trips are matched on all trip key columns except ``ignored_cols``, which the export does not
    provide. Loaded records are first filtered to the export's pickup dates, which keeps the shuffle
    small when the export overlaps only a short part of a long history.
    """
    match_keys = [name for name in TRIP_KEY if name not in ignored_cols]
    trip_date = clock.pickup_date().alias("trip_date")
    export_dates = materialize(
        export.filter(rules.accepts()).select(trip_date).distinct()
    )
    export_trips = distinct_valid_trips(export, rules).select(
        *match_keys, F.lit(False).alias("is_loaded")
    )
    loaded_candidates = (
        loaded.filter(rules.accepts())
        .select(*match_keys, F.lit(True).alias("is_loaded"), trip_date)
        .join(export_dates, "trip_date", "left_semi")
        .drop("trip_date")
    )
    return (
        export_trips.unionByName(loaded_candidates)
        .groupBy(*match_keys)
        .agg(
            F.count_if(~F.col("is_loaded")).alias("trips"),
            F.bool_or("is_loaded").alias("is_known"),
        )
        .filter("trips > 0")
        .groupBy(trip_date)
        .agg(
            F.sum("trips").alias("total_trips"),
            F.expr("sum(if(is_known, trips, 0)) AS known_trips"),
            money.exact_sum("if(is_known, trips * total_amount, 0)").alias(
                "known_revenue"
            ),
        )
    )
