"""Data quality queries: source profiling, rejected records and issues that cleaning misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.operators import audits, cleaning, profiling, routes, sketches, timeline
from ridemart.operators.clipping import clipped_fare_rates
from ridemart.operators.distributions import monthly_drift
from ridemart.operators.near_duplicates import cluster_near_duplicates
from ridemart.operators.reversals import net_of_reversals
from ridemart.rules import parse_rule_sets
from ridemart.sources.conform import conform
from ridemart.sources.dataset import (
    MONTHLY_FILES,
    LEGACY_EXPORT,
    REISSUED_FILES,
    RULE_SETS,
    ZONES,
    load_records,
    load_table,
    load_trips,
)
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.quarantine import quarantine_rejects
from ridemart.warehouse.tables import QUARANTINE


def raw_scan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per monthly file: row count, type, missing values and range.

    Run this before a load to detect bad source files. Nulls and NaNs are counted separately, and
    the range covers finite numbers only.
    """
    return profiling.profile_columns(
        load_table(spark, data_dir, MONTHLY_FILES), by="file_month"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's schema drift and the values that would be lost on load.

    A column's ``status`` is 'ok', 'retyped', 'missing' or 'extra'. Extra columns are dropped
    entirely, and retyped columns lose values that cannot be cast to the expected type.
    """
    monthly_report, legacy_report = (
        profiling.detect_schema_drift(load_table(spark, data_dir, name)).select(
            F.lit(name).alias("source"), "*"
        )
        for name in (MONTHLY_FILES, LEGACY_EXPORT)
    )
    return monthly_report.unionByName(legacy_report)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning stage.

    Each row is attributed to the first stage that removes it, so the final ``rows_out`` equals the
    clean trip count.
    """
    return cleaning.cleaning_funnel(load_records(spark, data_dir))


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows with all their rule violations, for inspection and repair.

    ``reason`` is the first violated rule, matching the cleaning funnel. Duplicates are retained.
    """
    warehouse = Warehouse.scratch(spark)
    quarantine_rejects(warehouse, load_records(spark, data_dir))
    return warehouse.read(QUARANTINE)


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trips and revenue retained under each candidate set of cleaning rules.

    Use this to evaluate threshold changes before applying them. Each row holds the full cleaning
    funnel for one rule set.
    """
    rule_sets = parse_rule_sets(load_table(spark, data_dir, RULE_SETS))
    return cleaning.compare_rule_sets(load_records(spark, data_dir), rule_sets)


def approx_rule_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail and central quantiles of raw distance, fare and duration to tune thresholds.

    Quantiles are computed per monthly file over all rows, including the invalid ones that the
    thresholds are meant to filter out. Each ``estimate`` is an observed value.
    """
    return sketches.estimate_rule_quantiles(load_records(spark, data_dir))


def fare_bound_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pickup zone's normal fare-per-mile range, as a basis for tighter thresholds.

    Outliers are removed iteratively until none remain, for at most ten iterations.
    """
    return clipped_fare_rates(load_trips(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated trips with their occurrence counts and source files.

    Cleaning deduplicates silently; this shows which vendors resend trips and whether files overlap.
    """
    return audits.find_duplicate_groups(load_records(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate trips, resent with timestamps shifted by seconds or a different tip.

    Cleaning treats them as distinct trips. ``excess_revenue`` is how much revenue is overstated if
    only the most expensive trip in each cluster is real.
    """
    return cluster_near_duplicates(load_records(spark, data_dir))


def export_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy export's trips that already exist in the monthly files.

    Run this before loading the export. It lacks vendor and rate code, so its ``known_trips`` would
    not be deduplicated and ``known_revenue`` would be double-counted.
    """
    legacy_records = load_records(spark, data_dir, LEGACY_EXPORT)
    return audits.export_overlap(legacy_records, load_records(spark, data_dir))


def reissued_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that a corrected monthly file adds or removes.

    Review this before a backfill. Trips have no id, so a corrected value appears as one 'removed'
    trip and one 'added' trip.
    """
    reissued = load_records(spark, data_dir, REISSUED_FILES)
    return audits.diff_reissued_files(load_records(spark, data_dir), reissued)


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected rows and suspect values per vendor and monthly file.

    Suspect values pass validation and reach the KPIs: a negative total, no passengers, an unmapped
    payment code, or a zone missing from the lookup table.
    """
    zones = load_table(spark, data_dir, ZONES)
    return audits.vendor_scorecard(load_records(spark, data_dir), zones)


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in which a vendor reported no trips.

    This distinguishes outages from drops in demand, which have the same effect on the KPIs.
    """
    return timeline.reporting_gaps(load_trips(spark, data_dir))


def stray_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pickup months in each monthly file to detect late records and incorrect timestamps.

    ``months_late`` is 0 for the file's own month and negative for pickups dated after it.
    """
    return audits.audit_pickup_months(load_records(spark, data_dir))


def charge_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals against the sum of their itemized charges, per monthly file and vendor.

    Revenue is computed from totals, and cleaning drops the charge columns needed to verify them.
    ``absolute_gap`` is the sum of absolute differences in dollars.
    """
    raw_df = load_table(spark, data_dir, MONTHLY_FILES)
    return audits.reconcile_charges(
        conform(raw_df, "file_month", *audits.OTHER_CHARGES)
    )


def reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue before and after excluding trips cancelled by a reversal.

    Cleaning rejects a refund for its negative fare but keeps the original charge, so the published
    revenue is ``gross_revenue``.
    """
    return net_of_reversals(load_records(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route.

    Fixed thresholds cannot catch a $90 fare for a short trip. Routes with fewer than ten trips are
    excluded.
    """
    return routes.fare_outliers(load_trips(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distance, fare and duration distributions.

    ``ks_distance`` ranges from 0 (identical distributions) to 1. A spike suggests a new tariff or
    a change in the meters.
    """
    return monthly_drift(load_trips(spark, data_dir))
