"""Reconcile reversals: trip records resubmitted with negated amounts to cancel a charge.

Cleaning drops reversals for their negative fare but keeps the original charge, so published revenue
is overstated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import money
from ridemart.operators.cleaning import clean_trips, deduplicate_trips
from ridemart.operators.joins import join_null_safe
from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.schema import MONTH_KEY, TRIP_KEY
from ridemart.storage import materialize

_SHARED_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
)
_NEGATED_COLUMNS = ("fare_amount", "total_amount")

MATCH_COLUMNS = (*_SHARED_COLUMNS, *_NEGATED_COLUMNS)
MATCH_KEY = tuple(name for name in TRIP_KEY if name in MATCH_COLUMNS)


def reversed_charges(records: DataFrame) -> DataFrame:
    """Return reversal records with the fare and total negated to match the original charge."""
    reversals = records.filter(F.col("fare_amount") < 0)
    return reversals.withColumns({name: -F.col(name) for name in _NEGATED_COLUMNS})


def net_of_reversals(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return total trips, cancelled trips, and gross and net revenue per pickup month.

    Matching is one-to-one, so it is enough to take the smaller of the trip and reversal counts per
    match key, without pairing individual rows. Unmatched trips, which are the vast majority, form
    one group per month and are aggregated map-side.
    """
    reversals = deduplicate_trips(reversed_charges(records))
    reversal_counts = materialize(
        reversals.groupBy(*MATCH_KEY).agg(F.count("*").alias("reversals"))
    )
    matched_key = F.when(F.isnotnull("reversals"), F.struct(*MATCH_KEY))
    group_totals = (
        join_null_safe(clean_trips(records, rules), reversal_counts, MATCH_KEY, "left")
        .groupBy(*MONTH_KEY, matched_key, "reversals")
        .agg(
            F.count("*").alias("trips"),
            money.exact_sum("total_amount").alias("revenue"),
        )
        .withColumn("cancelled", F.least("trips", F.coalesce("reversals", F.lit(0))))
    )
    net_revenue_sql = (
        "if(cancelled < trips, revenue * ((trips - cancelled) / trips), 0)"
    )
    return group_totals.groupBy(*MONTH_KEY).agg(
        F.sum("trips").alias("total_trips"),
        F.sum("cancelled").alias("cancelled_trips"),
        money.exact_sum("revenue").alias("gross_revenue"),
        money.exact_sum(net_revenue_sql).alias("net_revenue"),
    )
