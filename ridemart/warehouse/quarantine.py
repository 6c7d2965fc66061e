"""Quarantine rejected records and reprocess them when the cleaning rules are relaxed."""

from pyspark.sql import DataFrame

from ridemart.functions import clock
from ridemart.operators.cleaning import rejected_records
from ridemart.rules import STANDARD_RULES, CleaningRules
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.incremental import Delivery, merge_records
from ridemart.warehouse.tables import QUARANTINE


def quarantine_rejects(
    warehouse: Warehouse, records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> None:
    """Overwrite the quarantine table with the rejected ``records`` and their rejection reasons."""
    warehouse.write(QUARANTINE, rejected_records(records, rules))


def reprocess_quarantined(
    warehouse: Warehouse, relaxed_rules: CleaningRules
) -> Delivery:
    """Merge the quarantined records that pass ``relaxed_rules`` into the trip table.

    If no limit is stricter than before, the result matches a full refresh under the new rules at a
    fraction of the cost. The quarantine table is not modified, so this is safe to rerun.
    """
    records = warehouse.read(QUARANTINE).withColumn(
        "trip_duration_min", clock.trip_duration_minutes()
    )
    records = records.selectExpr("*", "trip_duration_min IS NOT NULL AS has_times")
    return merge_records(warehouse, records, relaxed_rules)
