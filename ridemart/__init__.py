"""A taxi trip warehouse on PySpark: cleaning, KPI tables, reports, streams and models."""

from ridemart.operators.cleaning import clean_trips, cleaning_funnel
from ridemart.rules import CleaningRules
from ridemart.sources.conform import conform
from ridemart.sources.files import TripFiles
from ridemart.warehouse.catalog import Warehouse
from ridemart.warehouse.publish import bootstrap
from ridemart.warehouse.refresh import refresh, roll_back

__all__ = [
    "CleaningRules",
    "TripFiles",
    "Warehouse",
    "bootstrap",
    "clean_trips",
    "cleaning_funnel",
    "conform",
    "refresh",
    "roll_back",
]
