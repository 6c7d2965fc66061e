"""Load a dataset: a directory with one ``NAME.parquet`` file or subdirectory per input table."""

from pyspark.sql import DataFrame, SparkSession

from ridemart.operators.cleaning import clean_trips
from ridemart.sources.conform import conform

MONTHLY_FILES = "raw_trips"
REISSUED_FILES = "reissued_trips"
FEED = "trip_feed"
LEGACY_EXPORT = "export_trips"
ZONES = "taxi_zones"
RULE_SETS = "rule_sets"

_INGEST_METADATA_COLUMNS = ("file_month", "received_at")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def load_records(
    spark: SparkSession, data_dir: str, name: str = MONTHLY_FILES
) -> DataFrame:
    """Load and conform a trip table, keeping its ingestion metadata columns."""
    raw_df = load_table(spark, data_dir, name)
    return conform(
        raw_df, *(name for name in _INGEST_METADATA_COLUMNS if name in raw_df.columns)
    )


def load_trips(
    spark: SparkSession, data_dir: str, name: str = MONTHLY_FILES
) -> DataFrame:
    """Load a trip table and apply the standard cleaning rules."""
    return clean_trips(load_records(spark, data_dir, name))
