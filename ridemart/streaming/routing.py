"""Route incoming records by arrival delay, so late data can be backfilled instead of dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import clock
from ridemart.streaming.feed import FEED_SCHEMA, StreamJob

_DROPOFF_COLUMN = "tpep_dropoff_datetime"


def route_by_delay(
    feed_df: DataFrame, output_dir: str, late_after_hours: int = 24
) -> StreamJob:
    """Write every row unchanged to ``output_dir/lane=...``: on_time, late, future or undated.

    The file sink commits all partitions of a batch in one log entry, so a restart neither loses nor
    duplicates rows for readers that use :func:`read_routed_records`.
    """
    delay = F.col("received_at") - F.col(_DROPOFF_COLUMN)
    delay_category = (
        F.when(F.isnull(_DROPOFF_COLUMN), "undated")
        .when(delay < clock.seconds_interval(0), "future")
        .when(delay > clock.seconds_interval(late_after_hours * clock.HOUR), "late")
        .otherwise("on_time")
    )
    writer = (
        feed_df.withColumn("lane", delay_category)
        .writeStream.format("parquet")
        .partitionBy("lane")
    )
    return StreamJob(feed_df.sparkSession, writer.option("path", output_dir))


def read_routed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all committed rows. Filtering on ``lane`` enables partition pruning."""
    return spark.read.schema(f"{FEED_SCHEMA}, lane string").parquet(path)


def summarize_lanes(routed_df: DataFrame) -> DataFrame:
    """Return the row count and maximum delay in minutes per arrival date and ``lane``."""
    return routed_df.groupBy(
        F.to_date("received_at").alias("received_date"), "lane"
    ).agg(
        F.count("*").alias("row_count"),
        F.max(clock.minutes_between(_DROPOFF_COLUMN, "received_at")).alias(
            "max_delay_min"
        ),
    )
