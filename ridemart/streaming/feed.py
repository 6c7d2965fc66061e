"""The streaming source for incoming trip files, and helpers to run jobs on it."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridemart import storage
from ridemart.functions import clock
from ridemart.session import temporary_settings

log = logging.getLogger(__name__)

_LOG_INTERVAL_SECONDS = 10

# On local or mounted storage, the default checkpoint manager spawns several processes per rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

FEED_SCHEMA = """
    VendorID bigint,
    tpep_pickup_datetime timestamp_ntz,
    tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint,
    trip_distance double,
    RatecodeID bigint,
    store_and_fwd_flag string,
    PULocationID bigint,
    DOLocationID bigint,
    payment_type bigint,
    fare_amount double,
    extra double,
    tax_amount double,
    tip_amount double,
    tolls_amount double,
    improvement_surcharge double,
    total_amount double,
    congestion_surcharge double,
    airport_fee double,
    received_at timestamp_ntz
"""


def read_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with ``FEED_SCHEMA``."""
    # By default, Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class StreamJob:
    """A stream writer and the session settings used to initialize its state."""

    spark: SparkSession
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, checkpoint: str, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from ``checkpoint``.

        ``every`` is a trigger interval such as '1 minute'. If omitted, the query processes the
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = dict(self.settings)
        if storage.qualify_path(self.spark, checkpoint).startswith("file:"):
            settings |= _LOCAL_CHECKPOINT_CONF
        with temporary_settings(self.spark, settings):
            return (
                self.writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def run(self, checkpoint: str, every: str | None = None) -> None:
        """Start the query and await termination, logging each non-empty micro-batch."""
        query = self.start(checkpoint, every)
        last_logged_id = -1
        is_terminated = False
        while not is_terminated:
            is_terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > last_logged_id:
                    last_logged_id = progress.batchId
                    log.info(
                        "batch %d took %d ms", progress.batchId, progress.batchDuration
                    )


def replay_feed(
    recorded_df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    num_batches: int = 3,
) -> None:
    """Replay a recorded feed through a job in arrival order, in batches of roughly equal size.

    The job stops after each batch and resumes from its checkpoint for the next, as it does when
    a scheduler runs it.
    """
    spark = recorded_df.sparkSession
    replay_dir = storage.new_scratch_path(spark, "replay")
    input_dir = f"{replay_dir}/inbox"
    for batch_df in _split_by_arrival(recorded_df, num_batches):
        batch_df.write.mode("append").parquet(input_dir)
        job_factory(read_feed(spark, input_dir)).run(f"{replay_dir}/progress")


def _split_by_arrival(df: DataFrame, num_batches: int) -> list[DataFrame]:
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    arrival_seconds = clock.epoch_seconds("received_at")
    [end_times] = df.agg(
        F.percentile_approx(arrival_seconds, percentiles, accuracy=100)
    ).first()
    upper_bounds = [
        clock.from_epoch_seconds(F.lit(end + 1))
        for end in sorted(set(end_times or [0]))
    ]
    predicates = [
        F.lit(False),
        *(F.col("received_at") < bound for bound in upper_bounds),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]
