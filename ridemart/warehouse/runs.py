"""Compact small sorted files into larger ones without buffering a full output file in one task."""

import posixpath
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from ridemart import storage
from ridemart.session import run_concurrently, temporary_settings
from ridemart.warehouse.tables import Table

# Otherwise Spark runs a union of single-partition inputs as one task, which writes only one file.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def merge_sorted_runs(
    spark: SparkSession, table: Table, source: str, target: str, runs_per_file: int
) -> None:
    """Copy a table from ``source`` to ``target``, merging every ``runs_per_file`` runs into one file.

    A run is the output of one task of a range-partitioned sort. Adjacent runs are already in order,
    so a task only needs to stream them. Each partition directory is written separately because a
    partitioned write would sort the rows again.
    """
    pattern = "".join(f"{column}=*/" for column in table.partition_by) + "part-*"
    runs_by_dir = defaultdict(list)
    for run_path in sorted(
        storage.list_relative_paths(spark, source, pattern),
        key=lambda path: (_parse_partition_id(path), path),
    ):
        runs_by_dir[posixpath.dirname(run_path)].append(run_path)

    def read_run(run_path: str) -> DataFrame:
        return spark.read.schema(table.schema).parquet(
            storage.escape_glob(f"{source}/{run_path}")
        )

    def concat_runs(run_paths: Iterable[str]) -> DataFrame:
        # A single scan over all runs would order the files by size and lose the sort order.
        return (
            reduce(DataFrame.union, map(read_run, run_paths))
            .drop(*table.partition_by)
            .coalesce(1)
        )

    def write_partition(partition_dir: str) -> None:
        run_groups = groupby(
            runs_by_dir[partition_dir],
            lambda run_path: _parse_partition_id(run_path) // runs_per_file,
        )
        merged_df = reduce(
            DataFrame.union, (concat_runs(run_paths) for _, run_paths in run_groups)
        )
        merged_df.write.parquet(f"{target}/{partition_dir}", compression="snappy")

    with temporary_settings(spark, _DISABLE_UNION_PARTITIONING_CONF):
        run_concurrently(spark, write_partition, runs_by_dir)


def _parse_partition_id(run_path: str) -> int:
    """Return the Spark partition ID from a file name such as ``part-00012-...``."""
    return int(posixpath.basename(run_path).split("-")[1])
