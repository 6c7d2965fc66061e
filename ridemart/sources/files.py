"""Read all trip files that match a pattern as one table, handling schema drift."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemart.errors import MissingColumnsError, UnreadableInputError
from ridemart.sources.conform import conform
from ridemart.sources.footers import read_footer_schema
from ridemart.storage import escape_glob, list_files, read_files_recursively

# Match the year and month in trips_2025-01.parquet or file_month=2025-01-01/part-0.parquet.
_PARTITION_MONTH_PATTERN = r"file_month=(\d{4}-\d{2})"
_FILENAME_MONTH_PATTERN = r"(?<!\d)(\d{4}-\d{2})(?:-01)?[._][^/]*$"


class FileGroup(NamedTuple):
    """Files that share a schema: the file count, an example path and a DataFrame of their rows."""

    schema: StructType
    size: int
    example: str
    rows: DataFrame


@dataclass(frozen=True)
class TripFiles:
    """The Parquet files that match a pattern, grouped by schema.

    Column names and types change over the years, and a single Spark scan fails on files whose
    physical types differ, so files are read with one scan per distinct schema.
    ``fingerprint`` changes whenever a file is added, removed or rewritten.
    """

    groups: list[FileGroup]
    fingerprint: str

    @classmethod
    def find(cls, spark: SparkSession, pattern: str) -> "TripFiles":
        """Recursively discover trip files from a file path, directory or glob pattern.

        Footers are read on the executors and aggregated by schema, so the number of jobs does not
        depend on the number of files. Files with the most common schema are read by scanning the
        pattern and excluding the other files. Only those excluded paths are collected.
        """
        files_df = _list_source_files(spark, pattern).withColumn(
            "layout", read_footer_schema(spark, "path")
        )
        schema_stats = _group_files_by_schema(files_df)
        if not schema_stats:
            raise UnreadableInputError(f"no trip files match {pattern}")
        most_common, *less_common = schema_stats
        other_files = (
            files_df.filter(F.col("layout") != most_common.layout).collect()
            if less_common
            else []
        )

        groups = []
        for stats in schema_stats:
            schema = spark.read.parquet(escape_glob(stats.example)).schema
            reader = spark.read.format("parquet").schema(schema)
            if stats is most_common:
                has_other_schema = F.col("_metadata.file_path").isin(
                    [file.uri for file in other_files]
                )
                df = read_files_recursively(reader, spark, [pattern]).filter(
                    ~has_other_schema
                )
            else:
                paths = [
                    escape_glob(file.path)
                    for file in other_files
                    if file.layout == stats.layout
                ]
                df = read_files_recursively(reader, spark, paths)
            groups.append(FileGroup(schema, stats.size, stats.example, df))
        return cls(
            groups, "-".join(f"{stats.size}:{stats.versions}" for stats in schema_stats)
        )

    def records(self) -> DataFrame:
        """Return the conformed records from all files."""
        return self._read(conform)

    def monthly_records(self) -> DataFrame:
        """Return conformed records with ``file_month``, derived from the file path if missing."""
        return self._read(
            lambda raw_df: conform(_with_file_month(raw_df), "file_month")
        )

    def _read(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        dfs = []
        for group in self.groups:
            try:
                dfs.append(transform(group.rows))
            except MissingColumnsError as error:
                raise MissingColumnsError(f"{group.example}: {error}") from None
        return reduce(DataFrame.unionByName, dfs)


def _with_file_month(raw_df: DataFrame) -> DataFrame:
    if "file_month" in raw_df.columns:
        return raw_df
    month_exprs = (
        F.regexp_extract("_metadata.file_path", pattern, 1).try_cast("date")
        for pattern in (_PARTITION_MONTH_PATTERN, _FILENAME_MONTH_PATTERN)
    )
    return raw_df.withColumn("file_month", F.coalesce(*month_exprs))


def _list_source_files(spark: SparkSession, pattern: str) -> DataFrame:
    try:
        return list_files(spark, pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise UnreadableInputError(f"no trip files match {pattern}") from error


def _group_files_by_schema(files_df: DataFrame) -> list[Row]:
    """Return one row per schema, most common first, with a file metadata hash in ``versions``."""
    stats_df = files_df.groupBy("layout").agg(
        F.count("*").alias("size"),
        F.min("path").alias("example"),
        F.bit_xor(F.xxhash64("path", "length", "modified")).alias("versions"),
    )
    try:
        return sorted(stats_df.collect(), key=lambda row: (-row.size, row.example))
    except Py4JJavaError as error:
        cause = error.java_exception.getCause() or error.java_exception
        raise UnreadableInputError(
            f"cannot read a trip file: {cause.getMessage()}"
        ) from error
