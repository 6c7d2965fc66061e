"""Read and write a warehouse database registered in the Spark session catalog."""

import json
import logging
import math
import re
import secrets
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemart import storage
from ridemart.commit_log import CommitLog
from ridemart.errors import ConcurrentWriteError, PartitionLayoutError, TableExistsError
from ridemart.schema import MONTH_KEY
from ridemart.session import run_concurrently, create_local_dataframe
from ridemart.warehouse.registry import CatalogRegistry
from ridemart.warehouse.runs import merge_sorted_runs
from ridemart.warehouse.tables import (
    CLEAN_TRIPS,
    CORE_TABLES,
    QUARANTINE,
    TRIP_ARCHIVE,
    Table,
)
from ridemart.warehouse.versions import VERSIONS_DIR, Snapshot, Version, month_partition

log = logging.getLogger(__name__)

DATABASE_NAME_PATTERN = re.compile(r"\w+", re.ASCII)
SAVE_MODES = ("error", "append", "ignore", "overwrite")

REPORTING_TIMEZONE_KEY = "reporting_zone"

# A trip uses about 200 bytes of memory during a sort, ten times its size on disk.
SORT_ROWS = 1_000_000

_NOT_FOUND_ERRORS = ("TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND")
_QUALIFIED_NAME_PATTERN = re.compile(r"^(?:[A-Za-z_]\w*\.)+(\w+)$")


class Warehouse:
    """Reads and writes the Snappy-compressed Parquet tables of one database.

    Data files are immutable. A job *stages* new rows in a separate directory and then *publishes*
    any number of tables in one atomic commit, so readers see the old rows until then and a failure
    changes nothing. The commit log is stored in the database directory and is the source of truth
    for the catalog.
    """

    def __init__(self, spark: SparkSession, database: str):
        if not DATABASE_NAME_PATTERN.fullmatch(database):
            raise ValueError(f"not a valid database name: {database!r}")
        self.spark = spark
        self.database = database
        self._registry = CatalogRegistry(spark, database)
        self._snapshot = Snapshot()

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> "Warehouse":
        """Create the database if it does not exist, and register any tables already stored in it."""
        warehouse = cls(spark, database)
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT 'Taxi trips and their KPIs'"
        if location:
            folder = storage.qualify_path(spark, location)
            spark.sql(f"{create_sql} LOCATION :folder", {"folder": folder})
            if storage.qualify_path(spark, warehouse.location) != folder:
                log.warning(
                    "database %s already exists at %s", database, warehouse.location
                )
        else:
            spark.sql(create_sql)
        if not warehouse.snapshot().number and storage.list_relative_paths(
            spark, warehouse.location
        ):
            warehouse._adopt_plain_folders()
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse whose files are deleted on process exit."""
        database = f"ridemart_scratch_{secrets.token_hex(6)}"
        return cls.open(spark, database, storage.new_scratch_path(spark, "warehouse"))

    @property
    def location(self) -> str:
        """The root directory of the database."""
        return self._registry.location

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, syncing the catalog if it is out of date."""
        number = self._log.last_number()
        if number != self._snapshot.number:
            latest = self.snapshot_at(number)
            synced_commit = self._registry.shown_commit()
            if synced_commit < number:
                self._registry.advance(self.snapshot_at(synced_commit), latest)
            self._snapshot = latest
        return self._snapshot

    def snapshot_at(self, number: int) -> Snapshot:
        """Return the snapshot as of commit ``number``."""
        return Snapshot.from_note(self._log.read(number))

    def reporting_zone(self) -> str:
        """Return the time zone of the trips' calendar columns, as set by the last refresh."""
        return self.snapshot().marks.get(REPORTING_TIMEZONE_KEY, "UTC")

    def table_names(self) -> list[str]:
        """Return the sorted names of the database's tables in the catalog."""
        self.snapshot()
        table_rows = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def describe(self, name: str) -> Table:
        """Return a table's definition from the catalog."""
        [(metadata_json,)] = self.spark.sql(
            f"DESCRIBE EXTENDED {self._current(name)} AS JSON"
        ).collect()
        columns = self.spark.table(self._current(name)).dtypes
        partition_by = json.loads(metadata_json).get("partition_columns", ())
        return Table(name, tuple(map(" ".join, columns)), tuple(partition_by))

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._current(table.name))

    def has_layout(self, table: Table) -> bool:
        """Return whether the table is published with the partition columns ``table`` declares."""
        version = self.snapshot().tables.get(table.name)
        return version is not None and tuple(version.partition_by) == table.partition_by

    def by_month(self, table: Table) -> Version:
        """Return the current version of a month-partitioned table.

        Raises :class:`PartitionLayoutError` if the table is not partitioned by month.
        """
        if not self.has_layout(replace(table, partition_by=MONTH_KEY)):
            raise PartitionLayoutError(
                f"{self.database}.{table.name} is not stored by month; refresh it with --by-month"
            )
        return self.snapshot().tables[table.name]

    def read(self, table: Table) -> DataFrame:
        """Read the currently published rows, including those written by other sessions.

        Columns have the declared order and types even if the table was created externally.
        """
        name = self._current(table.name)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name).to(StructType.fromDDL(table.schema))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        if self.exists(table):
            return self.read(table)
        return create_local_dataframe(self.spark, [], table.schema)

    def trips(self) -> DataFrame:
        """Read the clean trips from the live table."""
        return self.read(CLEAN_TRIPS)

    def all_trips(self) -> DataFrame:
        """Return the union of live and archived trips."""
        if TRIP_ARCHIVE.name in self.snapshot().tables:
            return self.trips().union(self.read(TRIP_ARCHIVE))
        return self.trips()

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this database.

        Table prefixes are stripped from the result's column names. A missing table is logged and
        yields a DataFrame with no rows or columns; any other error is raised.
        """
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        try:
            catalog.setCurrentDatabase(f"`{self.database}`")
            for name in self.table_names():
                catalog.refreshTable(self._registry.qualify(name))
            result = self.spark.sql(query)
        except AnalysisException as error:
            if error.getCondition() not in _NOT_FOUND_ERRORS:
                raise
            log.error(
                "query on %s has no result: %s", self.database, error.getMessage()
            )
            return self.spark.range(0).select()
        finally:
            catalog.setCurrentDatabase(previous_database)
        return result.toDF(
            *(_QUALIFIED_NAME_PATTERN.sub(r"\1", name) for name in result.columns)
        )

    def declare(self, *tables: Table) -> None:
        """Create an empty table for each of ``tables`` that does not exist."""
        missing_tables = [table for table in tables if not self.exists(table)]
        empty_versions = {
            table: self._version_in(table, _new_version_dir(table))
            for table in missing_tables
        }
        for version in empty_versions.values():
            storage.ensure_directory(self.spark, f"{self.location}/{version.folder}")
        self.publish(empty_versions)

    def write(self, table: Table, rows: DataFrame, mode: str = "overwrite") -> bool:
        """Write ``rows`` to the table and return whether a write took place.

        Every mode creates the table if it is missing. If it exists, 'overwrite' replaces its data
        and definition, 'append' adds rows, 'ignore' does nothing and 'error' raises
        :class:`TableExistsError`.
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"save mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}"
            )
        if mode == "overwrite" or not self.exists(table):
            self.publish({table: self.stage(table, rows)})
        elif mode == "append":
            self.append(table, rows)
        elif mode == "ignore":
            return False
        else:
            raise TableExistsError(f"table {self.database}.{table.name} already exists")
        return True

    def append(
        self, table: Table, rows: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Append ``rows`` to an existing table. Passing their ``days`` avoids an extra scan.

        New month partitions are published empty before any file is written to them, so data stored
        by an interrupted append is part of the table and visible to a retry.
        """
        version = self.snapshot().tables.get(table.name)
        if version and version.partition_by:
            if days is None:
                month_starts = rows.select(F.make_date(*MONTH_KEY, F.lit(1))).distinct()
                days = [day for (day,) in month_starts.collect()]
            new_partitions = dict.fromkeys(
                map(month_partition, days), _new_version_dir(table)
            )
            self.publish(
                {table: replace(version, months=new_partitions | version.months)}
            )
        name = self._current(table.name)
        rows.sparkSession.catalog.refreshTable(name)
        # Hadoop commits all task output it finds under a job's attempt ID. A unique ID prevents
        # this write from committing files left behind by a killed job.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        insert_sql = (
            f"INSERT INTO {name} WITH ({attempt_option}) BY NAME TABLE {{rows}}"
        )
        rows.sparkSession.sql(insert_sql, rows=_arranged(table, rows))

    def stage(
        self, table: Table, rows: DataFrame, ranges: int | None = None
    ) -> Version:
        """Write a new table version that is invisible to readers until it is published.

        ``ranges`` is the number of range partitions for a sorted table; by default Spark decides.
        Partitions over ``SORT_ROWS`` rows are sorted as several runs in scratch space, then merged.
        """
        folder = _new_version_dir(table)
        target_path = f"{self.location}/{folder}"
        runs_per_range = (
            math.ceil(rows.count() / (ranges * SORT_ROWS))
            if ranges and table.order_by
            else 1
        )
        if runs_per_range > 1:
            with storage.scratch_folder(self.spark) as scratch_path:
                _write_files(table, rows, scratch_path, ranges * runs_per_range)
                merge_sorted_runs(
                    self.spark, table, scratch_path, target_path, runs_per_range
                )
        else:
            _write_files(table, rows, target_path, ranges)
        return self._version_in(table, folder)

    def stage_all(
        self, rows_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, Version]:
        """Stage several tables concurrently."""
        versions = run_concurrently(
            self.spark, lambda item: self.stage(*item), rows_by_table.items()
        )
        return dict(zip(rows_by_table, versions, strict=True))

    def stage_months(
        self,
        table: Table,
        rows: DataFrame,
        days: Collection[date],
        ranges: int | None = None,
    ) -> Version:
        """Stage an overwrite of the month partitions covering ``days``, reusing all others."""
        current = self.by_month(table)
        replaced_months = set(map(month_partition, days))
        unchanged = {
            month: folder
            for month, folder in current.months.items()
            if month not in replaced_months
        }
        return replace(
            current, months=unchanged | self.stage(table, rows, ranges).months
        )

    def read_staged(self, version: Version) -> DataFrame:
        """Read a version written by :meth:`stage`."""
        folder = storage.escape_glob(f"{self.location}/{version.folder}")
        return self.spark.read.schema(version.schema).parquet(folder)

    def publish(
        self,
        versions: Mapping[Table, Version | None],
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged versions and markers; ``None`` removes a table or marker."""
        tables = {table.name: version for table, version in versions.items()}
        while True:
            current = self.snapshot()
            updated = current.changed(tables, marks or {})
            if replace(updated, number=current.number) == current:
                return
            # A job writing other tables may have committed first; retry on top of its commit.
            with suppress(ConcurrentWriteError):
                self._log.commit(updated.number, updated.as_note())
                break
        self._registry.advance(current, updated)
        self._snapshot = updated
        log.info("commit %d of %s: %s", updated.number, self.database, sorted(tables))

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.location}/_commits")

    def _current(self, name: str) -> str:
        """Sync the catalog and return the table's fully qualified name."""
        self.snapshot()
        return self._registry.qualify(name)

    def _version_in(self, table: Table, folder: str) -> Version:
        months = dict.fromkeys(
            self._months_in(folder) if table.partition_by else [], folder
        )
        return Version(table.schema, list(table.partition_by), folder, months)

    def _months_in(self, folder: str) -> list[str]:
        partition_glob = "/".join(f"{column}=*" for column in MONTH_KEY)
        return storage.list_relative_paths(
            self.spark, f"{self.location}/{folder}", partition_glob
        )

    def _adopt_plain_folders(self) -> None:
        """Initialize the commit log from unversioned directories named after their tables."""
        versions = {}
        for table in (*CORE_TABLES, QUARANTINE):
            if self.exists(table):
                continue
            if self._months_in(table.name):
                versions[table] = self._version_in(
                    replace(table, partition_by=MONTH_KEY), table.name
                )
            elif storage.list_relative_paths(
                self.spark, f"{self.location}/{table.name}", "*.parquet"
            ):
                versions[table] = self._version_in(table, table.name)
        self.publish(versions)


def _new_version_dir(table: Table) -> str:
    return f"{VERSIONS_DIR}/{table.name}-{secrets.token_hex(8)}"


def _write_files(
    table: Table, rows: DataFrame, folder: str, ranges: int | None
) -> None:
    writer = _arranged(table, rows, ranges).write.partitionBy(list(table.partition_by))
    writer.parquet(folder, compression="snappy")


def _arranged(table: Table, rows: DataFrame, ranges: int | None = None) -> DataFrame:
    """Conform ``rows`` to the table's schema and sort order, repartitioning to avoid small files."""
    rows = rows.to(StructType.fromDDL(table.schema))
    if table.order_by:
        rows = rows.repartitionByRange(*([ranges] if ranges else []), *table.order_by)
        return rows.sortWithinPartitions(*table.partition_by, table.order_by[0])
    return rows.hint("rebalance", *table.partition_by) if table.partition_by else rows
