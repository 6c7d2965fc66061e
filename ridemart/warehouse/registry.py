"""Keep the Spark session catalog in sync with a warehouse's committed table versions."""

import logging
import re
import secrets
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ridemart.warehouse.versions import Snapshot, Version

log = logging.getLogger(__name__)

_SYNCED_COMMIT_PROPERTY = "ridemart.commit"


@dataclass(frozen=True)
class CatalogRegistry:
    """Manages one database's catalog entries, which are external tables and do not own their data.

    Every step is idempotent, and the synced commit number is recorded last. A new or partially
    synced catalog therefore catches up the next time the warehouse is opened.
    """

    spark: SparkSession
    database: str

    @cached_property
    def location(self) -> str:
        """The root directory of the database."""
        return unquote(self.spark.catalog.getDatabase(f"`{self.database}`").locationUri)

    def qualify(self, name: str) -> str:
        """Return a table's quoted, fully qualified name."""
        return f"`{self.database}`.`{name}`"

    def shown_commit(self) -> int:
        """Return the commit number the catalog was last synced to, or 0 if it was never synced."""
        details = dict(
            self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.database}`").collect()
        )
        match = re.search(
            rf"\({re.escape(_SYNCED_COMMIT_PROPERTY)},(\d+)\)",
            details.get("Properties", ""),
        )
        return int(match[1]) if match else 0

    def advance(self, current: Snapshot, target: Snapshot) -> None:
        """Update the catalog from the ``current`` snapshot to ``target``."""
        for name in current.tables.keys() - target.tables.keys():
            self._withdraw(name)
        for name, version in target.tables.items():
            if version != current.tables.get(name):
                self._point(name, current.tables.get(name), version)
        commit_property = f"'{_SYNCED_COMMIT_PROPERTY}' = '{target.number}'"
        self.spark.sql(
            f"ALTER DATABASE `{self.database}` SET DBPROPERTIES ({commit_property})"
        )

    def _withdraw(self, name: str) -> None:
        """Unregister a table. Managed tables are renamed, as dropping would delete their files."""
        table = self.qualify(name)
        if not self.spark.catalog.tableExists(table):
            return
        if self.spark.catalog.getTable(table).tableType == "MANAGED":
            backup_table = self.qualify(f"{name}_replaced_{secrets.token_hex(4)}")
            self.spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
            log.warning(
                "%s was created by other means, and is kept as %s", table, backup_table
            )
        else:
            self.spark.sql(f"DROP TABLE {table}")

    def _point(self, name: str, old: Version | None, new: Version) -> None:
        table = self.qualify(name)
        if old and old.is_defined_like(new) and self.spark.catalog.tableExists(table):
            if new.folder != old.folder:
                self.spark.sql(f"ALTER TABLE {table} SET {self._at(new.folder)}")
            self._point_months(table, old.months, new.months)
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(new.partition_by)})"
            if new.partition_by
            else ""
        )
        self._withdraw(name)
        self.spark.sql(
            f"CREATE TABLE {table} ({new.schema})"
            f" USING PARQUET OPTIONS (compression 'snappy') {partition_clause} {self._at(new.folder)}"
        )
        self._point_months(table, {}, new.months)

    def _point_months(
        self, table: str, old: dict[str, str], new: dict[str, str]
    ) -> None:
        partition_specs = {
            month: f"PARTITION ({month.replace('/', ', ')})" for month in old | new
        }
        locations = {
            month: self._at(f"{folder}/{month}") for month, folder in new.items()
        }
        if to_drop := [partition_specs[month] for month in old.keys() - new.keys()]:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(to_drop)}")
        if to_add := [
            f"{partition_specs[month]} {locations[month]}"
            for month in new.keys() - old.keys()
        ]:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(to_add)}")
        for month in old.keys() & new.keys():
            if old[month] != new[month]:
                self.spark.sql(
                    f"ALTER TABLE {table} {partition_specs[month]} SET {locations[month]}"
                )

    def _at(self, folder: str) -> str:
        escaped_path = re.sub(r"(['\\])", r"\\\1", f"{self.location}/{folder}")
        return f"LOCATION '{escaped_path}'"
