"""The main batch job: a full refresh of the warehouse from input files, with rollback support."""

import logging
from dataclasses import asdict

from ridemart import storage
from ridemart.errors import NothingToRollBackError
from ridemart.operators.cleaning import clean_trips, rejection_counts
from ridemart.rules import RULE_NAMES, STANDARD_RULES, CleaningRules
from ridemart.sources.files import TripFiles
from ridemart.warehouse.archive import ARCHIVE_CUTOFF_KEY
from ridemart.warehouse.catalog import REPORTING_TIMEZONE_KEY, Warehouse
from ridemart.warehouse.publish import stage_kpis
from ridemart.warehouse.summaries import build_rebuild_markers
from ridemart.warehouse.tables import (
    CLEAN_TRIPS,
    CLEAN_TRIPS_BY_MONTH,
    CORE_TABLES,
    SUMMARY_TABLES,
    TRIP_ARCHIVE,
    Table,
)
from ridemart.warehouse.versions import VERSIONS_DIR, Version

log = logging.getLogger(__name__)

_UNFINISHED_LOAD_KEY = "unfinished_load"
_PRE_REFRESH_COMMIT_KEY = "commit_before_refresh"


def refresh(
    warehouse: Warehouse,
    pattern: str,
    rules: CleaningRules = STANDARD_RULES,
    stop_after: Table = CORE_TABLES[-1],
    by_month: bool | None = None,
    zone: str = "UTC",
) -> dict[str, int]:
    """Rebuild the clean trips and the four KPI tables from the files matching ``pattern``.

    Returns counts of rows read, rows removed per stage and trips stored. All five tables are staged
    and then published atomically with their definitions, so readers see the previous versions until
    then and a failure changes none. The input is treated as the full history, so any archive table
    is dropped.

    ``by_month`` controls whether trips are partitioned by month; by default the current layout is
    kept. ``zone`` is the time zone of their calendar columns. Naive timestamps are treated as UTC.

    Staged trips are checkpointed with a fingerprint of their input. If nothing has changed, a
    restarted refresh resumes from the checkpoint without rereading the input. ``stop_after`` ends a
    refresh early, to inspect the counts before the dashboard changes or to test recovery.
    """
    files = TripFiles.find(warehouse.spark, pattern)
    for group in files.groups:
        log.info(
            "%d input file(s) with schema %s", group.size, group.schema.simpleString()
        )
    if by_month is None:
        by_month = warehouse.has_layout(CLEAN_TRIPS_BY_MONTH)
    trips_table = CLEAN_TRIPS_BY_MONTH if by_month else CLEAN_TRIPS

    trips_version, counts = _stage_trips(warehouse, files, rules, trips_table, zone)
    log.info("%s", ", ".join(f"{name}={count}" for name, count in counts.items()))
    kpi_tables = CORE_TABLES[1 : CORE_TABLES.index(stop_after) + 1]
    kpi_versions = stage_kpis(
        warehouse, warehouse.read_staged(trips_version), kpi_tables
    )
    if stop_after == CORE_TABLES[-1]:
        markers = {
            REPORTING_TIMEZONE_KEY: zone,
            _PRE_REFRESH_COMMIT_KEY: warehouse.snapshot().number,
        }
        warehouse.publish(
            {trips_table: trips_version, TRIP_ARCHIVE: None, **kpi_versions},
            _build_reset_markers() | markers,
        )
    return counts


def roll_back(warehouse: Warehouse) -> None:
    """Restore the trips and all derived tables to their state before the last refresh.

    A single commit points the tables back to their previous files; no data is read or copied.
    Rolling back again undoes the preceding refresh. Raises :class:`NothingToRollBackError` if there
    is no refresh to roll back or the previous files have been deleted.
    """
    commit_number = warehouse.snapshot().marks.get(_PRE_REFRESH_COMMIT_KEY)
    if commit_number is None:
        raise NothingToRollBackError(
            f"{warehouse.database} has had no refresh to roll back"
        )
    pre_refresh = warehouse.snapshot_at(commit_number)
    tables_to_restore = (*CORE_TABLES, TRIP_ARCHIVE, *SUMMARY_TABLES)
    versions = {
        table: pre_refresh.tables.get(table.name) for table in tables_to_restore
    }
    for version in filter(None, versions.values()):
        for folder in version.data_folders:
            if not storage.exists(warehouse.spark, f"{warehouse.location}/{folder}"):
                raise NothingToRollBackError(
                    f"cannot roll back, because {folder} has been removed"
                )
    markers = {key: pre_refresh.marks.get(key) for key in _build_reset_markers()}
    warehouse.publish(versions, markers | {_UNFINISHED_LOAD_KEY: None})


def find_unreferenced_dirs(warehouse: Warehouse) -> list[str]:
    """Return directories not needed by the current tables, one rollback or an unfinished refresh.

    The warehouse never deletes data itself. These are safe to delete while no job is running.
    """
    current = warehouse.snapshot()
    pre_refresh = warehouse.snapshot_at(current.marks.get(_PRE_REFRESH_COMMIT_KEY, 0))
    versions = [*current.tables.values(), *pre_refresh.tables.values()]
    if _UNFINISHED_LOAD_KEY in current.marks:
        versions.append(Version(**current.marks[_UNFINISHED_LOAD_KEY]["trips"]))
    referenced_dirs = {
        folder for version in versions for folder in version.data_folders
    }
    referenced_roots = {
        folder
        for version in versions
        for folder in (version.folder, *version.months.values())
    }

    unreferenced_dirs = []
    for root in storage.list_relative_paths(
        warehouse.spark, warehouse.location, f"{VERSIONS_DIR}/*"
    ):
        partition_dirs = storage.list_relative_paths(
            warehouse.spark, warehouse.location, f"{root}/*=*/*=*"
        )
        unreferenced_dirs += (
            [path for path in partition_dirs if path not in referenced_dirs]
            if root in referenced_roots
            else [root]
        )
    return [f"{warehouse.location}/{folder}" for folder in unreferenced_dirs]


def _stage_trips(
    warehouse: Warehouse,
    files: TripFiles,
    rules: CleaningRules,
    trips_table: Table,
    zone: str,
) -> tuple[Version, dict[str, int]]:
    fingerprint = repr((files.fingerprint, rules.limits, trips_table, zone))
    checkpoint = warehouse.snapshot().marks.get(_UNFINISHED_LOAD_KEY, {})
    if checkpoint.get("origin") == fingerprint:
        log.info("resuming: the clean trips of this input are already staged")
        return Version(**checkpoint["trips"]), checkpoint["counts"]

    records = files.records()
    # Count in a separate, column-pruned scan: metrics observed during the write would double-count
    # rows when tasks are retried after an executor is lost.
    counts = rejection_counts(records, rules).first().asDict()
    trips_version = warehouse.stage(trips_table, clean_trips(records, rules, zone))
    stored_count = warehouse.read_staged(trips_version).count()
    valid_count = counts["rows_received"] - sum(
        counts[f"removed_{rule}"] for rule in RULE_NAMES
    )
    counts |= {
        "removed_duplicate": valid_count - stored_count,
        "trips_stored": stored_count,
    }
    checkpoint = {
        "origin": fingerprint,
        "trips": asdict(trips_version),
        "counts": counts,
    }
    warehouse.publish({}, {_UNFINISHED_LOAD_KEY: checkpoint})
    return trips_version, counts


def _build_reset_markers() -> dict[str, None]:
    """Return updates that clear every marker describing the loaded trips."""
    load_markers = dict.fromkeys(
        [
            _UNFINISHED_LOAD_KEY,
            _PRE_REFRESH_COMMIT_KEY,
            REPORTING_TIMEZONE_KEY,
            ARCHIVE_CUTOFF_KEY,
        ]
    )
    return load_markers | build_rebuild_markers()
