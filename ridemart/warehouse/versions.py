"""Warehouse commit log records: table data locations and job progress markers."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

VERSIONS_DIR = "versions"


@dataclass(frozen=True)
class Version:
    """A table version: its definition and its data directories, relative to the database location.

    ``months`` maps each partition, such as ``trip_year=2025/trip_month=1``, to the directory that
    contains it, so a job can rewrite one month without touching the files of other months.
    """

    schema: str
    partition_by: list[str]
    folder: str
    months: dict[str, str] = field(default_factory=dict)

    @property
    def data_folders(self) -> list[str]:
        """The directories that contain this version's data files."""
        if not self.partition_by:
            return [self.folder]
        return [
            f"{base_dir}/{partition}" for partition, base_dir in self.months.items()
        ]

    def is_defined_like(self, other: "Version") -> bool:
        """Return whether both versions have the same schema and partition columns."""
        return (self.schema, self.partition_by) == (other.schema, other.partition_by)


@dataclass(frozen=True)
class Snapshot:
    """The warehouse state after commit ``number``. ``marks`` holds the markers jobs need to resume."""

    number: int = 0
    tables: Mapping[str, Version] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_note(cls, data: dict) -> "Snapshot":
        """Deserialize a snapshot from a dict produced by :meth:`as_note`."""
        tables = {
            name: Version(**fields) for name, fields in data.get("tables", {}).items()
        }
        return cls(**data | {"tables": tables})

    def as_note(self) -> dict:
        """Serialize the snapshot to a plain dict."""
        return asdict(self)

    def changed(
        self, tables: Mapping[str, Version | None], markers: Mapping[str, Any]
    ) -> "Snapshot":
        """Return the next snapshot with the changes applied; ``None`` removes a table or marker."""
        return Snapshot(
            self.number + 1,
            _apply_changes(self.tables, tables),
            _apply_changes(self.marks, markers),
        )


def month_partition(day: date) -> str:
    """Return the name of the month partition that contains ``day``."""
    return f"trip_year={day.year}/trip_month={day.month}"


def parse_partition_month(partition: str) -> date:
    """Parse a partition name into the first day of its month."""
    year, month = (int(segment.partition("=")[2]) for segment in partition.split("/"))
    return date(year, month, 1)


def _apply_changes(
    current: Mapping[str, Any], changes: Mapping[str, Any]
) -> dict[str, Any]:
    return {
        key: value for key, value in {**current, **changes}.items() if value is not None
    }
