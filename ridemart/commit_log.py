"""A commit log for publishing a job's output atomically.

A job writes its Parquet files to new directories that are not yet visible to readers, then commits
a small log entry that references them. A job that fails or is killed before then has no effect.
"""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ridemart import storage
from ridemart.errors import ConcurrentWriteError


@dataclass
class CommitLog:
    """A directory of immutable JSON entries with consecutive version numbers starting at 1."""

    spark: SparkSession
    folder: str
    _known: int = 0

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Probes paths to avoid a directory listing."""
        latest_version, stride = self._known, 1
        while stride:
            if storage.exists(self.spark, self._path(latest_version + stride)):
                latest_version = latest_version + stride
                stride = stride * 2
            else:
                stride //= 2
        self._known = latest_version
        return latest_version

    def read(self, version: int) -> dict:
        """Read the entry for ``version``. Version 0 is the empty initial state."""
        return (
            json.loads(storage.read_text(self.spark, self._path(version)))
            if version
            else {}
        )

    def commit(self, version: int, entry: dict) -> None:
        """Append an entry. Raises :class:`ConcurrentWriteError` if ``version`` already exists."""
        if not storage.write_text_if_absent(
            self.spark, self._path(version), json.dumps(entry, indent=1)
        ):
            raise ConcurrentWriteError(f"another job has committed to {self.folder}")

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
