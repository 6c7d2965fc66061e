"""User-facing errors that the caller can understand and fix without a traceback."""


class RidemartError(Exception):
    """Base class for all errors in this module."""


class UnreadableInputError(RidemartError):
    """No file matches the input pattern, or a matching file is not Parquet."""


class MissingColumnsError(RidemartError):
    """A source is missing columns required for cleaning or reporting."""


class TableExistsError(RidemartError):
    """The target table of a write in 'error' mode already exists."""


class PartitionLayoutError(RidemartError):
    """A job requires monthly partitions, but the table is not partitioned by month."""


class ConcurrentWriteError(RidemartError):
    """Another job committed concurrently; none of this job's changes were applied."""


class NothingToRollBackError(RidemartError):
    """There is no previous state to roll back to."""
