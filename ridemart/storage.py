"""File system helpers and scratch space management for the cluster's shared storage.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
Each process creates its own scratch directory there, which is deleted on exit.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ridemart.session import temporary_settings

_IGNORE_SINK_METADATA_KEY = "spark.sql.streaming.fileStreamSink.ignoreMetadata"

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()
_intermediate_dirs: ContextVar[list[str]] = ContextVar("interim_folders")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path and delete it when the block exits."""
    scratch_dir = new_scratch_path(spark, "interim")
    try:
        yield scratch_dir
    finally:
        file_system, path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates lineage and replaces Spark's size estimate with the size on disk. A downstream
    join therefore broadcasts the result only if it really is small, and otherwise can split skewed
    partitions, which Spark does not do for a join that directly follows an aggregation.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    df.write.parquet(staging_dir)
    _intermediate_dirs.get([]).append(staging_dir)
    return spark.read.schema(df.schema).parquet(escape_glob(staging_dir))


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed so a join on ``key`` alone does not shuffle this side.

    Each task writes one file per bucket it has rows for, so each input partition should contain
    few distinct values of ``key``.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    table_name = f"ridemart_scratch_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Bucketing requires a catalog table. The DataFrame stays bucketed after the table is dropped.
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=staging_dir
    )
    _intermediate_dirs.get([]).append(staging_dir)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete its materialized intermediate results."""
    staging_dirs: list[str] = []
    token = _intermediate_dirs.set(staging_dirs)
    try:
        result_df = materialize(compute())
    finally:
        _intermediate_dirs.reset(token)
    _intermediate_dirs.get([]).append(staging_dirs.pop())
    for staging_dir in staging_dirs:
        file_system, path = _resolve_hadoop_path(result_df.sparkSession, staging_dir)
        file_system.delete(path, True)
    return result_df


def list_files(spark: SparkSession, *patterns: str) -> DataFrame:
    """Recursively list the data files under glob patterns without opening them.

    Returns each file's path, URI, length and modification time.
    """
    files_df = read_files_recursively(spark.read.format("binaryFile"), spark, patterns)
    modified = F.unix_millis("modificationTime").alias("modified")
    return files_df.select(
        "path", F.col("_metadata.file_path").alias("uri"), "length", modified
    )


def read_files_recursively(
    reader: DataFrameReader, spark: SparkSession, patterns: Sequence[str]
) -> DataFrame:
    """Recursively load the data files under glob patterns."""
    # Otherwise Spark looks for streaming sink metadata under the glob and logs verbose warnings.
    is_glob = any(escape_glob(pattern) != pattern for pattern in patterns)
    with temporary_settings(
        spark, {_IGNORE_SINK_METADATA_KEY: "true"} if is_glob else {}
    ):
        return reader.option("recursiveFileLookup", True).load(list(patterns))


def list_relative_paths(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> list[str]:
    """List glob matches in ``directory`` as relative paths. Intended for small listings."""
    file_system, path = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = (
        match.getPath().toString() for match in file_system.globStatus(path) or ()
    )
    return ["/".join(match.split("/")[-depth:]) for match in matches]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_if_absent(spark: SparkSession, location: str, text: str) -> bool:
    """Write a small file atomically. Return False if ``location`` already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not file_system.exists(path) and file_system.rename(temp_path, path):
        return True
    file_system.delete(temp_path, False)
    if not file_system.exists(path):
        raise OSError(f"could not create {location}")
    return False


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path with its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def ensure_directory(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_scratch_root(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    with _scratch_lock:
        if shared_dir not in _scratch_roots:
            root = f"{shared_dir}/ridemart-{uuid.uuid4().hex}"
            file_system, path = _resolve_hadoop_path(spark, root)
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _scratch_roots[shared_dir] = qualify_path(spark, root)
        return _scratch_roots[shared_dir]


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for ``location``, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
