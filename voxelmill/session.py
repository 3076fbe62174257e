"""Helpers for Spark sessions, shared cluster storage, and caching or materializing intermediate results."""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from voxelmill import paths

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

PARQUET_OPTIONS = {
    # A single plane or tile row can take megabytes, so the writer must check its buffer sizes frequently.
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    # Skip checksum sidecar files on mounted disks: Parquet pages have their own checksums, and a finely
    # partitioned table already has many files. Other file systems are unaffected.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A training set has many small files, and a megabyte of voxels is enough work for a separate task.
    "spark.sql.files.openCostInBytes": "256k",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_BYTES = 4 << 20

# Paths written by `materialize` within the innermost table cleanup scope.
_materialized_paths: ContextVar[list[str]] = ContextVar("made_tables")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with library defaults. The master and resources come from `settings` or spark-submit."""
    options = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("voxelmill").config(map=options).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy relative to its input size.

    Adaptive query execution sizes partitions by shuffle bytes, so it would run such a stage in too few tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return cores
    return max(int(spark.conf.get(PARTITIONS_SETTING)), cores)


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="voxelmill-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary directory removed at process exit.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return f"file://{_local_temp_folder().name}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to the shared directory and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate sizes for downstream joins.
    """
    spark = rows.sparkSession
    path = fresh_folder(spark, f"scratch/{purpose}")
    rows.write.options(**PARQUET_OPTIONS).partitionBy(list(partition_by)).parquet(path)
    _materialized_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def cleanup_intermediate_tables(spark: SparkSession) -> AbstractContextManager[None]:
    """On exit, delete every table materialized in this scope except the last.

    Scopes can be nested: the outer scope takes over the table an inner one keeps. A scope that raises deletes nothing.
    """
    return _table_cleanup_scope(spark, keep_last=True)


def cleanup_all_tables(spark: SparkSession) -> AbstractContextManager[None]:
    """Like `cleanup_intermediate_tables`, but also delete the last table. Use when the result is stored elsewhere."""
    return _table_cleanup_scope(spark, keep_last=False)


@contextmanager
def _table_cleanup_scope(spark: SparkSession, keep_last: bool) -> Iterator[None]:
    table_paths: list[str] = []
    token = _materialized_paths.set(table_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
    if keep_last and table_paths:
        _materialized_paths.get([]).append(table_paths.pop())
    for path in table_paths:
        filesystem, location = paths.resolve(spark, path)
        filesystem.delete(location, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override the session config with `settings`, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scoped_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> AbstractContextManager[None]:
    """Temporarily apply `settings`, skipping any that are already set on the session."""
    return overridden(
        spark,
        {
            name: value
            for name, value in settings.items()
            if spark.conf.get(name, None) is None
        },
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery parallelism; otherwise Spark launches one listing task per directory."""
    return scoped_conf_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": task_count(spark)},
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, for large rows such as tiles or text blocks."""
    return scoped_conf_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    )
