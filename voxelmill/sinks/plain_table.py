"""Writers for standard Parquet tables that any reader can open, on any storage backend.

Spark's committer renames partition directories sequentially on the driver. With thousands of partitions this is slower
than the write itself, and object stores do not support it. In both cases the tasks commit the table instead: they write
hidden staging files and, once all have finished, publish the files of the successful attempts in parallel.
"""

import uuid
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    regexp_replace,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema

from voxelmill import paths
from voxelmill.functions.batches import (
    is_map_batches_output,
    map_rows,
    force_evaluation,
)
from voxelmill.session import (
    PARQUET_OPTIONS,
    cleanup_all_tables,
    materialize,
    small_arrow_batches,
    task_count,
)
from voxelmill.sinks.data_files import FILE_BYTES, write_data_files
from voxelmill.sinks.text_files import SUCCESS_MARKER
from voxelmill.task_files import TaskFolder

_HIDDEN = "."


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new `path` and return the stored table. Schema inference works even if the table is empty.

    `_SUCCESS` is written once all rows are visible. Uses Spark's built-in writer unless `path` is on an object store
    or the rows come from `map_batches`, where writing whole batches is much faster than Spark's per-element writes.
    """
    spark = rows.sparkSession
    paths.require_not_exists(spark, path)
    files = TaskFolder.at(spark, path)
    if files.is_object_store or (is_map_batches_output(rows) and files.is_supported):
        _commit_files(
            write_data_files(rows, path, FILE_BYTES, prefix=_HIDDEN, with_bounds=False),
            files,
            _visible_file_name(),
        )
        with files.create_whole(f"{uuid.uuid4().hex}.parquet") as stream:
            pq.write_table(
                to_arrow_schema(rows.schema).empty_table(), stream, store_schema=False
            )
        files.create(SUCCESS_MARKER).close()
    else:
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_bytes: int = FILE_BYTES,
    *,
    grouped: bool = False,
) -> DataFrame | None:
    """Write `rows` to a new `path` with Hive-style partitioning, in files of up to roughly `file_bytes`.

    No row is visible until all are written, and `_SUCCESS` is written once all are visible. Set `grouped` to skip the
    sort when few enough partitions are interleaved for `write_data_files`. Returns a manifest of each file's name and
    byte_count. On file systems that only Hadoop supports, falls back to Spark's built-in writer and returns None.
    """
    spark = rows.sparkSession
    paths.require_not_exists(spark, path)
    files = TaskFolder.at(spark, path)
    if not files.is_supported:
        rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
        return None
    ordered = rows if grouped else rows.sortWithinPartitions(*partition_by)
    staged = write_data_files(
        ordered,
        path,
        file_bytes,
        partition_by=partition_by,
        prefix=_HIDDEN,
        with_bounds=False,
    )
    manifest = _revealed(staged, files, _visible_file_name())
    files.create(SUCCESS_MARKER).close()
    return manifest


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int
) -> None:
    """Write a table bucketed and sorted by `key` directly from the tasks, using Spark's bucket file naming.

    Input that is already partitioned into these buckets produces the fewest files.
    """
    bucket_cols = ["_bucket"]
    bucketed = rows.withColumn(
        *bucket_cols, pmod(F.hash(*key), lit(buckets)).cast("long")
    )
    ordered = bucketed.sortWithinPartitions(*bucket_cols, *key)
    manifest = write_data_files(
        ordered,
        path,
        FILE_BYTES,
        apart_by=bucket_cols,
        sort_key=bucket_cols,
        prefix=_HIDDEN,
    )
    final_name = format_string(
        "%s_%05d.parquet",
        substring_index(_visible_file_name(), ".", 1),
        col("first_key")[0],
    )
    _commit_files(manifest, TaskFolder.at(rows.sparkSession, path), final_name)


def _visible_file_name() -> Column:
    return regexp_replace("name", rf"(^|/)[{_HIDDEN}](?=[^/]*\z)", "$1")


def _commit_files(listing: DataFrame, files: TaskFolder, shown_as: Column) -> None:
    """Write all staging files in `listing`, and only then publish them under their final names."""
    with cleanup_all_tables(listing.sparkSession):
        _revealed(listing, files, shown_as)


def _revealed(listing: DataFrame, files: TaskFolder, shown_as: Column) -> DataFrame:
    """Commit files like `_commit_files`, and return a materialized manifest of their final names and byte counts."""
    spark = listing.sparkSession
    with small_arrow_batches(spark):
        staged = materialize(
            listing.select("name", shown_as.alias("shown_as"), "byte_count"),
            "hidden-files",
        )
    repartitioned = staged.repartition(task_count(spark), "name")
    force_evaluation(
        map_rows(
            repartitioned, lambda entry: files.publish(entry["name"], entry["shown_as"])
        )
    )
    return staged.select(col("shown_as").alias("name"), "byte_count")
