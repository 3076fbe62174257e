"""Read input files as (path, modified_at, length, content) rows and join them to the catalogue."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substr
from pyspark.sql.streaming import DataStreamReader

from voxelmill import paths
from voxelmill.session import batched_listing, materialize

STACK_FILE_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"
TEXT_FILE_SCHEMA = "path string, modified_at timestamp, content string"

OK = "ok"
MISSING_OR_EMPTY = "missing_or_empty"

Reader = DataFrameReader | DataStreamReader


def disable_max_file_age(reader: Reader) -> Reader:
    """Configure a streaming reader to ingest every new file, even one moved or restored with an old timestamp.

    By default, Spark silently skips files more than a week older than the newest file it has seen.
    """
    return reader.option("maxFileAge", "100000d")


def read_stack_files(
    spark: SparkSession, location: str, reader: Reader | None = None
) -> DataFrame:
    """Read a folder of image stacks as one row per file. Pass a streaming `reader` to ingest files as they arrive.

    A location ending in `.parquet` is a folder that has been packed into a table with one row per file,
    which avoids the small files problem.
    """
    reader = disable_max_file_age(reader or spark.read)
    if is_packed(location):
        return reader.schema(STACK_FILE_SCHEMA).parquet(location)
    return _read_folder(spark, location, reader)


def read_text_files(
    spark: SparkSession, location: str, reader: Reader | None = None
) -> DataFrame:
    """Like `read_stack_files`, but for a folder of text files. Each file is read as a single string."""
    reader = disable_max_file_age(reader or spark.read)
    if is_packed(location):
        return reader.schema(TEXT_FILE_SCHEMA).parquet(location)
    return _read_folder(spark, location, reader).select(
        "path", "modified_at", col("content").cast("string")
    )


def is_packed(location: str) -> bool:
    """Return whether `location` is a Parquet table with one row per file, rather than a folder of raw files."""
    return location.rstrip("/").endswith(".parquet")


def _read_folder(
    spark: SparkSession, folder: str, reader: Reader, only: list[str] | None = None
) -> DataFrame:
    """Read files with paths relative to `folder`. Spark skips empty and hidden files, so they count as missing."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # The reader treats paths as glob patterns, so escape any metacharacters.
    sources = (
        folder
        if only is None
        else [f"{folder}/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in only]
    )
    files = reader.load(
        sources, format="binaryFile", schema=schema, recursiveFileLookup=True
    )
    prefix = paths.qualified_path(spark, folder).rstrip("/") + "/"
    return files.select(
        substr("path", lit(len(prefix) + 1)).alias("path"),
        col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


class BatchedFileReader:
    """Read a location's `files` in batches (waves), as assigned by a (path, wave) table.

    A folder is only listed up front, and each wave reads just its own files. A packed table has no per-file access,
    so if there are multiple waves, the assigned files are materialized once, partitioned by wave.
    """

    def __init__(
        self, files: DataFrame, location: str, waves: DataFrame, wave_count: int
    ):
        self._files, self._location = files, location
        available = files if is_packed(location) else files.select("path")
        assigned = available.join(waves.distinct(), "path")
        self._staged = (
            materialize(assigned, "file-waves", partition_by=["wave"])
            if wave_count > 1
            else assigned
        )

    def open(self, wave: int) -> DataFrame:
        """Read the files assigned to `wave`, including their content."""
        spark = self._files.sparkSession
        wave_files = self._staged.where(col("wave") == wave).drop("wave")
        if is_packed(self._location):
            return wave_files
        file_paths = [row.path for row in wave_files.collect()]
        if not file_paths:
            return self._files.limit(0)
        with batched_listing(spark):
            loaded_files = _read_folder(
                spark, self._location, spark.read, only=file_paths
            )
        return loaded_files.select(
            [col(field.name).cast(field.dataType) for field in self._files.schema]
        )


def extract_volume_id(path: Column, suffix_pattern: str) -> Column:
    """Extract the volume ID from a `<number>_<suffix>` file name, or null if no match. `suffix_pattern` is a regex."""
    return regexp_extract(
        path, rf"(?:\A|/)([0-9]{{1,18}})_{suffix_pattern}\z", 1
    ).try_cast("bigint")


def join_files(expected: DataFrame, files: DataFrame) -> DataFrame:
    """Left-join `expected` to `files` on `path`, with nulls for missing files.

    A plain left join cannot broadcast `expected` and would shuffle every file's content. An inner join plus an
    anti join avoids that shuffle while the catalogue is small enough to broadcast, and only paths are compared twice.
    """
    missing = expected.join(files.select("path"), "path", "left_anti")
    return files.join(expected, "path").unionByName(missing, allowMissingColumns=True)
