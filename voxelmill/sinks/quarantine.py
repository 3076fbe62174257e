"""Convert rejected inputs to the quarantine schema shared by all jobs: volume, item, reason and raw text."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit

from voxelmill.sources.files import OK

QUARANTINE_SCHEMA = "volume_id bigint, item string, reason string, text string"


def _to_quarantine_rows(
    validated: DataFrame, item: Column, text: Column | None = None
) -> DataFrame:
    return validated.where(col("status") != OK).select(
        "volume_id",
        item.alias("item"),
        col("status").alias("reason"),
        lit(text).cast("string").alias("text"),
    )


def get_rejected_files(*validated_dfs: DataFrame) -> DataFrame:
    """Return quarantine rows for invalid stack or text files, identified by path. The files are not moved."""
    return functools.reduce(
        DataFrame.union, (_to_quarantine_rows(df, col("path")) for df in validated_dfs)
    )


def get_rejected_planes(validated: DataFrame) -> DataFrame:
    """Return deduplicated quarantine rows for plane deliveries that failed validation."""
    return _to_quarantine_rows(
        validated, format_string("%s plane %d revision %d", "channel", "z", "revision")
    ).distinct()


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return deduplicated quarantine rows for malformed voxel records, including their raw text."""
    invalid = parsed.where(~col("is_valid")).withColumn(
        "status", lit("malformed_record")
    )
    return _to_quarantine_rows(
        invalid,
        format_string("%s record %d", "channel", "record_id"),
        col("record_text"),
    ).distinct()


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return quarantine rows for malformed sample lines, including their folder and raw text."""
    return _to_quarantine_rows(validated, col("folder"), col("line"))


def get_rejected_volumes(validated: DataFrame) -> DataFrame:
    """Return quarantine rows for volumes that failed volume-level validation."""
    return _to_quarantine_rows(validated, lit("volume"))
