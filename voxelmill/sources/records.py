"""Parse the feed of `x;y;z;value` voxel records. A correction resends a coordinate with a higher record ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, max_by, pmod, split, when

from voxelmill.functions.values import INT32_PATTERN
from voxelmill.schema import VOXEL_KEY

RECORD_FEED_SCHEMA = (
    "record_id bigint, volume_id bigint, channel string, record_text string, "
    "sent_at timestamp, received_at timestamp"
)

_FIELDS = ("x", "y", "z", "value")


def parse_records(records: DataFrame) -> DataFrame:
    """Add `is_valid` and the parsed x, y, z and value columns, which are all null for an invalid record.

    A record is valid if its first four fields are 32-bit integers. Extra fields are ignored.
    """
    is_valid = col("record_text").rlike(
        rf"\A{INT32_PATTERN}(?:;{INT32_PATTERN}){{3}}(?:;|\z)"
    )
    fields = when(col("is_valid"), split("record_text", ";"))
    return (
        records.withColumn("is_valid", coalesce(is_valid, lit(False)))
        .withColumn("fields", fields)
        .withColumns(
            {
                name: get("fields", index).try_cast("int")
                for index, name in enumerate(_FIELDS)
            }
        )
        .drop("fields")
    )


def record_value_as_unsigned() -> Column:
    """Convert a parsed record's value to an unsigned byte (0..255)."""
    return pmod("value", lit(256))


def records_to_voxels(parsed: DataFrame) -> DataFrame:
    """Build a voxels table from the latest valid record for each coordinate and channel."""
    latest_value = max_by(record_value_as_unsigned(), "record_id")
    return (
        parsed.where("is_valid")
        .groupBy(*VOXEL_KEY, "channel")
        .agg(latest_value.alias("value"))
    )
