"""Validate and deduplicate the decoded plane feed. Planes can be corrupt, late, duplicated or revised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, isnull, max_by, size, when

from voxelmill.functions.grid import plane_size
from voxelmill.operators.catalogue import with_shape
from voxelmill.schema import PLANE_KEY, SHAPE_COLUMNS
from voxelmill.sources.files import OK

PLANE_FEED_SCHEMA = (
    "volume_id bigint, channel string, z int, revision int, pixels array<int>, "
    "scanned_at timestamp, received_at timestamp"
)


def check_planes(raw_planes: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add shape and `status` columns. A plane is ok if its volume is in the catalogue and its pixels are complete."""
    status = (
        when(col("x_dim").isNull(), "unlisted_volume")
        .when(col("pixels").isNull(), "no_pixels")
        .when(size("pixels") != plane_size(), "wrong_pixel_count")
        .when(exists("pixels", isnull), "null_pixel")
        .otherwise(OK)
    )
    return with_shape(raw_planes, volumes, "left").withColumn("status", status)


def usable_planes(checked: DataFrame) -> DataFrame:
    """Return the planes that passed validation."""
    return checked.where(col("status") == OK).drop("status")


def current_planes(checked: DataFrame) -> DataFrame:
    """Return the highest valid revision of each plane, regardless of arrival order. Pixels stay signed as received."""
    return (
        usable_planes(checked)
        .groupBy(*PLANE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in (*SHAPE_COLUMNS, "revision")),
            max_by("pixels", "revision").alias("pixels"),
        )
    )
