"""Reports that compare planes along the z axis and across tracing revisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_zip,
    col,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    when,
    zip_with,
)

from voxelmill.functions.labels import distance_to_label
from voxelmill.functions.values import unsigned
from voxelmill.operators.planes import unsigned_planes
from voxelmill.operators.voxels import in_channel
from voxelmill.schema import DIST, IMAGE

_SATURATED_BRIGHTNESS = 255
_PLANES_PER_SLAB = 8


def _mean_per_pixel(values: Column) -> Column:
    return aggregate(
        values, lit(0).cast("long"), lambda total, value: total + value
    ) / size("pixels")


def depth_profile(planes: DataFrame) -> DataFrame:
    """Compute each image plane's mean brightness, saturated pixel count and mean absolute difference from plane z - 1.

    The window is partitioned by slab rather than whole volume, so a deep volume is distributed across tasks. Each
    slab's last plane is replicated into the next slab.
    """
    z = col("z")
    primary_slab = floor(col("z") / _PLANES_PER_SLAB)
    slab_window = Window.partitionBy("volume_id", "slab").orderBy(z)
    with_previous = (
        unsigned_planes(planes.where(in_channel(IMAGE)))
        .withColumn(
            "slab",
            explode(
                sequence(primary_slab, floor((z.cast("long") + 1) / _PLANES_PER_SLAB))
            ),
        )
        .withColumn(
            "before",
            when(lag(z).over(slab_window) == z - 1, lag("pixels").over(slab_window)),
        )
        .where(col("slab") == primary_slab)
    )
    return with_previous.select(
        "volume_id",
        "z",
        _mean_per_pixel(col("pixels")).alias("mean_brightness"),
        (size("pixels") - size(array_remove("pixels", _SATURATED_BRIGHTNESS))).alias(
            "saturated_count"
        ),
        _mean_per_pixel(
            zip_with("pixels", "before", lambda curr, prev: F.abs(curr - prev))
        ).alias("mean_step"),
    )


def revision_label_changes(deliveries: DataFrame) -> DataFrame:
    """Count the voxels and planes per volume with label changes between a distance plane's first and last revision."""
    revised_planes = (
        deliveries.where(in_channel(DIST))
        .groupBy("volume_id", "z")
        .agg(
            (F.min("revision") < F.max("revision")).alias("revised"),
            min_by("pixels", "revision").alias("old"),
            max_by("pixels", "revision").alias("new"),
        )
        .where("revised")
    )
    return (
        revised_planes.select("volume_id", "z", inline(arrays_zip("old", "new")))
        .withColumns(
            {
                f"{name}_label": distance_to_label(unsigned(col(name)))
                for name in ("old", "new")
            }
        )
        .where(col("old_label") != col("new_label"))
        .groupBy("volume_id", "old_label", "new_label")
        .agg(
            count("*").alias("voxel_count"),
            count_distinct("z").cast("int").alias("plane_count"),
        )
    )
