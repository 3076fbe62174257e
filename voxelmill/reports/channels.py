"""Reports on how the brightness and distance channels of a voxels table align."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, shiftleft, try_divide

from voxelmill.functions.labels import (
    BACKGROUND,
    FOREGROUND,
    UNKNOWN,
    is_foreground,
    distance_to_label,
)
from voxelmill.operators.voxels import align_channels, join_channels


def label_balance(voxels: DataFrame) -> DataFrame:
    """Count each volume's voxels by label and compute the foreground share of the labelled voxels."""
    labels = (FOREGROUND, BACKGROUND, UNKNOWN)
    counts = (
        count_if(col("label") == label).alias(f"{label}_count") for label in labels
    )
    share = try_divide(
        "foreground_count", col("foreground_count") + col("background_count")
    )
    return (
        join_channels(voxels)
        .groupBy("volume_id")
        .agg(*counts)
        .withColumn("foreground_share", share)
    )


def channel_alignment(voxels: DataFrame, volumes: DataFrame) -> DataFrame:
    """Count each volume's planes per channel, and its voxels present in both channels or only one."""
    has_image = col("brightness").isNotNull()
    has_dist = col("distance").isNotNull()
    per_plane = (
        align_channels(voxels)
        .groupBy("volume_id", "z")
        .agg(
            count_if(has_image).alias("image"),
            count_if(has_dist).alias("dist"),
            count_if(has_image & has_dist).alias("both"),
        )
    )
    per_volume = per_plane.groupBy("volume_id").agg(
        count_if(col("image") > 0).cast("int").alias("image_planes"),
        count_if(col("dist") > 0).cast("int").alias("dist_planes"),
        F.sum("both").alias("matched_count"),
        (F.sum("image") - F.sum("both")).alias("image_only_count"),
        (F.sum("dist") - F.sum("both")).alias("dist_only_count"),
    )
    listed_volumes = volumes.select("volume_id", lit(True).alias("listed"))
    return listed_volumes.join(per_volume, "volume_id", "right").fillna(
        {"listed": False}
    )


def label_overlay_projection(voxels: DataFrame) -> DataFrame:
    """Compute each volume's maximum intensity projection along z, with foreground counts. Ties go to the lowest z."""
    sort_key = shiftleft(col("brightness").cast("long"), 32) - col("z")
    return (
        align_channels(voxels)
        .where(col("brightness").isNotNull())
        .groupBy("volume_id", "x", "y")
        .agg(
            F.max("brightness").alias("max_brightness"),
            max_by("z", sort_key).alias("peak_z"),
            distance_to_label(max_by("distance", sort_key)).alias("peak_label"),
            count_if(is_foreground(col("distance")))
            .cast("int")
            .alias("foreground_depth"),
        )
    )
