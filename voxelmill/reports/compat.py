"""Reports on how the legacy conventions affect a training set. Both expect voxels with signed values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from voxelmill.functions.labels import (
    FOREGROUND,
    is_background,
    is_foreground,
    is_labelled,
)
from voxelmill.operators.compat import centre_classes
from voxelmill.operators.voxels import join_channels


def signed_byte_loss(voxels: DataFrame) -> DataFrame:
    """Count the samples per volume that are kept, lost or given negative brightness when bytes are read as signed."""
    distance = col("distance")
    is_negative = col("brightness") < 0
    return (
        join_channels(voxels)
        .groupBy("volume_id")
        .agg(
            count_if(is_labelled(distance)).alias("kept_count"),
            count_if(distance < 0).alias("lost_count"),
            count_if(is_negative & is_foreground(distance)).alias(
                "negative_foreground"
            ),
            count_if(is_negative & is_background(distance)).alias(
                "negative_background"
            ),
        )
    )


def compat_divergence(voxels: DataFrame, volumes: DataFrame) -> DataFrame:
    """Count samples per volume and orientation by whether their label matches their vector's centre voxel."""
    # Classes are encoded as +1, -1 and 0 (unlabelled), so their product indicates whether they agree.
    agreement = when(col("label") == FOREGROUND, 1).otherwise(-1) * col("centre")
    return (
        centre_classes(voxels, volumes)
        .groupBy("volume_id", "variant")
        .agg(
            count("*").alias("sample_count"),
            count_if(agreement.isNull()).alias("no_centre"),
            count_if(agreement == 1).alias("same_label"),
            count_if(agreement == -1).alias("opposite_label"),
            count_if(agreement == 0).alias("unlabelled_centre"),
        )
    )
