"""Label voxels and join their image and distance channels.

A voxels table has the columns volume_id, channel, x, y, z and value. It may contain duplicate rows; every
step that reads one deduplicates them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from voxelmill.functions.frames import Frame
from voxelmill.functions.grid import count_cells_in_bounds
from voxelmill.functions.labels import UNKNOWN, distance_to_label
from voxelmill.functions.values import Mode, unsigned
from voxelmill.operators.catalogue import join_by_volume
from voxelmill.schema import DIST, IMAGE, SHAPE_COLUMNS, VOXEL_KEY
from voxelmill.session import materialize


def in_channel(channel: str) -> Column:
    """Return a predicate that matches rows of the given channel."""
    return col("channel") == channel


def label_voxels(signed_voxels: DataFrame) -> DataFrame:
    """Label each distance voxel, stored as a signed byte, under both its unsigned and signed interpretation."""
    value = col("value")
    return (
        signed_voxels.where(in_channel(DIST))
        .groupBy(*VOXEL_KEY)
        .agg(F.max(value).alias("value"))
        .select(
            *VOXEL_KEY,
            unsigned(value).alias("distance"),
            distance_to_label(unsigned(value)).alias("label"),
            distance_to_label(value).alias("label_compat"),
        )
    )


def align_channels(voxels: DataFrame) -> DataFrame:
    """Return one row per coordinate in either channel, with its brightness, distance and label (null if missing).

    This is a full outer join written as a single aggregation, which removes duplicates before the shuffle
    instead of multiplying them.
    """
    return (
        voxels.groupBy(*VOXEL_KEY)
        .agg(
            F.max(when(in_channel(IMAGE), col("value"))).alias("brightness"),
            F.max(when(in_channel(DIST), col("value"))).alias("distance"),
        )
        .withColumn("label", distance_to_label(col("distance")))
    )


def join_channels(voxels: DataFrame) -> DataFrame:
    """Return one row per coordinate present in both channels, with its brightness, distance and label."""
    return align_channels(voxels).dropna(subset=["brightness", "distance"])


def drop_unknown(labelled_voxels: DataFrame) -> DataFrame:
    """Keep only the voxels labelled as foreground or background."""
    return labelled_voxels.where(col("label") != UNKNOWN)


def count_readable_cells(
    coordinates: DataFrame, volumes: DataFrame, frame: Frame
) -> DataFrame:
    """Count the in-bounds frame cells under each mode, for every coordinate of a volume in `volumes`.

    A volume's depth is inferred from its maximum z. Cells are counted whether or not they have a value.
    """
    depths = coordinates.groupBy("volume_id").agg(
        (F.max("z").cast("long") + 1).alias("z_dim")
    )
    volume_shapes = materialize(
        depths.join(volumes.select("volume_id", *SHAPE_COLUMNS), "volume_id"), "grids"
    )
    x, y, z, z_dim = map(col, ("x", "y", "z", "z_dim"))
    counts = (
        count_cells_in_bounds(x, y, z, z_dim, frame, mode).alias(f"{mode}_cells")
        for mode in Mode
    )
    return join_by_volume(
        coordinates.select(*VOXEL_KEY).distinct(), volume_shapes
    ).select(*VOXEL_KEY, *counts)
