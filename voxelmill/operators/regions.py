"""Find connected regions in a scan: traced fibres and regions segmented by brightness alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from voxelmill.functions.frames import Offset
from voxelmill.functions.labels import is_foreground
from voxelmill.operators.components import (
    REGION_EDGE,
    FACE_CONNECTIVITY,
    find_components,
    with_component,
)
from voxelmill.operators.voxels import align_channels, in_channel
from voxelmill.schema import DIST, IMAGE, VOXEL_KEY


def foreground_components(
    voxels: DataFrame, *, tile_edge: Offset = REGION_EDGE
) -> DataFrame:
    """Return one row per foreground connected component with its first voxel in storage order, size and extent."""
    foreground = voxels.where(in_channel(DIST) & is_foreground(col("value")))
    members, component_mapping = find_components(foreground, tile_edge=tile_edge)
    return (
        with_component(members, component_mapping)
        .groupBy("volume_id", "component")
        .agg(
            F.min(struct("z", "y", "x")).alias("first"),
            count("*").alias("voxel_count"),
            *((F.max(axis) - F.min(axis) + 1).alias(f"{axis}_span") for axis in "xyz"),
        )
        .select(
            "volume_id",
            *(col("first")[axis].alias(f"first_{axis}") for axis in "xyz"),
            "voxel_count",
            *(f"{axis}_span" for axis in "xyz"),
        )
    )


def grow_bright_regions(
    voxels: DataFrame,
    seed_threshold: int = 128,
    grow_threshold: int = 64,
    *,
    tile_edge: Offset = REGION_EDGE,
) -> DataFrame:
    """Return image voxels of at least `grow_threshold` that are face-connected to one of at least `seed_threshold`.

    Each voxel includes its label (null if it has no distance) so the segmentation can be evaluated against it.
    """
    bright_voxels = voxels.where(in_channel(IMAGE) & (col("value") >= grow_threshold))
    members, component_mapping = find_components(
        bright_voxels, FACE_CONNECTIVITY, tile_edge=tile_edge
    )

    seeded_pieces = (
        members.where(col("value") >= seed_threshold)
        .select("volume_id", "piece")
        .distinct()
    )
    seeded_components = (
        with_component(seeded_pieces, component_mapping)
        .select("volume_id", "component")
        .distinct()
    )
    connected_pieces = component_mapping.join(
        seeded_components, ["volume_id", "component"], "left_semi"
    ).drop("component")
    region_voxels = members.join(
        seeded_pieces.unionByName(connected_pieces), ["volume_id", "piece"], "left_semi"
    )

    region_image = region_voxels.drop("piece").withColumn("channel", lit(IMAGE))
    aligned = align_channels(region_image.unionByName(voxels.where(in_channel(DIST))))
    return aligned.where(col("brightness").isNotNull()).select(
        *VOXEL_KEY, "brightness", "label"
    )
