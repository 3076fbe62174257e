"""Queries that reshape the planes and voxels of a data folder and build samples from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxelmill.functions.formats import format_voxel_record
from voxelmill.functions.frames import CUBE, Frame
from voxelmill.functions.values import Mode, unsigned
from voxelmill.operators import (
    box_filters,
    planes,
    regions,
    samples,
    step_distance,
    voxels,
)
from voxelmill.operators.vectors import EdgeMode
from voxelmill.sources.tables import DataFolder


def to_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the current planes into one row per pixel, with its unsigned value and signed-byte text record."""
    signed_voxels = planes.to_voxels(
        DataFolder(spark, data_dir).current_planes(), Mode.COMPAT
    )
    x, y, z, value = map(col, ("x", "y", "z", "value"))
    return signed_voxels.withColumns(
        {"value": unsigned(value), "record_text": format_voxel_record(x, y, z, value)}
    )


def assemble_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each channel's current planes into a flat array of signed bytes, skipping channels with gaps."""
    return planes.assemble_volumes(DataFolder(spark, data_dir).current_planes())


def assemble_slabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all current planes into slabs of up to eight consecutive planes, regardless of depth or gaps."""
    return planes.assemble_slabs(DataFolder(spark, data_dir).current_planes(), depth=8)


def pack_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the image voxels into dense planes, with nulls for missing cells."""
    data = DataFolder(spark, data_dir)
    return planes.pack_planes(data.image(), data.volumes()).drop("channel")


def orient_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current plane in all eight orientations, with unsigned pixels (0..255)."""
    return planes.orient_planes(
        planes.unsigned_planes(DataFolder(spark, data_dir).current_planes())
    )


def label_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every distance voxel under both the unsigned and signed interpretations of its byte."""
    return voxels.label_voxels(DataFolder(spark, data_dir).distances(Mode.COMPAT))


def join_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brightness, distance and label of every voxel present in both channels."""
    return voxels.join_channels(DataFolder(spark, data_dir).voxels())


def drop_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the joined voxels to sample centres: those labelled foreground or background."""
    return voxels.drop_unknown(join_channels(spark, data_dir))


def in_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readable cells in each voxel's 3x3x3 frame under the strict and wrapping boundary rules."""
    data = DataFolder(spark, data_dir)
    return voxels.count_readable_cells(data.table("image_voxels"), data.volumes(), CUBE)


def neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 4x3x3 neighbourhood vector of every image voxel, labelled or not, for scoring a new scan."""
    return samples.neighbourhoods(
        DataFolder(spark, data_dir).image(), Frame(4, 3, 3)
    ).drop("distance", "label")


def to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brightness, label and 3x3x3 vector of every foreground and background voxel."""
    return samples.to_samples(DataFolder(spark, data_dir).voxels(), CUBE)


def wide_frame_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fixed-width 9x9x3 samples for labelled voxels whose frame has no missing cells."""
    return samples.to_samples(
        DataFolder(spark, data_dir).voxels(), Frame(9, 9, 3), edges=EdgeMode.SKIP
    )


def fibre_context_cubes(
    spark: SparkSession, data_dir: str, frame: Frame = Frame(21, 21, 21)
) -> DataFrame:
    """Extract the brightness cube around every traced centre-line voxel, as input for a 3-D convolutional model."""
    data = DataFolder(spark, data_dir)
    centre_lines = data.distances().where(col("value") == 0)
    return samples.assembled_samples(
        data.image().unionByName(centre_lines), frame
    ).drop("label")


def augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples with a 5x3x1 frame in all eight orientations."""
    data = DataFolder(spark, data_dir)
    return samples.augment(data.voxels(), data.volumes(), Frame(5, 3, 1))


def _samples_for_variant(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return samples.augment(data.voxels(), data.volumes(), CUBE, [variant])


def rotate0_nomirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3x3x3 samples of the volumes in their original orientation."""
    return _samples_for_variant(spark, data_dir, "rotate0_nomirror")


def rotate0_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3x3x3 samples of the volumes flipped along x."""
    return _samples_for_variant(spark, data_dir, "rotate0_mirror")


def rotate90_nomirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3x3x3 samples of the volumes rotated by 90 degrees."""
    return _samples_for_variant(spark, data_dir, "rotate90_nomirror")


def rotate90_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3x3x3 samples of the volumes reflected across their anti-diagonal."""
    return _samples_for_variant(spark, data_dir, "rotate90_mirror")


def rotate180_nomirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3x3x3 samples of the volumes rotated by 180 degrees."""
    return _samples_for_variant(spark, data_dir, "rotate180_nomirror")


def rotate180_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3x3x3 samples of the volumes flipped along y."""
    return _samples_for_variant(spark, data_dir, "rotate180_mirror")


def rotate270_nomirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3x3x3 samples of the volumes rotated by 270 degrees."""
    return _samples_for_variant(spark, data_dir, "rotate270_nomirror")


def rotate270_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 3x3x3 samples of the volumes with x and y transposed."""
    return _samples_for_variant(spark, data_dir, "rotate270_mirror")


def neighbourhood_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orientation-invariant summary statistics over each labelled voxel's 5x5x3 frame."""
    return box_filters.neighbourhood_stats(
        DataFolder(spark, data_dir).voxels(), Frame(5, 5, 3)
    )


def mean_vector_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 5x5x3 frame per class, showing how far a fibre's signal extends."""
    return box_filters.mean_vector_by_label(
        DataFolder(spark, data_dir).voxels(), Frame(5, 5, 3)
    )


def foreground_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each volume's foreground to detect broken or spurious tracings."""
    return regions.foreground_components(DataFolder(spark, data_dir).distances())


def grow_bright_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment voxels by region growing from bright seeds, which requires no training."""
    return regions.grow_bright_regions(DataFolder(spark, data_dir).voxels())


def trace_step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each voxel's distance from the centre line in grid steps to cross-check the distance channel."""
    return step_distance.trace_step_distance(DataFolder(spark, data_dir).distances())
