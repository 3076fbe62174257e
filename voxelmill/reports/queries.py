"""Queries that report on the scans in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.functions.frames import CUBE, Frame
from voxelmill.functions.values import Mode
from voxelmill.reports import brightness, channels, compat, planes, vectors
from voxelmill.sources.plane_feed import usable_planes
from voxelmill.sources.tables import DataFolder


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the voxels in each volume that are foreground, background or dropped as unknown."""
    return channels.label_balance(DataFolder(spark, data_dir).voxels())


def channel_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data lost in the channel join due to mismatched depths, missing planes and unmatched voxels."""
    data = DataFolder(spark, data_dir)
    return channels.channel_alignment(data.voxels(), data.volumes())


def label_overlay_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each volume along z for a visual check that the tracing and image are aligned."""
    return channels.label_overlay_projection(DataFolder(spark, data_dir).voxels())


def signed_byte_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dropped background and negative brightness per volume caused by reading bytes as signed."""
    return compat.signed_byte_loss(DataFolder(spark, data_dir).voxels(Mode.COMPAT))


def compat_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a legacy orientation pairs a label with the vector of a voxel from the opposite class."""
    data = DataFolder(spark, data_dir)
    return compat.compat_divergence(data.voxels(Mode.COMPAT), data.volumes())


def vector_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lengths of 5x5x3 vectors to show how many samples a fixed-width model would drop."""
    return vectors.vector_length_profile(
        DataFolder(spark, data_dir).voxels(), Frame(5, 5, 3)
    )


def forecast_output_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each volume's training set size for a small, a medium and a large frame."""
    frames = [CUBE, Frame(7, 7, 3), Frame(21, 21, 7)]
    return vectors.forecast_output_size(DataFolder(spark, data_dir).voxels(), frames)


def approx_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct 3x3x3 blocks per class before and after augmentation to eight orientations."""
    return vectors.estimate_distinct_vectors(DataFolder(spark, data_dir).voxels(), CUBE)


def brightness_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report brightness by distance from the tracing, to validate the class thresholds."""
    return brightness.brightness_by_distance(DataFolder(spark, data_dir).voxels())


def approx_brightness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 50th and 95th brightness percentiles per volume and class, to compare exposure across scans."""
    return brightness.brightness_quantiles(DataFolder(spark, data_dir).voxels())


def iterative_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised brightness threshold between foreground and background for each volume."""
    return brightness.iterative_threshold(DataFolder(spark, data_dir).image())


def best_brightness_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the brightness threshold that best separates each volume's classes, as a baseline for models."""
    return brightness.best_brightness_threshold(DataFolder(spark, data_dir).voxels())


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stack's brightness by depth to detect attenuation, saturation and discontinuities between planes."""
    return planes.depth_profile(DataFolder(spark, data_dir).current_planes())


def revision_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the voxels whose label changed when distance planes were retraced."""
    return planes.revision_label_changes(
        usable_planes(DataFolder(spark, data_dir).checked_planes())
    )
