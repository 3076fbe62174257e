"""Queries that train and apply models on the voxel tables of a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from voxelmill.functions.frames import CUBE, Frame
from voxelmill.learning import evaluation, jobs
from voxelmill.learning.nearest import find_nearest_background
from voxelmill.operators.samples import to_samples
from voxelmill.operators.vectors import EdgeMode
from voxelmill.session import fresh_folder
from voxelmill.sources.tables import DataFolder


def _is_held_out() -> Column:
    """Return a predicate that holds out every fifth volume for testing."""
    return col("volume_id") % 5 == 0


def train_voxel_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the foreground classifier, then score the labelled voxels in the held-out volumes."""
    voxels = DataFolder(spark, data_dir).voxels()
    return jobs.train_and_test(
        voxels, CUBE, _is_held_out(), fresh_folder(spark, "classifier")
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation over all volumes to find scans that are misclassified or poorly traced."""
    return evaluation.cross_validate(
        DataFolder(spark, data_dir).voxels(), CUBE, folds=3
    )


def augmentation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how eight-orientation augmentation and legacy augmentation affect the classifier's AUC."""
    data = DataFolder(spark, data_dir)
    return evaluation.compare_augmentations(
        data.voxels(), data.volumes(), CUBE, _is_held_out()
    )


def frame_size_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the neighbourhood size with the highest held-out AUC."""
    frames = [Frame(1, 1, 1), Frame(3, 3, 1), CUBE, Frame(5, 5, 3)]
    return evaluation.compare_frames(
        DataFolder(spark, data_dir).voxels(), frames, _is_held_out()
    )


def segment_untraced_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all traced volumes and classify every voxel in the untraced volumes."""
    voxels = DataFolder(spark, data_dir).voxels()
    output_dir = fresh_folder(spark, "segmentation")
    jobs.train_classifier(voxels, CUBE).save(spark, f"{output_dir}/model")
    return jobs.segment_untraced(
        voxels, f"{output_dir}/model", f"{output_dir}/predictions"
    )


def orientation_averaged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orientation-invariant scores for held-out voxels."""
    voxels = DataFolder(spark, data_dir).voxels()
    model = jobs.train_classifier(voxels.where(~_is_held_out()), CUBE)
    return jobs.orientation_averaged_scores(model, voxels.where(_is_held_out()))


def predict_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance to the nearest fibre from brightness, to approximate a new scan's distance channel."""
    return jobs.predict_distance(
        DataFolder(spark, data_dir).voxels(), CUBE, _is_held_out()
    )


def cluster_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbourhoods into eight unsupervised texture clusters to identify those containing both classes."""
    return jobs.cluster_neighbourhoods(
        DataFolder(spark, data_dir).voxels(), CUBE, 8, fresh_folder(spark, "textures")
    )


def nearest_background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each full 3x3x3 foreground sample to a similar background sample to find tracing errors and hard cases."""
    return find_nearest_background(
        to_samples(DataFolder(spark, data_dir).voxels(), CUBE, edges=EdgeMode.SKIP)
    )
