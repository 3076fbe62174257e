"""Training and inference jobs for a voxels table. `held_out` is a predicate on volume_id."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from voxelmill import paths
from voxelmill.functions.frames import Frame
from voxelmill.functions.labels import BACKGROUND_START
from voxelmill.learning import models
from voxelmill.learning.evaluation import build_padded_samples
from voxelmill.learning.models import LinearModel
from voxelmill.operators.catalogue import join_by_volume
from voxelmill.operators.samples import neighbourhoods, oriented_vectors
from voxelmill.operators.vectors import EdgeMode
from voxelmill.operators.voxels import in_channel
from voxelmill.schema import DIST, IMAGE, VOXEL_KEY
from voxelmill.session import materialize, overridden, small_arrow_batches
from voxelmill.sinks.plain_table import write_table

# Target number of values per task. K-means holds points as doubles, which take over ten times their stored size.
_CELLS_PER_TASK = 1 << 23


def train_classifier(voxels: DataFrame, frame: Frame) -> LinearModel:
    """Fit the foreground classifier to all labelled voxels."""
    return models.fit_classifier(
        models.compute_class_moments(build_padded_samples(voxels, frame), frame), frame
    )


def train_and_test(
    voxels: DataFrame, frame: Frame, held_out: Column, model_path: str
) -> DataFrame:
    """Fit and save a model on the training volumes, then score every labelled voxel in the held-out volumes."""
    paths.require_not_exists(voxels.sparkSession, model_path)
    model = train_classifier(voxels.where(~held_out), frame)
    model.save(voxels.sparkSession, model_path)
    return models.score(
        model, build_padded_samples(voxels.where(held_out), frame)
    ).select(*VOXEL_KEY, "label", "score", "predicted")


def segment_untraced(
    voxels: DataFrame, model_path: str, predictions_path: str
) -> DataFrame:
    """Use a saved model to score every voxel in volumes with no distance channel, and write the predictions."""
    traced_ids = voxels.where(in_channel(DIST)).select("volume_id").distinct()
    untraced = join_by_volume(
        voxels.where(in_channel(IMAGE)),
        materialize(traced_ids, "traced-volumes"),
        "left_anti",
    )
    model = LinearModel.load(voxels.sparkSession, model_path)
    scored = models.score(
        model, neighbourhoods(untraced, model.frame, edges=EdgeMode.FILL)
    )
    return write_table(
        scored.select(*VOXEL_KEY, "brightness", "score", "predicted"), predictions_path
    )


def orientation_averaged_scores(model: LinearModel, voxels: DataFrame) -> DataFrame:
    """Return each labelled voxel's min, mean and max score over the eight orientations of its frame."""
    # Fixed-point summation is order-independent, so reorienting a volume gives exactly the same mean.
    scale = 1 << 52
    mean = F.sum((col("score") * scale).cast("long")) / (count("*") * scale)
    return (
        models.score(model, oriented_vectors(voxels, model.frame, edges=EdgeMode.FILL))
        .groupBy(*VOXEL_KEY, "label")
        .agg(
            F.min("score").alias("min_score"),
            greatest(mean, F.min("score")).alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )


def predict_distance(voxels: DataFrame, frame: Frame, held_out: Column) -> DataFrame:
    """Fit a regression for distance, capped at the background threshold, and predict on the held-out volumes."""

    def build_samples(volume_filter: Column) -> DataFrame:
        traced = neighbourhoods(
            voxels.where(volume_filter), frame, edges=EdgeMode.FILL
        ).dropna(subset="distance")
        return traced.withColumn("target", least("distance", lit(BACKGROUND_START)))

    model = models.fit_distance_model(build_samples(~held_out), frame)
    return models.estimate_distance(model, build_samples(held_out)).select(
        *VOXEL_KEY, "target", "estimate"
    )


def cluster_neighbourhoods(
    voxels: DataFrame, frame: Frame, num_clusters: int, model_path: str
) -> DataFrame:
    """Cluster image voxels that have a complete frame by texture using k-means, and save the model."""
    spark = voxels.sparkSession
    rows_per_task = math.ceil(_CELLS_PER_TASK / frame.cell_count)
    paths.require_not_exists(spark, model_path)
    complete = neighbourhoods(voxels, frame, edges=EdgeMode.SKIP).select(
        *VOXEL_KEY, "label", "neighbours"
    )
    with overridden(
        spark, {"spark.sql.files.maxRecordsPerFile": rows_per_task}
    ), small_arrow_batches(spark):
        vectors = materialize(complete, "vectors")
    if not (row_count := vectors.count()):
        return vectors.drop("neighbours").withColumn("cluster_id", lit(0))
    points = vectors.withColumn("features", array_to_vector(col("neighbours"))).drop(
        "neighbours"
    )
    num_partitions = max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
    with overridden(spark, {"spark.sql.files.minPartitionNum": num_partitions}):
        model = KMeans(
            k=num_clusters, seed=7, maxIter=10, predictionCol="cluster_id"
        ).fit(points)
    model.save(model_path)
    return model.transform(points).drop("features")
