"""Evaluate classifiers on held-out volumes. `held_out` is a predicate on volume_id.

Data is split by volume to avoid train/test leakage: neighbouring voxels share most of their cells, so a
voxel-level split would test a model on near-duplicates of its training rows.
"""

from collections.abc import Sequence
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log1p,
    pmod,
    posexplode,
    signum,
    try_divide,
    when,
)

from voxelmill.functions.frames import Frame
from voxelmill.functions.labels import BACKGROUND, FOREGROUND, class_name
from voxelmill.learning.models import class_index, compute_class_moments, fit_classifier
from voxelmill.learning.moments import crop_moments, sample_count, sum_moments
from voxelmill.operators import compat
from voxelmill.operators.catalogue import join_by_volume
from voxelmill.operators.samples import to_samples, oriented_vectors
from voxelmill.operators.vectors import EdgeMode
from voxelmill.session import small_arrow_batches

# Scores are partitioned into bins of this width. The logarithmic scale keeps the number of bins small.
_BIN_WIDTH = 1 / 4096


def build_padded_samples(voxels: DataFrame, frame: Frame) -> DataFrame:
    """Build fixed-width model inputs, including edge voxels with their missing cells padded."""
    return to_samples(voxels, frame, edges=EdgeMode.FILL)


def compute_roc_aucs(samples: DataFrame, log_odds: Sequence[Column]) -> DataFrame:
    """Return `test_rows` and the exact `auc` (null if a class is missing) per expression, indexed by `model`.

    Distinct scores are ranked within each bin and then the bins are ranked, which avoids a global sort in one task.
    """
    foreground = col(FOREGROUND)
    background = col(BACKGROUND)
    below_in_bin = (
        F.sum(background).over(Window.partitionBy("model", "bin").orderBy("log_odds"))
        - background / 2
    )
    in_lower_bins = (
        F.sum(background).over(Window.partitionBy("model").orderBy("bin")) - background
    )
    totals = (
        F.sum(name).alias(name) for name in (FOREGROUND, BACKGROUND, "ordered_pairs")
    )
    auc = try_divide(
        F.sum("ordered_pairs"), F.sum(foreground).cast("double") * F.sum(background)
    )
    return (
        samples.select("label", posexplode(array(*log_odds)).alias("model", "log_odds"))
        .groupBy("model", "log_odds")
        .agg(
            *(
                count_if(col("label") == label).alias(label)
                for label in (FOREGROUND, BACKGROUND)
            )
        )
        .withColumn(
            "bin", floor(signum("log_odds") * log1p(F.abs("log_odds")) / _BIN_WIDTH)
        )
        .withColumn("ordered_pairs", foreground * below_in_bin)
        .groupBy("model", "bin")
        .agg(*totals)
        .withColumn(
            "ordered_pairs",
            col("ordered_pairs") + foreground.cast("double") * in_lower_bins,
        )
        .groupBy("model")
        .agg(F.sum(foreground + background).alias("test_rows"), auc.alias("auc"))
    )


def _run_trials(
    fit_inputs: Sequence[tuple[np.ndarray, Frame]],
    test_df: DataFrame,
    input_frame: Frame,
) -> list[dict]:
    """Fit a classifier per (class moments, frame) pair, evaluate all in one pass, and return each one's metrics."""
    log_odds = [
        fit_classifier(moments, frame).response(input_frame)
        for moments, frame in fit_inputs
    ]
    with small_arrow_batches(test_df.sparkSession):
        metrics = {
            row.model: row for row in compute_roc_aucs(test_df, log_odds).collect()
        }
    return [
        {
            "train_rows": sample_count(moments),
            "test_rows": metrics[model_idx].test_rows if metrics else 0,
            "auc": (
                metrics[model_idx].auc
                if metrics and all(map(sample_count, moments))
                else None
            ),
        }
        for model_idx, (moments, _) in enumerate(fit_inputs)
    ]


def cross_validate(voxels: DataFrame, frame: Frame, folds: int) -> DataFrame:
    """Run k-fold cross-validation and count labelled voxels and correct predictions per volume and class."""
    fold, label = col("fold"), col("label")
    samples = build_padded_samples(voxels, frame).withColumn(
        "fold", pmod("volume_id", lit(folds)).cast("int")
    )
    fold_moments = np.array(
        np.split(
            sum_moments(samples, frame, 2 * fold + class_index(), 2 * folds), folds
        )
    )
    classifiers = (
        fit_classifier(np.delete(fold_moments, i, axis=0).sum(axis=0), frame)
        for i in range(folds)
    )
    log_odds = coalesce(
        *(when(fold == i, model.response()) for i, model in enumerate(classifiers))
    )
    return (
        samples.select(
            "volume_id", fold, label, (class_name(log_odds >= 0) == label).alias("hit")
        )
        .groupBy("volume_id", fold)
        .agg(
            *(
                count_if(label == name).alias(f"{name}_count")
                for name in (FOREGROUND, BACKGROUND)
            ),
            *(
                count_if((label == name) & col("hit")).alias(f"{name}_hits")
                for name in (FOREGROUND, BACKGROUND)
            ),
        )
    )


def compare_frames(
    voxels: DataFrame, frames: Sequence[Frame], held_out: Column
) -> DataFrame:
    """Evaluate one classifier per frame. The `chosen` frame has the highest AUC, with ties broken by fewest cells."""
    max_frame = Frame(*map(max, zip(*map(astuple, frames))))
    moments = compute_class_moments(
        build_padded_samples(voxels.where(~held_out), max_frame), max_frame
    )
    inputs = [(crop_moments(moments, max_frame, frame), frame) for frame in frames]
    trials = dict(
        zip(
            frames,
            _run_trials(
                inputs,
                build_padded_samples(voxels.where(held_out), max_frame),
                max_frame,
            ),
        )
    )
    best_frame = max(
        frames, key=lambda frame: (trials[frame]["auc"] or 0, -frame.cell_count)
    )
    rows = [
        {
            "frame": str(frame),
            "frame_cells": frame.cell_count,
            **trial,
            "chosen": frame == best_frame,
        }
        for frame, trial in trials.items()
    ]
    schema = "frame string, frame_cells int, train_rows bigint, test_rows bigint, auc double, chosen boolean"
    return voxels.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)


def compare_augmentations(
    voxels: DataFrame, volumes: DataFrame, frame: Frame, held_out: Column
) -> DataFrame:
    """Compare no augmentation, geometric augmentation and legacy augmentation on an unaugmented test set."""
    catalogued_voxels = join_by_volume(voxels, volumes.select("volume_id"), "left_semi")
    train_voxels = catalogued_voxels.where(~held_out)
    training_sets = {
        "unturned": build_padded_samples(train_voxels, frame),
        "geometric": oriented_vectors(train_voxels, frame, edges=EdgeMode.FILL),
        "compat": compat.augment(train_voxels, volumes, frame, edges=EdgeMode.FILL),
    }
    fit_inputs = [
        (compute_class_moments(samples, frame), frame)
        for samples in training_sets.values()
    ]
    trials = _run_trials(
        fit_inputs,
        build_padded_samples(catalogued_voxels.where(held_out), frame),
        frame,
    )
    rows = [
        {"training_set": name, **trial} for name, trial in zip(training_sets, trials)
    ]
    schema = "training_set string, train_rows bigint, test_rows bigint, auc double"
    return voxels.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)
