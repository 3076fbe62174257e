"""Aggregate samples into the sufficient statistics for a linear model in a single pass.

An iterative solver would have to cache a training set many times the size of the scans and read it dozens of
times. These sums are sufficient for discriminant analysis and least squares, and are additive across groups,
so one pass also covers every cross-validation fold and every frame contained in the input frame.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelmill.functions.batches import map_batches
from voxelmill.functions.frames import Frame
from voxelmill.session import small_arrow_batches

# Samples per block, sized so that the features fit in the CPU cache during matrix multiplication.
_BLOCK_ROWS = 1024


def sum_moments(
    samples: DataFrame, frame: Frame, group_id: Column, num_groups: int
) -> np.ndarray:
    """Sum the outer products of the feature vectors for each `group_id` in 0..num_groups-1.

    The features are the brightness values, their square roots (which stabilise noise variance across dark and
    bright cells), and a constant 1. The last row of each matrix therefore holds the feature sums and sample count.
    """
    grouped = samples.select(group_id.cast("int").alias("group"), "neighbours")
    return sum_moments_by(
        grouped, frame, "group", lambda group_ids: group_ids, num_groups
    )


def sum_moments_by(
    samples: DataFrame,
    frame: Frame,
    column: str,
    to_group_ids: Callable[[pa.Array], pa.Array],
    num_groups: int,
) -> np.ndarray:
    """Like `sum_moments`, but derive group ids from `column` within the Arrow batches that produce the samples."""
    num_cells = frame.cell_count
    num_features = 2 * frame.cell_count + 1

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_groups, num_features, num_features))
        block = np.ones((num_features, _BLOCK_ROWS))
        for batch in batches:
            brightness = (
                batch["neighbours"].flatten().to_numpy().reshape(len(batch), num_cells)
            )
            group_ids = to_group_ids(batch[column]).to_numpy()
            for group_id in range(num_groups):
                group_rows = brightness[group_ids == group_id]
                for start in range(0, len(group_rows), _BLOCK_ROWS):
                    features = block[:, : len(group_rows) - start]
                    features[:num_cells] = group_rows[start : start + _BLOCK_ROWS].T
                    np.sqrt(features[:num_cells], out=features[num_cells:-1])
                    sums[group_id] += features @ features.T
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = map_batches(
        samples, accumulate, "entry bigint, value double", reads=[column, "neighbours"]
    )
    with small_arrow_batches(samples.sparkSession):
        totals = (
            partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        )
    moments = np.zeros(num_groups * num_features * num_features)
    moments[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    return moments.reshape(num_groups, num_features, num_features)


def sample_count(moments: np.ndarray) -> int:
    """Return the total number of samples aggregated in one or more moment matrices."""
    return int(moments[..., -1, -1].sum())


def crop_moments(moments: np.ndarray, frame: Frame, inner_frame: Frame) -> np.ndarray:
    """Extract the moments for `inner_frame` from those computed with the enclosing `frame`."""
    positions = np.array(frame.positions_of(inner_frame))
    feature_idx = [*positions, *(frame.cell_count + positions), -1]
    return moments[..., feature_idx, :][..., feature_idx]
