"""Voxel class labels, derived from the distance to the nearest traced fibre."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import when

FOREGROUND = "foreground"
BACKGROUND = "background"
UNKNOWN = "unknown"

# Inclusive distance thresholds for foreground and background. Voxels in between are ambiguous.
FOREGROUND_END = 1
BACKGROUND_START = 4


def is_foreground(distance: Column) -> Column:
    """Return whether the voxel is on or adjacent to a fibre."""
    return distance.between(0, FOREGROUND_END)


def is_background(distance: Column) -> Column:
    """Return whether the voxel is at least `BACKGROUND_START` away from every fibre."""
    return distance >= BACKGROUND_START


def is_labelled(distance: Column) -> Column:
    """Return whether the voxel is foreground or background, and so usable for training."""
    return is_foreground(distance) | is_background(distance)


def distance_to_label(distance: Column) -> Column:
    """Map a distance to its label. Negative distances are labelled unknown, and nulls stay null."""
    return (
        when(is_foreground(distance), FOREGROUND)
        .when(is_background(distance), BACKGROUND)
        .when(distance.isNotNull(), UNKNOWN)
    )


def distances_to_labels(distances: np.ndarray) -> pa.Array:
    """Map an array of distances to labels inside a task, using the same rules as `distance_to_label`."""
    foreground_mask = (distances >= 0) & (distances <= FOREGROUND_END)
    background_mask = distances >= BACKGROUND_START
    return pa.array([UNKNOWN, FOREGROUND, BACKGROUND], pa.string()).take(
        foreground_mask + 2 * background_mask
    )


def class_name(foreground_flag: Column) -> Column:
    """Map a boolean column to the foreground or background label."""
    return when(foreground_flag, FOREGROUND).otherwise(BACKGROUND)
