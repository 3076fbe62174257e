"""Neighbourhood statistics computed without building the vectors."""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from voxelmill.functions.frames import Frame, Offset
from voxelmill.functions.labels import class_name, is_foreground, distance_to_label
from voxelmill.operators.samples import labelled_centres
from voxelmill.operators.tiles import DEFAULT_EDGE, Columns, Tile, Tiling
from voxelmill.schema import VOXEL_KEY


def _reduce_over_frame(
    cells: np.ndarray, frame: Frame, reducer: np.ufunc, indices: np.ndarray
) -> np.ndarray:
    """Reduce the cells in the frame around each flat index. Reducing axis by axis costs sx + sy + sz per cell."""
    corners = tuple(
        axis - radius
        for axis, radius in zip(np.unravel_index(indices, cells.shape), frame.radii)
    )
    for axis, radius in enumerate(frame.radii):
        windows = np.lib.stride_tricks.sliding_window_view(
            cells, 2 * radius + 1, axis=axis
        )
        cells = functools.reduce(reducer, np.moveaxis(windows, -1, 0))
    return cells[corners]


def vector_lengths(
    voxels: DataFrame, frames: Sequence[Frame], *, tile_edge: Offset = DEFAULT_EDGE
) -> DataFrame:
    """Return each labelled voxel's volume_id and label, with the `lengths` of its vector in each of `frames`."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        indices, distances = tile.imaged_centres()
        present = tile.present.astype(np.int32)
        lengths = np.column_stack(
            [
                _reduce_over_frame(present, frame.within(tile.margin), np.add, indices)
                for frame in frames
            ]
        )
        list_offsets = np.arange(len(indices) + 1) * len(frames)
        yield {
            "distance": distances,
            "lengths": pa.ListArray.from_arrays(list_offsets, lengths.ravel()),
        }

    tiling = Tiling.reaching([frame.radii for frame in frames], tile_edge)
    counts = tiling.apply(
        tiling.cut(labelled_centres(voxels)),
        kernel,
        "distance bigint, lengths array<int>",
    )
    return counts.select(
        "volume_id", distance_to_label(col("distance")).alias("label"), "lengths"
    )


def neighbourhood_stats(
    voxels: DataFrame, frame: Frame, *, tile_edge: Offset = DEFAULT_EDGE
) -> DataFrame:
    """Compute the count, min, max, mean and population variance of the brightness in each labelled voxel's frame."""

    def kernel(tile: Tile) -> Iterator[Columns]:
        indices, distances = tile.imaged_centres()
        values_int64 = tile.values.astype(np.int64)
        limits = np.iinfo(np.int32)
        aggs = {
            "cell_count": (tile.present.astype(np.int32), np.add),
            "min_brightness": (
                np.where(tile.present, tile.values, limits.max),
                np.minimum,
            ),
            "max_brightness": (
                np.where(tile.present, tile.values, limits.min),
                np.maximum,
            ),
            "total": (values_int64, np.add),
            "squares": (values_int64 * values_int64, np.add),
        }
        clipped_frame = frame.within(tile.margin)
        columns = {
            name: _reduce_over_frame(cells, clipped_frame, reducer, indices)
            for name, (cells, reducer) in aggs.items()
        }
        yield {**tile.coordinates(indices), "distance": distances, **columns}

    tiling = Tiling.reaching([frame.radii], tile_edge)
    sums = tiling.apply(
        tiling.cut(labelled_centres(voxels)),
        kernel,
        "x int, y int, z int, distance bigint, cell_count int, min_brightness int, max_brightness int, "
        "total bigint, squares bigint",
    )
    count = col("cell_count").cast("long")
    total = col("total")
    return sums.select(
        *VOXEL_KEY,
        distance_to_label(col("distance")).alias("label"),
        "cell_count",
        "min_brightness",
        "max_brightness",
        (total / count).alias("mean_brightness"),
        ((count * col("squares") - total * total) / (count * count)).alias(
            "var_brightness"
        ),
    )


def mean_vector_by_label(
    voxels: DataFrame, frame: Frame, *, tile_edge: Offset = DEFAULT_EDGE
) -> DataFrame:
    """Compute the mean brightness at each offset from foreground and from background voxels, across all volumes.

    Each tile pre-aggregates its own centres, so it emits only one row per label and offset for each batch of centres.
    """
    offsets = np.array(frame.offsets, np.int32)
    centres_per_batch = max(1, (1 << 21) // frame.cell_count)

    def kernel(tile: Tile) -> Iterator[Columns]:
        indices, classes = tile.imaged_centres()
        for foreground in (False, True):
            class_centres = indices[classes == foreground]
            for start in range(0, len(class_centres), centres_per_batch):
                cell_indices = (
                    tile.steps(offsets)[:, None]
                    + class_centres[start : start + centres_per_batch]
                )
                yield {
                    "foreground": np.full(len(offsets), foreground),
                    **dict(zip(("dx", "dy", "dz"), offsets.T)),
                    "cell_count": tile.present.take(cell_indices).sum(axis=1),
                    "total": tile.values.take(cell_indices).sum(axis=1),
                }

    value = col("value")
    tagged = labelled_centres(voxels).withColumn(
        "value",
        when(col("is_centre"), is_foreground(value).cast("int")).otherwise(value),
    )
    tiling = Tiling.reaching([frame.radii], tile_edge)
    schema = (
        "foreground boolean, dx int, dy int, dz int, cell_count bigint, total bigint"
    )
    return (
        tiling.apply(tiling.cut(tagged), kernel, schema)
        .where(col("cell_count") > 0)
        .groupBy(class_name(col("foreground")).alias("label"), "dx", "dy", "dz")
        .agg(
            F.sum("cell_count").alias("cell_count"),
            (F.sum("total") / F.sum("cell_count")).alias("mean_brightness"),
        )
    )
