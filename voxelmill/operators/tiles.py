"""Split volumes into overlapping tiles, the unit of work for all neighbourhood operations.

Joining each voxel to its neighbours would shuffle one row per cell of the frame. A tile instead holds a
fixed-size core of the volume and a halo of the cells around it, so each voxel is shuffled little more than
once and group size is bounded by the tile size, regardless of volume size or duplicate rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from voxelmill.functions.batches import map_batches
from voxelmill.functions.frames import Offset
from voxelmill.operators import patches
from voxelmill.schema import SHAPE_COLUMNS
from voxelmill.session import task_count

TILE_KEY = ("volume_id", "tile_x", "tile_y", "tile_z")
DEFAULT_EDGE = (32, 32, 16)

# Tile edges grow to four times the halo, up to this limit. Beyond it they grow only to twice the halo.
_AMPLE_EDGE = 128

# At high task counts, tiles are partitioned in blocks of 4 x 4. Each task then writes a few large sample files
# instead of one small file per tile.
_MANY_TASKS = 256
_BLOCK_SHIFT = 2

Columns = dict[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class Tiling:
    """A grid of tiles whose edge lengths are powers of two.

    Along each axis, tile t with its halo covers [t * edge - 2 * halo, (t + 1) * edge). With this offset,
    a small volume that starts at 0 fits in one tile and overlaps no other. The cores of an `aligned` grid start
    at multiples of the edge instead, so grids with different halos have the same cores.
    """

    halo: Offset
    edge: Offset
    aligned: bool = False

    @classmethod
    def reaching(
        cls, offsets: Iterable[Offset], edge: Offset = DEFAULT_EDGE
    ) -> "Tiling":
        """Create a tiling whose halo covers all `offsets`, enlarging `edge` as needed to limit halo overhead."""
        halo = tuple(max(map(abs, axis_offsets)) for axis_offsets in zip(*offsets))
        min_edges = (
            max(side, min(4 * radius, _AMPLE_EDGE), 2 * radius)
            for side, radius in zip(edge, halo)
        )
        return cls(halo, tuple(1 << (side - 1).bit_length() for side in min_edges))

    @property
    def lead(self) -> Offset:
        """The number of cells, per axis, by which each core starts before a multiple of the edge length."""
        return (0, 0, 0) if self.aligned else self.halo

    @property
    def cell_count(self) -> int:
        """The maximum number of cells in a tile, including its halo."""
        return math.prod(edge + 2 * halo for edge, halo in zip(self.edge, self.halo))

    def cut(self, voxels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Group (volume_id, x, y, z, value, is_centre) rows into one row per tile.

        A centre is a position to compute a result for; it is assigned to the `centres` of the tile whose core
        contains it. Other rows are replicated to the `cells` of every tile whose core or halo contains them.
        Duplicate rows are counted once. `keep` lists per-volume columns to pass through to the tiles.
        """
        return self.stack_patches(self.pack_patches(voxels, keep), keep)

    def pack_patches(self, voxels: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Aggregate voxels into one `patch` per tile and plane with a map-side combine (first step of `cut`).

        Aggregating per plane keeps aggregation buffers small, and both shuffles move arrays instead of voxels.
        """
        assigned = self.assign(self.assign(voxels, "x"), "y")
        return patches.from_voxels(
            assigned, ("volume_id", "tile_x", "tile_y", "is_centre", *keep)
        )

    def slice_planes(
        self, planes: DataFrame, value: Callable[[Column], Column]
    ) -> DataFrame:
        """Slice planes with an `is_centre` column into patches, like `pack_patches` but without a shuffle."""

        def build_patch(x_span: Column, y_span: Column) -> Column:
            tile_columns = x_span["tile"].alias("tile_x"), y_span["tile"].alias(
                "tile_y"
            )
            return struct(*tile_columns, patches.from_pixels(x_span, y_span, value))

        grid = transform(
            self._spans("y"),
            lambda ys: transform(self._spans("x"), lambda xs: build_patch(xs, ys)),
        )
        sliced = planes.select(
            "volume_id", "z", "is_centre", *SHAPE_COLUMNS, inline(flatten(grid))
        )
        return sliced.where(size("patch.voxels") > 0)

    def pack_arrays(
        self, positions: np.ndarray, values: np.ndarray, is_centre: bool
    ) -> Columns:
        """Pack one or more voxels of a single volume into patches, like `pack_patches` but within a task."""
        arrays = [*positions, values]
        for axis in range(2):
            radius = 0 if is_centre else self.halo[axis]
            shifted = arrays[axis] + self.lead[axis]
            tile_indices = (shifted - radius) // self.edge[axis]
            if radius:
                extra_tiles = (shifted + radius) // self.edge[axis] - tile_indices
                offsets, indices = np.nonzero(
                    np.arange(extra_tiles.max() + 1)[:, None] <= extra_tiles
                )
                arrays, tile_indices = [
                    array.take(indices) for array in arrays
                ], tile_indices.take(indices) + offsets
            arrays.append(tile_indices)
        (tile_x, tile_y), packed = patches.from_arrays(
            arrays[4:], arrays[:3], arrays[3]
        )
        flags = np.full(len(packed), is_centre)
        return {
            "z": packed.field("z"),
            "tile_x": tile_x,
            "tile_y": tile_y,
            "is_centre": flags,
            "patch": packed,
        }

    def stack_patches(self, packed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Repartition patches across tasks and group them into tiles (second step of `cut`)."""
        is_centre = col("is_centre")
        return gather(
            self.assign(packed, "z"), {"cells": ~is_centre, "centres": is_centre}, keep
        )

    def assign(self, rows: DataFrame, axis: str) -> DataFrame:
        """Add the tile index along one axis, replicating cells that fall in several overlapping tiles."""
        first, last = self._tiles_seeing(axis, col(axis), col(axis))
        return rows.withColumn(
            f"tile_{axis}",
            explode(sequence(first, last)) if self._along(axis)[0] else first,
        )

    def apply(
        self,
        tiles: DataFrame,
        kernel: "Kernel",
        schema: str,
        keep: Sequence[str] = ("volume_id",),
    ) -> DataFrame:
        """Run `kernel` on each tile. It yields the columns of `schema`; those in `keep` are copied from the tile."""
        return map_rows(tiles, lambda row: kernel(Tile(self, row)), schema, keep)

    def _along(self, axis: str) -> tuple[int, int, int]:
        axis_index = "xyz".index(axis)
        return self.halo[axis_index], self.edge[axis_index], self.lead[axis_index]

    def _reach(self, axis: str) -> Column:
        return when(col("is_centre"), 0).otherwise(self._along(axis)[0])

    def _tiles_seeing(
        self, axis: str, first: Column, last: Column
    ) -> tuple[Column, Column]:
        """Return the indices of the first and last tile that a coordinate range is assigned to."""
        (_, edge, lead), radius = self._along(axis), self._reach(axis)
        bounds = first.cast("long") + lead - radius, last.cast("long") + lead + radius
        return tuple(shiftright(bound, edge.bit_length() - 1) for bound in bounds)

    def _spans(self, axis: str) -> Column:
        """Return each `tile` along one axis of a plane, with the `first` and `last` coordinate assigned to it."""
        (_, edge, lead), radius, max_coord = (
            self._along(axis),
            self._reach(axis),
            col(f"{axis}_dim") - 1,
        )

        def build_span(tile: Column) -> Column:
            first = greatest(tile * edge - lead - radius, lit(0)).cast("int")
            last = least((tile + 1) * edge - lead + radius - 1, max_coord).cast("int")
            return struct(tile.alias("tile"), first.alias("first"), last.alias("last"))

        return transform(
            sequence(*self._tiles_seeing(axis, lit(0), max_coord)), build_span
        )


def gather(
    placed: DataFrame, layers: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Group patches into one row per tile, collecting a list of those that match each condition in `layers`."""
    num_partitions = task_count(placed.sparkSession)
    shift = _BLOCK_SHIFT if num_partitions >= _MANY_TASKS else 0
    block_columns = {
        f"block_{axis}": shiftright(f"tile_{axis}", shift) for axis in "xy"
    }
    return (
        placed.withColumns(block_columns)
        .repartition(num_partitions, "volume_id", *block_columns, "tile_z")
        .groupBy(*TILE_KEY, *block_columns, *keep)
        .agg(
            *(
                collect_list(when(condition, col("patch"))).alias(name)
                for name, condition in layers.items()
            )
        )
        .drop(*block_columns)
    )


def map_rows(
    tiles: DataFrame,
    function: Callable[[pa.StructScalar], Iterable[Columns]],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `function` to each raw tile row. Unlike with `Tiling.apply`, it must unpack the layers itself."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                for columns in function(row):
                    num_rows = len(next(iter(columns.values())))
                    yield pa.record_batch(
                        {name: pa.repeat(row[name], num_rows) for name in keep}
                        | columns
                    )

    return map_batches(
        tiles, process_batches, f"{tiles.select(*keep).schema.toDDL()}, {schema}"
    )


class Tile:
    """An in-memory tile, stored as dense arrays indexed [x, y, z] and cropped to the data's bounding box.

    A cell is addressed by its flat index into the arrays. The data is padded with an empty margin, so adding
    the `steps` of any of the tiling's offsets to the index of an occupied cell stays in bounds.

    Attributes:
        values: each cell's value, or 0 if missing.
        present: a mask of the cells that have a value.
        centres: the flat indices of the tile's centres, in ascending order.
        tags: the input value of each centre row.
        margin: the padding along each axis, the smaller of the halo and the extent of the data.
    """

    def __init__(
        self, tiling: Tiling, row: Mapping[str, pa.Scalar], layer: str = "cells"
    ):
        self._halo = np.array(tiling.halo)
        self._edge = np.array(tiling.edge)
        self._core = (
            np.array([row[name].as_py() for name in TILE_KEY[1:]]) * self._edge
            - tiling.lead
        )
        cell_positions, cell_values = patches.unpack_patches(row[layer])
        centre_positions, tags = patches.unpack_patches(row["centres"])

        occupied = np.hstack([cell_positions, centre_positions])
        extent = np.ptp(occupied, axis=1) + 1
        self.margin = np.minimum(self._halo, extent)
        self._origin, shape = (
            occupied.min(axis=1) - self.margin,
            extent + 2 * self.margin,
        )
        self._strides = np.array([shape[1] * shape[2], shape[2], 1])
        cells, centres = np.split(
            self._strides @ (occupied - self._origin[:, None]), [len(cell_values)]
        )

        self.values = np.zeros(shape, np.int32)
        self.present = np.zeros(shape, bool)
        self.values.ravel()[cells] = cell_values
        self.present.ravel()[cells] = True
        order = np.argsort(centres)
        self.centres = centres[order]
        self.tags = tags[order]

    def steps(self, offsets: Sequence[Offset] | np.ndarray) -> np.ndarray:
        """Convert (x, y, z) offsets to flat index offsets, clipped so that they never point beyond the margin."""
        return np.clip(offsets, -self.margin, self.margin) @ self._strides

    def imaged_centres(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat indices and tags of the centres whose own cell has a value."""
        has_value = self.present.take(self.centres)
        return self.centres[has_value], self.tags[has_value]

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Convert flat indices to volume coordinates, one row per axis."""
        return (
            np.array(np.unravel_index(indices, self.values.shape))
            + self._origin[:, None]
        )

    def coordinates(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return `positions` as the columns x, y and z."""
        return dict(zip("xyz", self.positions(indices).astype(np.int32)))

    def in_core(self, indices: np.ndarray) -> np.ndarray:
        """Return a mask of the flat indices in this tile's core. Each cell is in exactly one core."""
        return self._within(indices, self._core, self._core + self._edge)

    def in_overlap(self, indices: np.ndarray) -> np.ndarray:
        """Return a mask of the flat indices that another tile also covers."""
        return ~self._within(
            indices, self._core + self._halo, self._core + self._edge - self._halo
        )

    def _within(
        self, indices: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        positions = self.positions(indices)
        return ((positions >= start[:, None]) & (positions < stop[:, None])).all(axis=0)


Kernel = Callable[[Tile], Iterable[Columns]]
