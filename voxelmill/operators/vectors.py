"""Extract neighbourhood vectors from tiles."""

from collections.abc import Iterator, Sequence
from enum import Enum, auto

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voxelmill.functions.frames import Frame
from voxelmill.functions.orientations import ORIENTATIONS, IDENTITY_VARIANT
from voxelmill.operators.tiles import Columns, Tile, Tiling

# Bounds task memory regardless of frame size; larger tiles are emitted in several batches.
CELLS_PER_BATCH = 1 << 19


class EdgeMode(Enum):
    """How to handle frame cells that are missing or outside the image."""

    OMIT = auto()
    """Omit those cells, producing a shorter vector."""
    FILL = auto()
    """Fill those cells with the centre's value, or 0 if it is missing, so every vector has full width."""
    SKIP = auto()
    """Emit no row for that centre."""


def read_vectors(
    tiling: Tiling,
    tiles: DataFrame,
    frame: Frame,
    variants: Sequence[str] = (IDENTITY_VARIANT,),
    *,
    edges: EdgeMode = EdgeMode.OMIT,
    every_cell: bool = False,
    keep: Sequence[str] = ("volume_id",),
) -> DataFrame:
    """Return one row per centre and variant, with the frame's cell values in that orientation as `neighbours`.

    `view` is the index into `variants`, `tag` the input value of the centre row, and `value` the cell value at the
    centre itself, or null if missing. With `every_cell`, all cells are centres and `tag` can be null.

    The lookup runs in NumPy: array lambdas are interpreted cell by cell, and unrolled lookups exceed the
    JVM's compilation limits once a frame has more than a few dozen cells.
    """
    transforms = np.array([ORIENTATIONS[variant].to_source for variant in variants])

    def extract_vectors(tile: Tile) -> Iterator[Columns]:
        indices, tags = _all_cells(tile) if every_cell else (tile.centres, tile.tags)
        centre_values = pa.array(
            tile.values.take(indices), mask=~tile.present.take(indices)
        )
        centres = pa.record_batch(
            {**tile.coordinates(indices), "value": centre_values, "tag": tags}
        )
        # Offsets beyond the extent of the tile's data only need to be read in FILL mode.
        read_frame = (
            frame
            if edges is EdgeMode.FILL
            else frame.within((np.abs(transforms) @ tile.margin).max(axis=0))
        )
        flat_offsets = tile.steps(read_frame.offset_array @ transforms)
        centres_per_batch = max(1, CELLS_PER_BATCH // flat_offsets.size)
        for start in range(0, len(indices), centres_per_batch):
            batch = indices[start : start + centres_per_batch]
            frame_indices = (flat_offsets[:, None, :] + batch[:, None]).reshape(
                -1, flat_offsets.shape[1]
            )
            row_indices, vectors = gather_vectors(tile, frame_indices, edges)
            variant_indices, centre_rows = np.divmod(row_indices, len(batch))
            columns = dict(
                zip(centres.schema.names, centres.take(start + centre_rows).columns)
            )
            yield {
                **columns,
                "view": variant_indices.astype(np.int32),
                "neighbours": vectors,
            }

    schema = (
        "x int, y int, z int, value int, tag bigint, view int, neighbours array<int>"
    )
    return tiling.apply(tiles, extract_vectors, schema, keep)


def _all_cells(tile: Tile) -> tuple[np.ndarray, pa.Array]:
    """Return the flat indices of all populated cells in the tile's core, and their tags (null if untagged)."""
    indices = np.flatnonzero(tile.present)
    indices = indices[tile.in_core(indices)]
    tags = np.zeros(tile.present.size, np.int64)
    has_tag = np.zeros(tile.present.size, bool)
    tags[tile.centres], has_tag[tile.centres] = tile.tags, True
    return indices, pa.array(tags[indices], mask=~has_tag[indices])


def gather_vectors(
    tile: Tile, frame_indices: np.ndarray, edges: EdgeMode
) -> tuple[np.ndarray, pa.ListArray]:
    """Look up a matrix of flat indices, and return the indices of the retained rows and their vectors."""
    values = tile.values.take(frame_indices)
    present = tile.present.take(frame_indices)
    lengths = present.sum(axis=1, dtype=np.int32)
    width = frame_indices.shape[1]
    row_indices = np.arange(len(frame_indices))
    if edges is EdgeMode.OMIT:
        return row_indices, pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()), values[present]
        )
    if edges is EdgeMode.SKIP:
        row_indices = row_indices[lengths == width]
        values = values[row_indices]
    else:
        values = np.where(present, values, values[:, -1:])
    return row_indices, pa.ListArray.from_arrays(
        np.arange(len(row_indices) + 1) * width, values.ravel()
    )
