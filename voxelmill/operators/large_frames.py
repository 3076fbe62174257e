"""Build vectors for frames that are large along all three axes, using fixed-size tiles.

A tile with a halo must hold a whole frame around each of its centres, so it grows cubically with the frame size.
This module uses tiles without a halo. Every tile with centres is joined to each tile that their frames overlap, and
each centre's piece is extracted from the pair. The pieces are then grouped by centre. A task holds only two tiles or
one centre's cells, but these are shuffled, so tiles with a halo are faster as long as they fit in memory.

No orientation changes z, so reorienting a vector only reorders its runs along z. The cells are therefore shuffled
once for all eight orientations.
"""

import functools
import math
import operator
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from voxelmill.functions.frames import Frame, Offset
from voxelmill.functions.orientations import (
    ORIENTATIONS,
    IDENTITY_VARIANT,
    flip_axes,
    orientation_array,
    swap_axes,
)
from voxelmill.operators import patches
from voxelmill.operators.catalogue import join_by_volume
from voxelmill.operators.tiles import TILE_KEY, Columns, Tiling, map_rows
from voxelmill.operators.vectors import CELLS_PER_BATCH, EdgeMode
from voxelmill.schema import VOXEL_KEY
from voxelmill.session import materialize, task_count

# z is the fastest-varying axis of a vector, so deep tiles produce fewer, longer runs.
PIECE_EDGE = (16, 16, 64)

# A run is a contiguous sequence of cells along z, with its first cell's offset from the centre. Sorting a centre's runs
# puts them in vector order.
_RUN_TYPE = "struct<dx: int, dy: int, dz: int, cells: array<int>>"
_PIECE_FIELDS = f"x int, y int, z int, value int, runs array<{_RUN_TYPE}>"


def plain_tiling(edge: Offset = PIECE_EDGE) -> Tiling:
    """Return a tiling without a halo."""
    return Tiling.reaching([(0, 0, 0)], edge)


def assemble_vectors(
    tiling: Tiling,
    tiles: DataFrame,
    frame: Frame,
    variants: Sequence[str] = (IDENTITY_VARIANT,),
    *,
    edges: EdgeMode = EdgeMode.OMIT,
    every_cell: bool = False,
    keep: Sequence[str] = ("volume_id",),
) -> DataFrame:
    """Return the same rows as `read_vectors` for a frame of any size, using tiles without a halo.

    Centres at the same position share their pieces, regardless of how many tags they have.
    """
    num_partitions = task_count(tiles.sparkSession)
    transposed = Frame(frame.sy, frame.sx, frame.sz)
    frames = list(
        dict.fromkeys(
            transposed if ORIENTATIONS[variant].swaps else frame for variant in variants
        )
    )
    stored = materialize(tiles, "plain-tiles")
    pairs = tile_pairs(
        tiling,
        stored.withColumn("centres", col("cells" if every_cell else "centres")),
        frames,
    )
    repartitioned = pairs.repartition(num_partitions, "home", *TILE_KEY)
    pieces = map_rows(
        repartitioned, lambda pair: _cut_pieces(pair, frames), _PIECE_FIELDS, keep
    )
    tags = map_rows(
        stored.select(*keep, "centres"),
        _tagged_centres,
        "x int, y int, z int, tag bigint",
        keep,
    )
    aggs = {
        "value": F.max("value"),
        "tags": collect_list("tag"),
        "runs": flatten(collect_list("runs")),
    }
    centres = (
        pieces.unionByName(tags, allowMissingColumns=True)
        .repartition(num_partitions, *VOXEL_KEY)
        .groupBy(*keep, *"xyz")
        .agg(*(column.alias(name) for name, column in aggs.items()))
    )
    if every_cell:
        centres = centres.dropna(subset="value")

    views = centres.select(
        "*", posexplode(orientation_array(variants)).alias("view", "orientation")
    )
    runs = (
        col("runs")
        if list(variants) == [IDENTITY_VARIANT]
        else _oriented_runs(col("orientation"), frame)
    )
    vectors = views.withColumn("runs", sort_array(runs)).withColumn(
        "neighbours", _assemble_vector(frame, edges)
    )
    if edges is EdgeMode.SKIP:
        vectors = vectors.where(size("neighbours") == float(frame.cell_count))
    return vectors.withColumn("tag", explode_outer("tags")).drop(
        "tags", "runs", "orientation"
    )


def tile_pairs(tiling: Tiling, tiles: DataFrame, frames: Sequence[Frame]) -> DataFrame:
    """Join the `centres` of each `home` tile to the `cells` of every tile within range of any of `frames`.

    The range is clipped to the volume's outermost tiles, so a frame far larger than the volume adds no cost.
    """
    axes = TILE_KEY[1:]
    tile_radii = [
        [math.ceil(radius / edge) for radius, edge in zip(frame.radii, tiling.edge)]
        for frame in frames
    ]
    extents = tiles.groupBy("volume_id").agg(
        *(array(F.min(axis), F.max(axis)).alias(f"{axis}s") for axis in axes)
    )
    centres = tiles.where(size("centres") > 0).select(
        *TILE_KEY, struct(*axes).alias("home"), "centres"
    )
    candidates = join_by_volume(centres, extents, spread_by="home")
    for axis, max_radius in zip(axes, map(max, zip(*tile_radii))):
        bounds = col(f"{axis}s")
        tile_range = sequence(
            greatest(col(axis) - max_radius, bounds[0]),
            least(col(axis) + max_radius, bounds[1]),
        )
        candidates = candidates.withColumn(axis, explode(tile_range))
    dx, dy = (F.abs(col(axis) - col("home")[axis]) for axis in axes[:2])
    candidates = candidates.where(
        functools.reduce(
            operator.or_, ((dx <= x) & (dy <= y) for x, y, _ in tile_radii)
        )
    )
    cells = tiles.where(size("cells") > 0).drop("centres")
    return candidates.join(cells.hint("merge"), list(TILE_KEY)).select(
        *cells.columns, "home", "centres"
    )


def _oriented_runs(orientation: Column, frame: Frame) -> Column:
    """Apply `orientation` to each run's offsets and keep the runs that lie within the frame."""

    def orient_run(run: Column) -> Column:
        dx, dy = swap_axes(
            orientation, *flip_axes(orientation, run["dx"], run["dy"], lit(0), lit(0))
        )
        return struct(
            dx.alias("dx"),
            dy.alias("dy"),
            run["dz"].alias("dz"),
            run["cells"].alias("cells"),
        )

    rx, ry, _ = frame.radii
    return F.filter(
        transform("runs", orient_run),
        lambda run: (F.abs(run["dx"]) <= rx) & (F.abs(run["dy"]) <= ry),
    )


def _assemble_vector(frame: Frame, edges: EdgeMode) -> Column:
    """Concatenate the cells of the sorted `runs`, followed by the centre's `value`."""
    if edges is not EdgeMode.FILL:
        return concat(flatten("runs.cells"), array_compact(array("value")))
    rx, ry, rz = frame.radii

    def start_index(run: Column) -> Column:
        index = (
            ((run["dx"] + rx) * (2 * ry + 1) + run["dy"] + ry) * (2 * rz + 1)
            + run["dz"]
            + rz
        )
        return index - (index > frame.cell_count // 2).cast("int")

    # The gap after the last run includes the slot for the centre's value.
    gap_starts = array_prepend(
        transform("runs", lambda run: start_index(run) + size(run["cells"])), 0
    )
    gap_ends = array_append(transform("runs", start_index), frame.cell_count)
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: array_repeat(zeroifnull("value"), end - start),
    )
    return flatten(
        zip_with(
            gaps, "runs.cells", lambda gap, cells: coalesce(concat(gap, cells), gap)
        )
    )


def _tagged_centres(tile: pa.StructScalar) -> Iterator[Columns]:
    positions, tags = patches.unpack_patches(tile["centres"])
    if len(tags):
        yield {**dict(zip("xyz", positions.astype(np.int32))), "tag": tags}


def _extract_z_runs(cells: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a tile into contiguous runs along z. Return their start positions, offsets into the values, and values."""
    positions, values = patches.unpack_patches(cells)
    order = np.lexsort(positions[::-1])
    starts = np.flatnonzero(
        np.append(True, (np.diff(positions[:, order]) != [[0], [0], [1]]).any(axis=0))
    )
    return (
        positions[:, order[starts]],
        np.append(starts, len(order)),
        values[order].astype(np.int32),
    )


def _cut_pieces(pair: pa.StructScalar, frames: Sequence[Frame]) -> Iterator[Columns]:
    """For each centre whose frames overlap the tile, yield its `value` and its `runs`, which exclude the centre."""
    run_origins, run_bounds, values = _extract_z_runs(pair["cells"])
    centres = np.unique(patches.unpack_patches(pair["centres"])[0], axis=1)
    radii = [frame.radii for frame in frames]
    cell_count = sum(frame.cell_count for frame in frames)
    run_lengths, (_, _, rz) = np.diff(run_bounds), radii[0]

    batch_size = max(
        1, CELLS_PER_BATCH // max(len(run_lengths), min(len(values), cell_count))
    )
    for batch_start in range(0, centres.shape[1], batch_size):
        batch = centres[:, batch_start : batch_start + batch_size]
        dx, dy, dz = offsets = run_origins[:, None, :] - batch[:, :, None]
        in_xy_range = np.any(
            [(np.abs(dx) <= rx) & (np.abs(dy) <= ry) for rx, ry, _ in radii], axis=0
        )
        centre_idx, run_idx = (
            in_xy_range & (dz <= rz) & (dz + run_lengths > -rz)
        ).nonzero()
        if len(centre_idx) == 0:
            continue
        dx, dy, dz = offsets[:, centre_idx, run_idx]
        # `base_idx` is the index into `values` that a run would have at its centre's z coordinate.
        start, end, base_idx = (
            np.maximum(dz, -rz),
            np.minimum(dz + run_lengths[run_idx], rz + 1),
            run_bounds[run_idx] - dz,
        )

        # Split the run containing a centre into the centre's value, one run above it and one below.
        (split_idx,) = ((dx == 0) & (dy == 0) & (start <= 0) & (end > 0)).nonzero()
        centre_values = np.ma.masked_all(batch.shape[1], np.int32)
        centre_values[centre_idx[split_idx]] = values[base_idx[split_idx]]
        start = np.insert(start, split_idx + 1, 1)
        end = np.insert(end, split_idx, 0)
        centre_idx, dx, dy, base_idx = (
            np.insert(arr, split_idx, arr[split_idx])
            for arr in (centre_idx, dx, dy, base_idx)
        )

        end_offsets = np.cumsum(end - start)
        value_idx = np.repeat(base_idx + end - end_offsets, end - start) + np.arange(
            end_offsets[-1]
        )
        cells = pa.ListArray.from_arrays(np.append(0, end_offsets), values[value_idx])
        runs = pa.StructArray.from_arrays(
            [*np.array([dx, dy, start], np.int32), cells], ["dx", "dy", "dz", "cells"]
        )
        matched_centres, first_runs = np.unique(centre_idx, return_index=True)
        yield {
            **dict(zip("xyz", batch[:, matched_centres].astype(np.int32))),
            "value": pa.array(centre_values[matched_centres]),
            "runs": pa.ListArray.from_arrays(np.append(first_runs, len(runs)), runs),
        }
