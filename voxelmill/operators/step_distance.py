"""Compute shortest paths from the traced centre line through the voxels that are present.

Each tile computes its shortest paths locally and sends improved border step counts to the tiles that share those
voxels. Only tiles that receive an update are searched again. Each iteration therefore reads and writes only the
tiles adjacent to the latest changes, and the iteration count depends on the number of tile borders the longest
path crosses rather than on its length.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, struct

from voxelmill.functions.frames import Offset
from voxelmill.operators.components import REGION_EDGE, FULL_CONNECTIVITY
from voxelmill.operators.patches import PATCH_TYPE
from voxelmill.operators.tiles import TILE_KEY, Columns, Tile, Tiling
from voxelmill.operators.voxels import in_channel
from voxelmill.schema import DIST, VOXEL_KEY
from voxelmill.session import fresh_folder, task_count
from voxelmill.sinks.load_table import LoadTable

_UNREACHED = np.iinfo(np.int32).max


def trace_step_distance(
    voxels: DataFrame, *, tile_edge: Offset = REGION_EDGE
) -> DataFrame:
    """Return each distance voxel with `step_count`, the shortest path length through adjacent voxels to distance 0.

    The count is null if gaps make the voxel unreachable from the traced centre line.
    """
    spark = voxels.sparkSession
    tiling = Tiling.reaching(FULL_CONNECTIVITY, tile_edge)

    def create_scratch_table(table_name: str, columns_ddl: str) -> LoadTable:
        schema = ", ".join([*(f"{name} bigint" for name in TILE_KEY), columns_ddl])
        return LoadTable(
            spark,
            fresh_folder(spark, f"scratch/{table_name}"),
            schema,
            locality=TILE_KEY,
        )

    tiles = create_scratch_table("distance-tiles", f"cells array<{PATCH_TYPE}>")
    border_updates = create_scratch_table(
        "border-posts", f"patch {PATCH_TYPE}, from_neighbour boolean"
    )

    def search_tiles(tile_keys: DataFrame | None, borders_only: bool) -> DataFrame:
        updates = (
            border_updates.history(tile_keys)
            .groupBy(*TILE_KEY)
            .agg(collect_list("patch").alias("centres"))
        )
        joined = (
            tiles.history(tile_keys)
            .repartition(task_count(spark), *TILE_KEY)
            .join(updates, list(TILE_KEY), "left")
        )
        kernel = functools.partial(_search_tile, borders_only=borders_only)
        schema = "x int, y int, z int, distance int, step_count int"
        return tiling.apply(
            joined.withColumn("centres", coalesce("centres", array())),
            kernel,
            schema,
            TILE_KEY,
        )

    tiles.commit(
        1,
        tiling.cut(voxels.where(in_channel(DIST)).withColumn("is_centre", lit(False))),
    )
    active_tiles = None
    for iteration in itertools.count(1):
        border_updates.commit(
            iteration,
            _route_updates_to_tiles(
                tiling, search_tiles(active_tiles, borders_only=True)
            ),
        )
        active_tiles = (
            border_updates.rows_of(iteration)
            .where("from_neighbour")
            .select(*TILE_KEY)
            .distinct()
        )
        if active_tiles.isEmpty():
            return search_tiles(None, borders_only=False).select(
                *VOXEL_KEY, "distance", "step_count"
            )


def _route_updates_to_tiles(tiling: Tiling, updates: DataFrame) -> DataFrame:
    """Pack updated step counts into patches for every tile that contains their voxels, including the sender."""
    tile_id = struct(*TILE_KEY[1:])
    counts = updates.select(
        *VOXEL_KEY,
        col("step_count").alias("value"),
        lit(False).alias("is_centre"),
        tile_id.alias("sender"),
    )
    routed_patches = tiling.assign(tiling.pack_patches(counts, keep=["sender"]), "z")
    return routed_patches.withColumn("from_neighbour", col("sender") != tile_id)


def _search_tile(tile: Tile, borders_only: bool) -> Iterator[Columns]:
    """Yield step counts for the tile's core or, with `borders_only`, border counts lower than all previous updates."""
    present_indices = np.flatnonzero(tile.present)
    output_indices = present_indices[
        (
            tile.in_overlap(present_indices)
            if borders_only
            else tile.in_core(present_indices)
        )
    ]
    if len(output_indices) == 0:
        return
    # Missing cells are set to -1, which no path can improve on, so the search never visits them.
    counts = np.where(tile.present.ravel(), np.int32(_UNREACHED), np.int32(-1))
    np.minimum.at(counts, tile.centres, tile.tags.astype(np.int32))
    previous_counts = counts[output_indices]
    counts[present_indices[tile.values.take(present_indices) == 0]] = 0
    frontier = present_indices[counts[present_indices] < _UNREACHED]
    offsets = tile.steps(FULL_CONNECTIVITY)
    while len(frontier):
        neighbours = frontier[:, None] + offsets
        candidate_counts = np.broadcast_to(counts[frontier, None] + 1, neighbours.shape)
        is_shorter = candidate_counts < counts[neighbours]
        np.minimum.at(counts, neighbours[is_shorter], candidate_counts[is_shorter])
        frontier = np.unique(neighbours[is_shorter])
    if borders_only:
        output_indices = output_indices[counts[output_indices] < previous_counts]
    step_count = pa.array(
        counts[output_indices], mask=counts[output_indices] == _UNREACHED
    )
    yield {
        **tile.coordinates(output_indices),
        "distance": tile.values.take(output_indices),
        "step_count": step_count,
    }
