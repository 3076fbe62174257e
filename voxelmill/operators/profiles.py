"""Build samples with long-range context: the brightness profile along each axis through a voxel."""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from voxelmill.functions.frames import Frame, Offset
from voxelmill.functions.labels import distance_to_label
from voxelmill.operators.catalogue import broadcast_if_small
from voxelmill.operators.samples import plane_patches
from voxelmill.operators.tiles import (
    DEFAULT_EDGE,
    Columns,
    Tile,
    Tiling,
    gather,
    map_rows,
)
from voxelmill.operators.vectors import CELLS_PER_BATCH, EdgeMode, gather_vectors
from voxelmill.operators.voxels import in_channel
from voxelmill.schema import DIST, IMAGE, VOXEL_KEY

# Tile size scales with profile length, so a cell is replicated to at most this many tiles in each direction.
_TILES_EACH_WAY = 4


def axis_profiles(
    planes: DataFrame, lengths: Frame, *, tile_edge: Offset = DEFAULT_EDGE
) -> DataFrame:
    """Return each labelled voxel with its `along_x`, `along_y` and `along_z` profiles, sized by `lengths`.

    A full 3-D frame of that size would be far too large for a tile. Instead, each tile core gets one halo per
    axis and all three profiles are extracted in the same task, so the vectors are never shuffled.
    """
    min_edges = (
        max(side, radius // _TILES_EACH_WAY)
        for side, radius in zip(tile_edge, lengths.radii)
    )
    edge = tuple(1 << (side - 1).bit_length() for side in min_edges)
    frames = {
        "along_x": Frame(lengths.sx, 1, 1),
        "along_y": Frame(1, lengths.sy, 1),
        "along_z": Frame(1, 1, lengths.sz),
    }
    tilings = {
        name: Tiling(frame.radii, edge, aligned=True) for name, frame in frames.items()
    }
    # A halo can extend far beyond a small volume, so only replicate cells to tiles that can contain a centre.
    within_x, within_y = (
        (col(f"tile_{axis}") * side).between(0, col(f"{axis}_dim") - 1)
        for axis, side in zip("xy", edge)
    )
    distance_planes = tilings["along_z"].assign(
        planes.where(in_channel(DIST)).withColumn("is_centre", lit(True)), "z"
    )
    traced_slabs = broadcast_if_small(
        distance_planes.select("volume_id", "tile_z").distinct()
    )

    def build_layer(name: str) -> DataFrame:
        # All three tilings share the same cores, so only one layer needs to include the centres.
        patches = plane_patches(
            tilings[name],
            planes if name == "along_z" else planes.where(in_channel(IMAGE)),
        )
        assigned = (
            tilings[name]
            .assign(patches.where(within_x & within_y), "z")
            .withColumn("layer", lit(name))
        )
        return (
            assigned.join(traced_slabs, traced_slabs.columns, "left_semi")
            if name == "along_z"
            else assigned
        )

    def extract_profiles(row: pa.StructScalar) -> Iterator[Columns]:
        tiles = {name: Tile(tiling, row, name) for name, tiling in tilings.items()}
        offsets = {
            name: tile.steps(frames[name].within(tile.margin).offset_array)
            for name, tile in tiles.items()
        }
        centres = {name: tile.imaged_centres()[0] for name, tile in tiles.items()}
        z_tile = tiles["along_z"]
        centre_indices, distances = z_tile.imaged_centres()
        batch_size = max(1, CELLS_PER_BATCH // sum(map(len, offsets.values())))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(centre_indices), batch_size)
        ):
            cell_indices = {
                name: centres[name][batch, None] + offsets[name] for name in frames
            }
            yield {
                **z_tile.coordinates(centre_indices[batch]),
                "brightness": z_tile.values.take(centre_indices[batch]),
                "distance": distances[batch],
                **{
                    name: gather_vectors(
                        tiles[name], cell_indices[name], EdgeMode.OMIT
                    )[1]
                    for name in frames
                },
            }

    is_centre = col("is_centre")
    layer_filters = {name: ~is_centre & (col("layer") == name) for name in frames} | {
        "centres": is_centre
    }
    tile_rows = gather(
        functools.reduce(DataFrame.unionByName, map(build_layer, frames)), layer_filters
    ).where(size("centres") > 0)
    schema = "x int, y int, z int, brightness int, distance bigint, " + ", ".join(
        f"{n} array<int>" for n in frames
    )
    profiles = map_rows(tile_rows, extract_profiles, schema, ["volume_id"])
    return profiles.select(
        *VOXEL_KEY,
        "brightness",
        distance_to_label(col("distance")).alias("label"),
        *frames,
    )
