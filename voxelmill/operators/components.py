"""Connected components of voxels.

Each tile first finds its local components, called pieces. Pieces that share a voxel in the overlap of two tiles
are linked, and only that much smaller graph of links is then resolved across the cluster.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from voxelmill.functions.frames import CUBE, Offset
from voxelmill.operators.tiles import Columns, Tile, Tiling
from voxelmill.schema import VOXEL_KEY
from voxelmill.session import cleanup_intermediate_tables, materialize

FULL_CONNECTIVITY = [offset for offset in CUBE.offsets if any(offset)]
FACE_CONNECTIVITY = [
    offset for offset in FULL_CONNECTIVITY if sum(map(abs, offset)) == 1
]

# Larger than the tiles used for vectors: fewer boundaries mean fewer cross-tile links to resolve.
REGION_EDGE = (64, 64, 64)

# Maximum number of links a volume can have and still be resolved in a single task.
LINKS_PER_TASK = 500_000


def find_components(
    voxels: DataFrame,
    connectivity: Sequence[Offset] = FULL_CONNECTIVITY,
    *,
    tile_edge: Offset = REGION_EDGE,
    links_per_task: int = LINKS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Find the connected components of (volume_id, x, y, z, value) rows under the given `connectivity`.

    Returns the voxels with their `piece`, and a (volume_id, piece, component) mapping of the pieces that cross
    a tile boundary, for `with_component`. A component can hold most of the voxels, but a piece is never larger
    than a tile, so join voxels by piece to avoid skew. Both ids are only unique within their volume.
    """
    forward_offsets = [offset for offset in connectivity if offset > (0, 0, 0)]

    def kernel(tile: Tile) -> Iterator[Columns]:
        indices = np.flatnonzero(tile.present)
        neighbours = indices[:, None] + tile.steps(forward_offsets)
        is_connected = tile.present.take(neighbours)
        node_ids = tile.present.cumsum() - 1
        roots = _find_component_roots(
            len(indices), is_connected.nonzero()[0], node_ids[neighbours[is_connected]]
        )
        coordinates = tile.coordinates(indices)
        yield {
            **coordinates,
            "value": tile.values.take(indices),
            "piece": pa.record_batch(coordinates).take(roots).to_struct_array(),
            "in_core": tile.in_core(indices),
            "in_overlap": tile.in_overlap(indices),
        }

    tiling = Tiling.reaching(connectivity, tile_edge)
    tiles = tiling.cut(voxels.withColumn("is_centre", lit(False)))
    schema = "x int, y int, z int, value int, piece struct<x: int, y: int, z: int>, in_core boolean, in_overlap boolean"
    piece_voxels = materialize(tiling.apply(tiles, kernel, schema), "pieces")

    # A voxel appears in at most eight tiles. Linking its smallest piece id to the others connects them all.
    links = (
        piece_voxels.where("in_overlap")
        .groupBy(*VOXEL_KEY)
        .agg(collect_set("piece").alias("pieces"))
        .select(
            "volume_id", array_min("pieces").alias("a"), explode("pieces").alias("b")
        )
    )
    with cleanup_intermediate_tables(voxels.sparkSession):
        component_map = _resolve_links(_deduplicate_links(links), links_per_task)
    return piece_voxels.where("in_core").drop("in_core", "in_overlap"), component_map


def with_component(pieces: DataFrame, component_map: DataFrame) -> DataFrame:
    """Add the `component` of each row's piece. A piece missing from `component_map` is its own component."""
    return _remap_pieces(
        pieces.withColumn("component", col("piece")), "component", component_map
    )


def _remap_pieces(df: DataFrame, column: str, component_map: DataFrame) -> DataFrame:
    """Replace the piece in `column` with the one it was merged into, if any."""
    lookup = component_map.select(
        "volume_id", col("piece").alias(column), col("component").alias("merged_into")
    )
    joined = df.join(lookup, ["volume_id", column], "left")
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    canonical = links.select(
        "volume_id", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical.where(col("a") != col("b")).distinct(), "links")


def _resolve_links(links: DataFrame, links_per_task: int, level: int = 0) -> DataFrame:
    """Map every linked piece to a representative piece of its component.

    While a volume has too many links for one task, each piece merges into the member of its neighbourhood
    with the smallest hash. That shrinks any graph by a constant factor on average, so the number of levels
    is logarithmic even for one long fibre (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    if (
        links.groupBy("volume_id")
        .count()
        .where(col("count") > links_per_task)
        .isEmpty()
    ):
        schema = links.toDF("volume_id", "piece", "component").schema
        return materialize(
            links.groupBy("volume_id").applyInArrow(_resolve_in_task, schema),
            "components",
        )

    endpoint = explode(array("a", "b"))
    candidates = links.withColumn("piece", endpoint).withColumn("candidate", endpoint)
    representative = min_by("candidate", xxhash64("candidate", lit(level)))
    merges = materialize(
        candidates.groupBy("volume_id", "piece").agg(representative.alias("component")),
        "merges",
    )
    remaining = _deduplicate_links(
        _remap_pieces(_remap_pieces(links, "a", merges), "b", merges)
    )
    return materialize(
        _remap_pieces(
            merges, "component", _resolve_links(remaining, links_per_task, level + 1)
        ),
        "components",
    )


def _resolve_in_task(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(links["a"].chunks + links["b"].chunks)
    coordinates = np.column_stack([axis.to_numpy() for axis in endpoints.flatten()])
    _, first_indices, node_ids = np.unique(
        coordinates, axis=0, return_index=True, return_inverse=True
    )
    pieces = endpoints.take(first_indices)
    roots = _find_component_roots(len(pieces), *node_ids.reshape(2, -1))
    volume_id = pa.repeat(links["volume_id"][0], len(pieces))
    return pa.table(
        {"volume_id": volume_id, "piece": pieces, "component": pieces.take(roots)}
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, given the undirected edges (src[i], dst[i])."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots
