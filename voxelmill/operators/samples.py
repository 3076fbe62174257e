"""Build training samples: a voxel's brightness, label and neighbourhood vector, in any orientation."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from voxelmill.functions.batches import map_batches
from voxelmill.functions.frames import Frame, Offset
from voxelmill.functions.labels import (
    is_labelled,
    distances_to_labels,
    distance_to_label,
)
from voxelmill.functions.orientations import (
    IDENTITY_VARIANT,
    VARIANTS,
    flip_arrays,
    orientation_batch,
    swap_arrays,
)
from voxelmill.functions.values import Mode, read_byte
from voxelmill.operators.catalogue import with_shape
from voxelmill.operators.large_frames import PIECE_EDGE, assemble_vectors, plain_tiling
from voxelmill.operators.tiles import DEFAULT_EDGE, Tiling
from voxelmill.operators.vectors import EdgeMode, read_vectors
from voxelmill.operators.voxels import in_channel
from voxelmill.schema import (
    DIST,
    IMAGE,
    ORIENTED_SAMPLE_SCHEMA,
    SHAPE_COLUMNS,
    VOXEL_KEY,
)
from voxelmill.session import cached

# A tile is unpacked into several 64-bit arrays, so a tile of this size uses a few hundred MB of task memory.
MAX_TILE_CELLS = 1 << 23


def labelled_centres(voxels: DataFrame) -> DataFrame:
    """Prepare voxels for `Tiling.cut`, using all image voxels as cells and labelled distance voxels as centres."""
    is_centre = in_channel(DIST)
    is_cell_or_centre = in_channel(IMAGE) | (is_centre & is_labelled(col("value")))
    return voxels.where(is_cell_or_centre).withColumn("is_centre", is_centre)


def listed_tiles(tiling: Tiling, rows: DataFrame, volumes: DataFrame) -> DataFrame:
    """Tile catalogued volumes like `Tiling.cut`, joining shapes onto patches, which are far fewer than voxels."""
    return tiling.stack_patches(
        with_shape(tiling.pack_patches(rows), volumes), SHAPE_COLUMNS
    )


def plane_patches(
    tiling: Tiling, planes: DataFrame, mode: Mode = Mode.GEOMETRIC
) -> DataFrame:
    """Slice planes of stored bytes into patches, using image pixels as cells and labelled distances as centres."""

    def decode_value(raw_byte: Column) -> Column:
        value = read_byte(raw_byte, mode)
        return when(~col("is_centre") | is_labelled(value), value)

    both_channels = planes.where(col("channel").isin(IMAGE, DIST))
    return tiling.slice_planes(
        both_channels.withColumn("is_centre", in_channel(DIST)), decode_value
    )


def plane_tiles(
    tiling: Tiling, planes: DataFrame, mode: Mode = Mode.GEOMETRIC
) -> DataFrame:
    """Tile planes like `listed_tiles`, in one shuffle. Planes include their shape, so no catalogue join is needed."""
    return tiling.stack_patches(plane_patches(tiling, planes, mode), SHAPE_COLUMNS)


def frame_vectors(
    build_tiles: Callable[[Tiling], DataFrame],
    frame: Frame,
    variants: Sequence[str] = (IDENTITY_VARIANT,),
    *,
    tile_edge: Offset = DEFAULT_EDGE,
    **options,
) -> DataFrame:
    """Extract vectors from the tiles returned by `build_tiles`. Accepts the same `options` as `read_vectors`.

    Uses tiles with a halo if they fit within `MAX_TILE_CELLS`, and otherwise assembles the vectors from pieces.
    """
    is_reoriented = list(variants) != [IDENTITY_VARIANT]
    tiling = (
        tiling_for_orientations([frame], tile_edge)
        if is_reoriented
        else Tiling.reaching([frame.radii], tile_edge)
    )
    if tiling.cell_count <= MAX_TILE_CELLS:
        return read_vectors(tiling, build_tiles(tiling), frame, variants, **options)
    tiling = plain_tiling()
    return assemble_vectors(tiling, build_tiles(tiling), frame, variants, **options)


def as_samples(vectors: DataFrame) -> DataFrame:
    """Add each centre's brightness and label columns, dropping centres that have a distance but no brightness."""
    return vectors.where(col("value").isNotNull()).withColumns(
        {"brightness": col("value"), "label": distance_to_label(col("tag"))}
    )


def neighbourhoods(
    voxels: DataFrame,
    frame: Frame,
    *,
    edges: EdgeMode = EdgeMode.OMIT,
    tile_edge: Offset = DEFAULT_EDGE,
) -> DataFrame:
    """Return every image voxel with its vector for scoring. Distance and label are null for untraced voxels."""
    rows = voxels.where(col("channel").isin(IMAGE, DIST)).withColumn(
        "is_centre", in_channel(DIST)
    )
    vectors = frame_vectors(
        lambda tiling: tiling.cut(rows),
        frame,
        tile_edge=tile_edge,
        edges=edges,
        every_cell=True,
    )
    distance = col("tag").cast("int").alias("distance")
    return as_samples(vectors).select(
        *VOXEL_KEY, "brightness", distance, "label", "neighbours"
    )


def to_samples(
    voxels: DataFrame,
    frame: Frame,
    *,
    edges: EdgeMode = EdgeMode.OMIT,
    tile_edge: Offset = DEFAULT_EDGE,
) -> DataFrame:
    """Return every foreground and background voxel with its vector. Other voxels only appear as neighbours."""
    rows = labelled_centres(voxels)
    vectors = frame_vectors(
        lambda tiling: tiling.cut(rows), frame, tile_edge=tile_edge, edges=edges
    )
    return as_samples(vectors).select(*VOXEL_KEY, "brightness", "label", "neighbours")


def assembled_samples(
    voxels: DataFrame,
    frame: Frame,
    *,
    edges: EdgeMode = EdgeMode.OMIT,
    tile_edge: Offset = PIECE_EDGE,
) -> DataFrame:
    """Like `to_samples`, but assemble vectors from per-tile pieces even if a halo would fit. Suits sparse centres."""
    tiling = plain_tiling(tile_edge)
    vectors = assemble_vectors(
        tiling, tiling.cut(labelled_centres(voxels)), frame, edges=edges
    )
    return as_samples(vectors).select(*VOXEL_KEY, "brightness", "label", "neighbours")


def planes_to_samples(planes: DataFrame, frame: Frame) -> DataFrame:
    """Build the same samples as `to_samples` directly from planes of stored bytes."""
    vectors = frame_vectors(lambda tiling: plane_tiles(tiling, planes), frame)
    return as_samples(vectors).select(*VOXEL_KEY, "brightness", "label", "neighbours")


def tiling_for_orientations(
    frames: Sequence[Frame], tile_edge: Offset = DEFAULT_EDGE
) -> Tiling:
    """Return a tiling whose halo covers all of `frames` in every orientation."""
    radii = [frame.radii for frame in frames]
    return Tiling.reaching(radii + [(ry, rx, rz) for rx, ry, rz in radii], tile_edge)


def is_grouped_by_volume(frame: Frame) -> bool:
    """Return whether oriented samples of `frame` are emitted tile by tile. Assembled samples are unordered."""
    return tiling_for_orientations([frame]).cell_count <= MAX_TILE_CELLS


def oriented_vectors(
    voxels: DataFrame, frame: Frame, *, edges: EdgeMode = EdgeMode.OMIT
) -> DataFrame:
    """Return each sample's vector in all orientations, keyed by its source position. No catalogue is needed.

    The frame is reoriented instead of the volume, so all orientations share one shuffle of the voxels.
    """
    vectors = frame_vectors(
        lambda tiling: tiling.cut(labelled_centres(voxels)),
        frame,
        VARIANTS,
        edges=edges,
    )
    variants = pa.array(VARIANTS)

    def build_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sample_columns in _iter_sample_batches(batches):
            key_columns = {name: batch[name] for name in VOXEL_KEY}
            yield pa.record_batch(
                key_columns | {"variant": variants.take(batch["view"])} | sample_columns
            )

    fields = "variant string, brightness int, label string, neighbours array<int>"
    return map_batches(
        vectors, build_samples, f"{vectors.select(*VOXEL_KEY).schema.toDDL()}, {fields}"
    )


def augment_tiles(
    tiling: Tiling, tiles: DataFrame, frame: Frame, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Like `augment`, but use prebuilt tiles so callers can reuse them across several frames."""
    return _to_oriented_samples(
        read_vectors(
            tiling, tiles, frame, variants, keep=["volume_id", *SHAPE_COLUMNS]
        ),
        variants,
    )


def _augment(
    build_tiles: Callable[[Tiling], DataFrame],
    frame: Frame,
    variants: Sequence[str],
    tile_edge: Offset,
) -> DataFrame:
    return _to_oriented_samples(
        frame_vectors(
            build_tiles,
            frame,
            variants,
            tile_edge=tile_edge,
            keep=["volume_id", *SHAPE_COLUMNS],
        ),
        variants,
    )


def _iter_sample_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, dict[str, pa.Array]]]:
    """Drop null-valued centres and yield each batch with its sample columns. Arrow equivalent of `as_samples`."""
    for batch in batches:
        valid_batch = (
            batch.filter(batch["value"].is_valid())
            if batch["value"].null_count
            else batch
        )
        labels = distances_to_labels(valid_batch["tag"].to_numpy())
        yield valid_batch, {
            "brightness": valid_batch["value"],
            "label": labels,
            "neighbours": valid_batch["neighbours"],
        }


def _to_oriented_samples(vectors: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Convert vectors to oriented samples within their Arrow batches, so a writer can consume the batches directly."""
    orientations = orientation_batch(variants)

    def orient_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sample_columns in _iter_sample_batches(batches):
            orientation = orientations.take(batch["view"])
            max_coords = (
                pc.subtract(batch[name], pa.scalar(1, "int32"))
                for name in SHAPE_COLUMNS
            )
            x, y = swap_arrays(
                orientation,
                *flip_arrays(orientation, batch["x"], batch["y"], *max_coords),
            )
            position = {
                "src_x": batch["x"],
                "src_y": batch["y"],
                "x": x,
                "y": y,
                "z": batch["z"],
            }
            yield pa.record_batch(
                {"volume_id": batch["volume_id"], "variant": orientation["variant"]}
                | position
                | sample_columns
            )

    return map_batches(vectors, orient_batches, ORIENTED_SAMPLE_SCHEMA)


def augment(
    voxels: DataFrame,
    volumes: DataFrame,
    frame: Frame,
    variants: Sequence[str] = VARIANTS,
    *,
    tile_edge: Offset = DEFAULT_EDGE,
) -> DataFrame:
    """Build samples for each catalogued volume in each orientation in `variants`.

    (src_x, src_y) is the voxel's position in the scan and (x, y) its position in the reoriented volume. Tiles never
    exceed `MAX_TILE_CELLS`, regardless of frame size.
    """
    return _augment(
        lambda tiling: listed_tiles(tiling, labelled_centres(voxels), volumes),
        frame,
        variants,
        tile_edge,
    )


def augment_planes(
    planes: DataFrame,
    frame: Frame,
    variants: Sequence[str] = VARIANTS,
    *,
    tile_edge: Offset = DEFAULT_EDGE,
) -> DataFrame:
    """Build the same samples as `augment` directly from planes of stored bytes."""
    return _augment(
        lambda tiling: plane_tiles(tiling, planes), frame, variants, tile_edge
    )


@contextmanager
def augmenting(
    voxels: DataFrame, volumes: DataFrame, frames: Sequence[Frame]
) -> Iterator[Callable[[Frame], DataFrame]]:
    """Yield an `augment` function for any of `frames`. Calls share cached tiles unless those would be too large."""
    tiling = tiling_for_orientations(frames)
    if tiling.cell_count > MAX_TILE_CELLS:
        yield partial(augment, voxels, volumes)
    else:
        with cached(listed_tiles(tiling, labelled_centres(voxels), volumes)) as tiles:
            yield partial(augment_tiles, tiling, tiles)
