"""Transformations on planes, the compact intermediate representation of a volume.

A planes table has one row per volume_id, channel and z, with x_dim, y_dim and `pixels` in row-major order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from voxelmill.functions.expressions import evaluate_once
from voxelmill.functions.grid import flat_index, plane_size, source_position
from voxelmill.functions.orientations import VARIANTS, orientation_array, swap_axes
from voxelmill.functions.values import Mode, integer_divide, read_byte, signed, unsigned
from voxelmill.operators.catalogue import with_shape
from voxelmill.schema import PLANE_KEY, SHAPE_COLUMNS


def unsigned_planes(planes: DataFrame) -> DataFrame:
    """Convert each plane's pixels to unsigned bytes (0..255)."""
    return planes.withColumn("pixels", transform("pixels", unsigned))


def signed_planes(planes: DataFrame) -> DataFrame:
    """Convert each plane's pixels to signed bytes (-128..127)."""
    return planes.withColumn("pixels", transform("pixels", signed))


def to_voxels(planes: DataFrame, mode: Mode = Mode.GEOMETRIC) -> DataFrame:
    """Explode planes into a voxels table, decoding each stored byte according to `mode`."""
    cells = planes.select(
        *PLANE_KEY, "x_dim", posexplode("pixels").alias("index", "stored")
    )
    return cells.select(
        "volume_id",
        "channel",
        (col("index") % col("x_dim")).alias("x"),
        integer_divide(col("index"), col("x_dim")).cast("int").alias("y"),
        "z",
        read_byte(col("stored"), mode).alias("value"),
    )


def pack_planes(voxels: DataFrame, volumes: DataFrame) -> DataFrame:
    """Pack the voxels of catalogued volumes into planes. Missing cells are null and counted in missing_count."""
    # Encode each cell as one sortable integer: index * stride + value + stride / 2. A missing cell is index * stride.
    stride = 1 << 33
    x, y = col("x"), col("y")
    encoded_cell = flat_index(x, y, lit(0)) * stride + col("value") + stride // 2
    planes = (
        with_shape(voxels, volumes)
        .where(x.between(0, col("x_dim") - 1) & y.between(0, col("y_dim") - 1))
        .groupBy(*PLANE_KEY, *SHAPE_COLUMNS)
        .agg(collect_set(encoded_cell).alias("cells"))
    )
    encoded_indices = sequence(lit(0), (plane_size() - 1) * stride, lit(stride))
    missing_cells = array_except(
        encoded_indices, transform("cells", lambda cell: cell.bitwiseAND(-stride))
    )
    pixels = transform(
        sort_array(concat("cells", missing_cells)),
        lambda cell: when(cell % stride > 0, (cell % stride - stride // 2).cast("int")),
    )
    missing_count = (plane_size() - size("cells")).cast("int")
    return planes.select(
        *PLANE_KEY,
        *SHAPE_COLUMNS,
        pixels.alias("pixels"),
        missing_count.alias("missing_count"),
    )


def orient_planes(planes: DataFrame, variants: Sequence[str] = VARIANTS) -> DataFrame:
    """Reorient each plane into each of `variants` and update its width and height, without a shuffle.

    Every orientation is a strided read of the source pixels, starting at one corner, with a fixed stride
    within a row and another between rows.
    """
    orientation = col("orientation")

    def get_source_index(x: int, y: int) -> Column:
        src_x, src_y = source_position(orientation, lit(x), lit(y), Mode.GEOMETRIC)
        return src_y * col("x_dim") + src_x

    width, height = swap_axes(orientation, col("x_dim"), col("y_dim"))
    index_params = evaluate_once(
        width=width,
        height=height,
        start=get_source_index(0, 0),
        x_step=get_source_index(1, 0) - get_source_index(0, 0),
        y_step=get_source_index(0, 1) - get_source_index(0, 0),
    )

    def build_indices(start: Column, step_col: str, length_col: str) -> Column:
        return sequence(start, start + (col(length_col) - 1) * col(step_col), step_col)

    def read_row(start: Column) -> Column:
        return transform(
            build_indices(start, "x_step", "width"), lambda index: get("pixels", index)
        )

    return (
        planes.withColumn("orientation", explode(orientation_array(variants)))
        .select(*PLANE_KEY, "orientation.variant", "pixels", index_params)
        .select(
            *PLANE_KEY,
            "variant",
            col("width").alias("x_dim"),
            col("height").alias("y_dim"),
            flatten(
                transform(build_indices(col("start"), "y_step", "height"), read_row)
            ).alias("pixels"),
        )
    )


def channel_depths(planes: DataFrame) -> DataFrame:
    """Return the plane count (z_dim) per volume and channel, and whether z is contiguous from 0."""
    depths = planes.groupBy("volume_id", "channel").agg(
        count("*").cast("int").alias("z_dim"),
        F.min("z").alias("first_z"),
        F.max("z").alias("last_z"),
    )
    is_contiguous = (col("first_z") == 0) & (col("last_z") == col("z_dim") - 1)
    return depths.select(
        "volume_id", "channel", "z_dim", is_contiguous.alias("gapless")
    )


def _concat_pixels() -> Column:
    return flatten(sort_array(collect_list(struct("z", "pixels")))["pixels"]).alias(
        "pixels"
    )


def assemble_volumes(planes: DataFrame) -> DataFrame:
    """Concatenate each channel's planes in z order into a flat `pixels` array, skipping channels with gaps.

    Each channel becomes one row, and Spark limits a row to 2 GB. Use `assemble_slabs` for deeper volumes. No other
    operator requires a volume to fit in one row.
    """
    contiguous_planes = planes.join(
        channel_depths(planes).where("gapless"), ["volume_id", "channel"], "left_semi"
    )
    depth = count("*").cast("int").alias("z_dim")
    return contiguous_planes.groupBy("volume_id", "channel", *SHAPE_COLUMNS).agg(
        depth, _concat_pixels()
    )


def assemble_slabs(planes: DataFrame, depth: int) -> DataFrame:
    """Concatenate each channel's planes into slabs of `plane_count` consecutive planes starting at `z_start`.

    A slab ends at a gap or before a multiple of `depth`, so every plane is kept and no row or group exceeds
    `depth` planes.
    """
    block_key = ["volume_id", "channel", "block"]
    run_id = col("z") - row_number().over(Window.partitionBy(*block_key).orderBy("z"))
    return (
        planes.withColumn("block", floor(col("z") / depth))
        .withColumn("run", run_id)
        .groupBy(*block_key, "run", *SHAPE_COLUMNS)
        .agg(
            F.min("z").alias("z_start"),
            count("*").cast("int").alias("plane_count"),
            _concat_pixels(),
        )
        .select(
            "volume_id", "channel", "z_start", "plane_count", *SHAPE_COLUMNS, "pixels"
        )
    )
