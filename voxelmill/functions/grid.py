"""Expressions for positions in a volume's grid. Grid dimensions are read from the x_dim and y_dim columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from voxelmill.functions.frames import Frame
from voxelmill.functions.orientations import flip_axes, swap_axes
from voxelmill.functions.values import Mode


def plane_size() -> Column:
    """Return the number of cells in one plane."""
    return col("x_dim").cast("long") * col("y_dim")


def flat_index(x: Column, y: Column, z: Column) -> Column:
    """Return a cell's linear index in storage order: x varies fastest, then y, then z."""
    return (z.cast("long") * col("y_dim") + y) * col("x_dim") + x


def _max_coordinates(mode: Mode) -> tuple[Column, Column]:
    """Return the maximum x and y of the grid. Legacy data treats one extra column and row as in bounds."""
    inset = 0 if mode == Mode.COMPAT else 1
    return col("x_dim") - inset, col("y_dim") - inset


def oriented_position(
    orientation: Column, x: Column, y: Column, mode: Mode
) -> tuple[Column, Column]:
    """Return the position of the voxel at (x, y) after applying `orientation`."""
    return swap_axes(
        orientation, *flip_axes(orientation, x, y, *_max_coordinates(mode))
    )


def source_position(
    orientation: Column, x: Column, y: Column, mode: Mode
) -> tuple[Column, Column]:
    """Map an oriented position back to the source grid. This is the inverse of `oriented_position`."""
    return flip_axes(
        orientation, *swap_axes(orientation, x, y), *_max_coordinates(mode)
    )


def in_bounds(x: Column, y: Column, z: Column, z_dim: Column, mode: Mode) -> Column:
    """Return whether a cell lies inside a volume of `z_dim` planes under the mode's boundary rule."""
    x_max, y_max = _max_coordinates(mode)
    return (
        x.between(0, x_max)
        & y.between(0, y_max)
        & (z >= 0)
        & (flat_index(x, y, z) < plane_size() * z_dim)
    )


def count_cells_in_bounds(
    x: Column, y: Column, z: Column, z_dim: Column, frame: Frame, mode: Mode
) -> Column:
    """Count the frame cells around (x, y, z) that are `in_bounds`, using range lengths instead of enumerating cells."""
    x, y, z = (axis.cast("long") for axis in (x, y, z))
    rx, ry, rz = frame.radii
    x_max, y_max = _max_coordinates(mode)

    def count_in_range(centre: Column, radius: int, max_coord: Column) -> Column:
        return greatest(
            least(centre + radius, max_coord) - greatest(centre - radius, lit(0)) + 1,
            lit(0),
        )

    if mode == Mode.GEOMETRIC:
        return math.prod(
            [
                count_in_range(x, rx, x_max),
                count_in_range(y, ry, y_max),
                count_in_range(z, rz, z_dim - 1),
            ]
        ).cast("int")

    # The extra row wraps into the next plane in storage, so it goes out of bounds one plane earlier. The extra
    # column wraps into the next row, which is in the next plane from the last row onwards.
    def covers(centre: Column, radius: int, coord: Column) -> Column:
        return (F.abs(centre - coord) <= radius).cast("int")

    y_dim = col("y_dim")
    planes = count_in_range(z, rz, z_dim - 1)
    planes_except_last = count_in_range(z, rz, z_dim - 2)
    corner_planes = count_in_range(z, rz, z_dim - 2 - (y_dim == 1).cast("int"))
    covers_extra_row = covers(y, ry, y_dim)
    inner_column_cells = (
        count_in_range(y, ry, y_dim - 1) * planes
        + covers_extra_row * planes_except_last
    )
    extra_column_cells = (
        count_in_range(y, ry, y_dim - 2) * planes
        + covers(y, ry, y_dim - 1) * planes_except_last
        + covers_extra_row * corner_planes
    )
    return (
        count_in_range(x, rx, x_max - 1) * inner_column_cells
        + covers(x, rx, x_max) * extra_column_cells
    ).cast("int")
