"""The eight orientations of a volume: four 90-degree rotations in the x-y plane, each with its mirror image."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import when

from voxelmill.functions.expressions import literal_rows


@dataclass(frozen=True)
class Orientation:
    """An orientation as two optional flips of the source axes, followed by an optional swap of x and y."""

    variant: str
    flips_x: bool
    flips_y: bool
    swaps: bool

    @classmethod
    def after(cls, num_rotations: int, mirrored: bool) -> "Orientation":
        """Build an orientation from 90-degree rotations, each mapping (x, y) to (y, -x), then negate x if `mirrored`."""
        swaps = num_rotations % 2 == 1
        return cls(
            variant=f"rotate{90 * num_rotations}_{'mirror' if mirrored else 'nomirror'}",
            flips_x=(num_rotations in (1, 2)) != (mirrored and not swaps),
            flips_y=(num_rotations in (2, 3)) != (mirrored and swaps),
            swaps=swaps,
        )

    @property
    def to_source(self) -> np.ndarray:
        """The matrix that maps an oriented vector's offsets to source image offsets, as `offsets @ to_source`."""
        permutation = np.eye(3, dtype=int)[[1, 0, 2] if self.swaps else [0, 1, 2]]
        return permutation * np.where([self.flips_x, self.flips_y, False], -1, 1)


_ALL_ORIENTATIONS = [
    Orientation.after(num_rotations, mirrored)
    for num_rotations in range(4)
    for mirrored in (False, True)
]
ORIENTATIONS = {orientation.variant: orientation for orientation in _ALL_ORIENTATIONS}
VARIANTS = tuple(ORIENTATIONS)
IDENTITY_VARIANT = VARIANTS[0]


def orientation_array(variants: Sequence[str] = VARIANTS) -> Column:
    """Return the named orientations as a literal array of structs with the fields of `Orientation`."""
    rows = [asdict(ORIENTATIONS[variant]) for variant in variants]
    return literal_rows(
        rows, "variant string, flips_x boolean, flips_y boolean, swaps boolean"
    )


def swap_axes(orientation: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """Return (y, x) where the orientation swaps the axes, otherwise (x, y)."""
    swaps = orientation["swaps"]
    return when(swaps, y).otherwise(x), when(swaps, x).otherwise(y)


def flip_axes(
    orientation: Column, x: Column, y: Column, x_max: Column, y_max: Column
) -> tuple[Column, Column]:
    """Reflect (x, y) along each flipped axis by subtracting the coordinate from its maximum."""
    return (
        when(orientation["flips_x"], x_max - x).otherwise(x),
        when(orientation["flips_y"], y_max - y).otherwise(y),
    )


def orientation_batch(variants: Sequence[str] = VARIANTS) -> pa.RecordBatch:
    """Arrow equivalent of `orientation_array` for use inside a task, with one row per orientation."""
    return pa.RecordBatch.from_pylist(
        [asdict(ORIENTATIONS[variant]) for variant in variants]
    )


def swap_arrays(
    orientations: pa.RecordBatch, x: pa.Array, y: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Arrow equivalent of `swap_axes` for use inside a task."""
    swaps = orientations["swaps"]
    return pc.if_else(swaps, y, x), pc.if_else(swaps, x, y)


def flip_arrays(
    orientations: pa.RecordBatch,
    x: pa.Array,
    y: pa.Array,
    x_max: pa.Array,
    y_max: pa.Array,
) -> tuple[pa.Array, pa.Array]:
    """Arrow equivalent of `flip_axes` for use inside a task."""
    return (
        pc.if_else(orientations["flips_x"], pc.subtract(x_max, x), x),
        pc.if_else(orientations["flips_y"], pc.subtract(y_max, y), y),
    )
