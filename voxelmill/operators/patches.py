"""Patches: the voxels in one rectangle of a plane, bit-packed for shuffling.

A patch stores the corner and width of its rectangle. Each voxel is one 64-bit integer, with its value in the high
36 bits and its index in the rectangle in the low bits. Positions are therefore absolute, regardless of tile size.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_set,
    flatten,
    get,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

PATCH_TYPE = "struct<x: int, y: int, z: int, width: int, voxels: array<bigint>>"

_INDEX_BITS = 28
# Individual voxels are packed into squares with this edge length, the largest that the index bits can address.
_MAX_PATCH_EDGE = 1 << _INDEX_BITS // 2


def _patch_struct(x: Column, y: Column, width: Column, voxels: Column) -> Column:
    fields = {"x": x, "y": y, "z": col("z"), "width": width}
    int_fields = (column.cast("int").alias(name) for name, column in fields.items())
    return struct(*int_fields, voxels.alias("voxels")).alias("patch")


def from_voxels(voxels: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate and pack (x, y, z, value) rows into `key_cols`, z and `patch`, using map-side aggregation."""
    x, y = col("x"), col("y")
    index = y.bitwiseAND(_MAX_PATCH_EDGE - 1) * _MAX_PATCH_EDGE + x.bitwiseAND(
        _MAX_PATCH_EDGE - 1
    )
    packed = shiftleft(col("value").cast("long"), _INDEX_BITS).bitwiseOR(index)
    corner = x.bitwiseAND(-_MAX_PATCH_EDGE).alias("x"), y.bitwiseAND(
        -_MAX_PATCH_EDGE
    ).alias("y")
    # Spark uses sort-based aggregation here, which is fastest when the first key distinguishes the groups.
    grouped = voxels.groupBy(xxhash64(*key_cols, "z"), *key_cols, "z", *corner).agg(
        collect_set(packed).alias("voxels")
    )
    return grouped.select(
        *key_cols, "z", _patch_struct(x, y, lit(_MAX_PATCH_EDGE), col("voxels"))
    )


def from_pixels(
    x_range: Column, y_range: Column, value_fn: Callable[[Column], Column]
) -> Column:
    """Build a plane's `patch` from `first` to `last` of both ranges, dropping pixels that `value_fn` maps to null."""

    def get_row_pixels(y: Column) -> Column:
        start = y * col("x_dim")
        return transform(
            sequence(start + x_range["first"], start + x_range["last"]),
            lambda i: get("pixels", i),
        )

    pixels = flatten(
        transform(sequence(y_range["first"], y_range["last"]), get_row_pixels)
    )
    packed = transform(
        pixels,
        lambda pixel, i: shiftleft(value_fn(pixel).cast("long"), _INDEX_BITS).bitwiseOR(
            i
        ),
    )
    return _patch_struct(
        x_range["first"],
        y_range["first"],
        x_range["last"] - x_range["first"] + 1,
        array_compact(packed),
    )


def from_arrays(
    keys: Sequence[np.ndarray], positions: Sequence[np.ndarray], values: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Pack voxels into patches within a task, like `from_voxels`.

    `keys` and `positions` have one column per voxel. The returned keys have one column per patch.
    """
    x, y, z = positions
    group_keys = [*keys, x & -_MAX_PATCH_EDGE, y & -_MAX_PATCH_EDGE, z]
    # Most keys are constant across voxels, and NumPy sorts the others in linear time if their dtype is narrow.
    sort_keys = [
        (key - key.min()).astype(np.min_scalar_type(span))
        for key in group_keys
        if (span := np.ptp(key))
    ]
    order = np.lexsort(sort_keys) if sort_keys else np.arange(len(values))
    starts = np.flatnonzero(
        np.append(True, np.any([np.diff(key.take(order)) for key in sort_keys], axis=0))
    )
    packed = values.astype(np.int64) << _INDEX_BITS | (
        y & _MAX_PATCH_EDGE - 1
    ) * _MAX_PATCH_EDGE + (x & _MAX_PATCH_EDGE - 1)
    voxels = pa.ListArray.from_arrays(np.append(starts, len(order)), packed.take(order))
    patch_keys, corners = np.split(
        np.array([key.take(order[starts]) for key in group_keys]), [len(keys)]
    )
    fields = [
        *corners.astype(np.int32),
        np.full(len(starts), _MAX_PATCH_EDGE, np.int32),
        voxels,
    ]
    return patch_keys, pa.StructArray.from_arrays(
        fields, names=["x", "y", "z", "width", "voxels"]
    )


def unpack_patches(patches: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a list of patches into voxel positions (one row per axis) and values."""
    *fields, voxels = patches.values.flatten()
    packed = voxels.flatten().to_numpy()
    sizes = np.diff(voxels.offsets.to_numpy()) if len(voxels) else 0
    x, y, z, width = np.array([field.to_numpy() for field in fields], np.int64).repeat(
        sizes, axis=1
    )
    dy, dx = np.divmod(packed & (1 << _INDEX_BITS) - 1, width)
    return np.stack([x + dx, y + dy, z]), packed >> _INDEX_BITS
