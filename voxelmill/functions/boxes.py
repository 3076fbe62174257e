"""Bounding boxes and Z-order indexing for spatial locality."""

from typing import NamedTuple

# The most bits per coordinate that fit into one positive 64-bit integer.
_BITS_PER_AXIS = 21

# SQL expression for the Z-order index of (x, y, z), which interleaves their bits. Coordinates wrap at 2**21.
Z_ORDER_EXPR = " | ".join(
    f"({' | '.join(f'shiftleft({axis} & {1 << bit}L, {2 * bit + axis_index})' for bit in range(_BITS_PER_AXIS))})"
    for axis_index, axis in enumerate("xyz")
)


class Box(NamedTuple):
    """Inclusive (min, max) coordinates along each axis."""

    x: tuple[int, int]
    y: tuple[int, int]
    z: tuple[int, int]

    def meets_curve(self, min_index: int, max_index: int) -> bool:
        """Return whether the box may contain a position whose `Z_ORDER_EXPR` is in [`min_index`, `max_index`].

        The curve is discontinuous, so a Z-order range can miss a box that lies well within its min/max coordinates.
        """

        def intersects(start: int, origin: list[int], side: int) -> bool:
            end = start + side**3 - 1
            is_disjoint = any(
                coord > high or coord + side <= low
                for coord, (low, high) in zip(origin, self)
            )
            if is_disjoint or end < min_index or start > max_index:
                return False
            if min_index <= start and end <= max_index:
                return True
            half = side // 2
            child_origins = (
                [
                    coord + half * (octant >> axis_index & 1)
                    for axis_index, coord in enumerate(origin)
                ]
                for octant in range(8)
            )
            return any(
                intersects(start + octant * half**3, child_origin, half)
                for octant, child_origin in enumerate(child_origins)
            )

        return any(
            low < 0 or high >> _BITS_PER_AXIS for low, high in self
        ) or intersects(0, [0, 0, 0], 1 << _BITS_PER_AXIS)
