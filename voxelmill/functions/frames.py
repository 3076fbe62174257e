"""Frames: the 3-D window of cells around a voxel that makes up its neighbourhood vector."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Offset = tuple[int, int, int]


@dataclass(frozen=True)
class Frame:
    """Neighbourhood sizes along x, y and z. Even sizes are treated as the next odd size, so 0 is treated as 1."""

    sx: int
    sy: int
    sz: int

    def __post_init__(self) -> None:
        if min(self.sx, self.sy, self.sz) < 0:
            raise ValueError(f"Neighbourhood sizes cannot be negative: {self}")

    def __str__(self) -> str:
        return f"{self.sx}x{self.sy}x{self.sz}"

    @property
    def radii(self) -> Offset:
        """The radius of the frame along each axis."""
        return self.sx // 2, self.sy // 2, self.sz // 2

    @property
    def cell_count(self) -> int:
        """The length of a complete neighbourhood vector."""
        return math.prod(2 * radius + 1 for radius in self.radii)

    @property
    def offset_array(self) -> np.ndarray:
        """The (dx, dy, dz) offset of each vector element, in lexicographic order but with the centre last."""
        offsets = (
            np.indices([2 * radius + 1 for radius in self.radii]).reshape(3, -1).T
            - self.radii
        )
        return np.vstack([np.delete(offsets, len(offsets) // 2, axis=0), (0, 0, 0)])

    @property
    def offsets(self) -> list[Offset]:
        """`offset_array` as a list of tuples."""
        return list(map(tuple, self.offset_array.tolist()))

    def within(self, max_radii: Sequence[int]) -> "Frame":
        """Return this frame clipped to `max_radii`."""
        return Frame(
            *(
                2 * min(radius, int(limit)) + 1
                for radius, limit in zip(self.radii, max_radii)
            )
        )

    def positions_of(self, subframe: "Frame") -> list[int]:
        """Return the index in this frame's vector of each element of `subframe`'s vector."""
        index_by_offset = {offset: index for index, offset in enumerate(self.offsets)}
        return [index_by_offset[offset] for offset in subframe.offsets]


CUBE = Frame(3, 3, 3)
