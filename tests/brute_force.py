"""Brute-force reference implementations of the library's algorithms. Volumes are {(x, y, z): value} dicts."""

import itertools
import math
from collections import deque
from fractions import Fraction

import numpy as np


def label(distance):
    if distance in (0, 1):
        return "foreground"
    return "background" if distance > 3 else "unknown"


def get_frame_cells(centre, size):
    ranges = (
        range(coord - side // 2, coord + side // 2 + 1)
        for coord, side in zip(centre, size)
    )
    return [cell for cell in itertools.product(*ranges) if cell != centre] + [centre]


def vector(image, centre, size):
    if math.prod(size) <= len(image):
        return [image[cell] for cell in get_frame_cells(centre, size) if cell in image]
    neighbours = (
        cell
        for cell in image
        if all(abs(a - b) <= side // 2 for a, b, side in zip(cell, centre, size))
    )
    return [
        image[cell]
        for cell in sorted(neighbours, key=lambda cell: (cell == centre, cell))
    ]


def labelled(image, dist):
    return {
        pos: label(distance)
        for pos, distance in dist.items()
        if pos in image and label(distance) != "unknown"
    }


def samples(image, dist, size):
    """Return sorted (x, y, z, brightness, label, neighbours) tuples."""
    return sorted(
        (*pos, image[pos], label_name, vector(image, pos, size))
        for pos, label_name in labelled(image, dist).items()
    )


def build_position_mappings(x_dim, y_dim):
    """Yield each variant's name and {(x, y): transformed (x, y)} mapping, derived by rotating and flipping an array."""
    grid = np.arange(x_dim * y_dim).reshape(y_dim, x_dim)
    for rotations, mirror_mode in itertools.product(range(4), ("nomirror", "mirror")):
        transformed = (
            np.fliplr(np.rot90(grid, rotations))
            if mirror_mode == "mirror"
            else np.rot90(grid, rotations)
        )
        mapping = {
            (int(index % x_dim), int(index // x_dim)): (x, y)
            for (y, x), index in np.ndenumerate(transformed)
        }
        yield f"rotate{90 * rotations}_{mirror_mode}", mapping


def turn(volume, mapping):
    return {(*mapping[x, y], z): value for (x, y, z), value in volume.items()}


def compute_oriented_samples(image, dist, shape, size):
    """Return sorted (variant, src_x, src_y, x, y, z, brightness, label, neighbours) tuples."""
    rows = []
    for variant, mapping in build_position_mappings(*shape):
        inverse = {new: old for old, new in mapping.items()}
        rows += [
            (variant, *inverse[row[:2]], *row)
            for row in samples(turn(image, mapping), turn(dist, mapping), size)
        ]
    return sorted(rows)


def compat_samples(image, dist, shape, size):
    """Return the equivalent of `compute_oriented_samples` under the legacy conventions."""
    width, height = shape
    flat_image = {
        (z * height + y) * width + x: value for (x, y, z), value in image.items()
    }
    rows = []
    for variant, mapping in build_position_mappings(width + 1, height + 1):
        for (x, y, z), label_name in labelled(image, dist).items():
            new_x, new_y = mapping[x, y]
            offsets = [
                (nz * height + ny) * width + nx
                for nx, ny, nz in get_frame_cells((new_x, new_y, z), size)
                if 0 <= nx <= width and 0 <= ny <= height and nz >= 0
            ]
            values = [flat_image[offset] for offset in offsets if offset in flat_image]
            reported_x = -y if variant == "rotate270_nomirror" else new_x
            rows.append(
                (
                    variant,
                    x,
                    y,
                    reported_x,
                    new_y,
                    z,
                    image[x, y, z],
                    label_name,
                    values,
                )
            )
    return sorted(rows)


def compute_bfs_distances(sources, allowed, faces_only=False):
    """Return {cell: shortest distance} for the allowed cells reachable from `sources`."""
    distances = dict.fromkeys(sources, 0)
    queue = deque(sources)
    while queue:
        current = queue.popleft()
        for neighbour in get_frame_cells(current, (3, 3, 3)):
            is_diagonal = sum(a != b for a, b in zip(current, neighbour)) > 1
            if (
                neighbour in allowed
                and neighbour not in distances
                and not (faces_only and is_diagonal)
            ):
                distances[neighbour] = distances[current] + 1
                queue.append(neighbour)
    return distances


def components(cells):
    remaining = set(cells)
    while remaining:
        component = set(compute_bfs_distances([next(iter(remaining))], remaining))
        remaining -= component
        yield component


def compute_iterative_threshold(values):
    threshold = sum(values) // len(values)
    while bright := [value for value in values if value > threshold]:
        dark = [value for value in values if value <= threshold]
        new_threshold = (
            Fraction(sum(dark), len(dark)) + Fraction(sum(bright), len(bright))
        ) // 2
        if new_threshold == threshold:
            break
        threshold = new_threshold
    return threshold


def area_under_roc(scores, is_foreground):
    background = np.sort(scores[~is_foreground])
    n_below, n_at_or_below = (
        np.searchsorted(background, scores[is_foreground], side)
        for side in ("left", "right")
    )
    return (n_below + n_at_or_below).mean() / 2 / len(background)
