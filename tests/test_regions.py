"""Tests for connected components, region growing and step distances, using small tiles so paths span many of them."""

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    VOXEL_SCHEMA,
    make_random_cells,
    table,
    make_voxel_rows,
    voxels,
)
from tests.compare import rows
from voxelmill.operators import step_distance
from voxelmill.operators.components import find_components, with_component
from voxelmill.operators.regions import foreground_components, grow_bright_regions
from voxelmill.operators.step_distance import trace_step_distance

SMALL_TILES = (4, 4, 4)


def test_foreground_components_match_flood_fill(spark):
    rng = np.random.default_rng(0)
    dist_by_volume = {
        volume_id: make_random_cells(rng, (14, 13, 12), range(-1, 20))
        for volume_id in (1, 2**40)
    }
    expected = []
    for volume_id, dist in dist_by_volume.items():
        for component in brute_force.components(
            coord for coord, distance in dist.items() if distance in (0, 1)
        ):
            extents = (max(axis) - min(axis) + 1 for axis in zip(*component))
            expected.append(
                (
                    volume_id,
                    *min(component, key=lambda coord: coord[::-1]),
                    len(component),
                    *extents,
                )
            )

    duplicated_rows = 2 * [
        row
        for volume_id, dist in dist_by_volume.items()
        for row in make_voxel_rows(volume_id, dist=dist)
    ]
    assert rows(
        foreground_components(
            table(spark, VOXEL_SCHEMA, duplicated_rows), tile_edge=SMALL_TILES
        )
    ) == sorted(expected)


def test_graph_is_contracted_when_links_exceed_task_limit(spark):
    fibres = {
        (x, z % 2, z): 0 for x in (0, 5) for z in range(300) if (x, z) != (5, 100)
    }
    members_df, merged_df = find_components(
        voxels(spark, dist=fibres), tile_edge=SMALL_TILES, links_per_task=60
    )
    coords_by_component = {}
    for voxel in with_component(members_df, merged_df).collect():
        coords_by_component.setdefault(voxel.component, []).append(
            (voxel.x, voxel.y, voxel.z)
        )
    assert sorted(map(sorted, coords_by_component.values())) == sorted(
        map(sorted, brute_force.components(fibres))
    )


def test_regions_grow_from_seeds_with_face_connectivity(spark):
    rng = np.random.default_rng(1)
    image = make_random_cells(
        rng, (14, 13, 12), [63] * 66 + [64] * 17 + [127] * 16 + [128], density=0.97
    )
    dist = make_random_cells(rng, (14, 13, 12), range(6), density=0.5)
    seeds = [coord for coord, value in image.items() if value >= 128]
    bright_coords = {coord for coord, value in image.items() if value >= 64}
    reachable = brute_force.compute_bfs_distances(seeds, bright_coords, faces_only=True)
    assert len(seeds) < len(reachable) < len(bright_coords)

    regions_df = grow_bright_regions(voxels(spark, image, dist), tile_edge=SMALL_TILES)
    labels = {coord: brute_force.label(distance) for coord, distance in dist.items()}
    assert rows(regions_df.drop("volume_id")) == sorted(
        (*coord, image[coord], labels.get(coord)) for coord in reachable
    )


def make_winding_path():
    """Build a winding path that re-enters tiles, plus one unreachable voxel."""
    path = {(x, y, 0): 9 for y in (0, 2, 4) for x in range(10)} | {
        (9, 1, 0): 9,
        (0, 3, 0): 9,
    }
    return path | {(0, 0, 0): 0, (0, 0, 2): 9}


def make_porous_block():
    block = make_random_cells(
        np.random.default_rng(2), (10, 9, 8), range(1, 256), density=0.3
    )
    return block | {(1, 1, 1): 0, (8, 2, 6): 0}


@pytest.mark.parametrize(
    "dist",
    [make_winding_path(), make_porous_block(), {}],
    ids=["corridor", "porous", "empty"],
)
def test_step_distance_matches_breadth_first_search(spark, dist):
    expected_steps = brute_force.compute_bfs_distances(
        [coord for coord, distance in dist.items() if distance == 0], dist
    )
    result_df = trace_step_distance(voxels(spark, dist=dist), tile_edge=SMALL_TILES)
    assert rows(result_df.drop("volume_id")) == sorted(
        (*coord, distance, expected_steps.get(coord))
        for coord, distance in dist.items()
    )


def test_step_distance_iterations_skip_converged_volumes(spark, monkeypatch):
    original_apply = step_distance.Tiling.apply
    volume_ids_per_call = []

    def spy_apply(tiling, tiles_df, *args):
        volume_ids_per_call.append(
            [volume_id for (volume_id,) in rows(tiles_df, "volume_id")]
        )
        return original_apply(tiling, tiles_df, *args)

    monkeypatch.setattr(step_distance.Tiling, "apply", spy_apply)
    fibre_rows = [
        row
        for length in (2, 18)
        for row in make_voxel_rows(length, dist={(0, 0, z): z for z in range(length)})
    ]
    result_df = trace_step_distance(
        table(spark, VOXEL_SCHEMA, fibre_rows), tile_edge=SMALL_TILES
    )
    assert rows(result_df, "distance") == rows(result_df, "step_count")
    first_call, *iterations, last_call = volume_ids_per_call
    assert first_call == last_call == [2] + [18] * 5
    assert len(iterations) > 3 and all(
        volume_ids in ([18], [18, 18]) for volume_ids in iterations
    )
