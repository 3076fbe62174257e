"""Tests for assembling large-frame vectors from fragments of fixed-size tiles."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten

from tests import brute_force
from tests.builders import catalogue, cells, planes, make_random_cells, voxels
from tests.compare import rows
from voxelmill import Frame
from voxelmill.operators import large_frames, samples
from voxelmill.operators.samples import assembled_samples
from voxelmill.operators.vectors import EdgeMode


def shift_volume(volume):
    return {(x - 3, y, z + 2): value for (x, y, z), value in volume.items()}


rng = np.random.default_rng(0)
IMAGE = shift_volume(make_random_cells(rng, (11, 9, 10), density=0.8))
DIST = shift_volume(make_random_cells(rng, (11, 9, 12), range(7), density=0.3))


@pytest.mark.parametrize(
    "size", [(1, 1, 1), (3, 4, 3), (13, 7, 11), (1, 19, 2), (2**31 - 1,) * 3], ids=str
)
def test_assembled_samples_match_brute_force_with_bounded_tile_size(
    spark, monkeypatch, size
):
    tile_pairs = large_frames.tile_pairs
    max_tile_sizes = []

    def record_tile_sizes(*args):
        pairs = tile_pairs(*args)
        sizes = (F.size(flatten(f"{name}.voxels")) for name in ("cells", "centres"))
        max_tile_sizes.extend(pairs.agg(*map(F.max, sizes)).first())
        return pairs

    monkeypatch.setattr(large_frames, "tile_pairs", record_tile_sizes)
    monkeypatch.setattr(large_frames, "CELLS_PER_BATCH", 200)
    scan_df = voxels(spark, IMAGE, DIST)
    other_df = voxels(spark, {(0, 0, 3): 5}, {(0, 0, 3): 0}, volume_id=2)

    actual = assembled_samples(
        scan_df.union(scan_df).union(other_df), Frame(*size), tile_edge=(4, 2, 4)
    )
    expected = [(1, *sample) for sample in brute_force.samples(IMAGE, DIST, size)]
    assert rows(actual) == [*expected, (2, 0, 0, 3, 5, "foreground", [5])]
    assert max(max_tile_sizes) <= 4 * 2 * 4


def test_scan_without_centres_returns_no_samples(spark):
    assert rows(assembled_samples(voxels(spark, IMAGE), Frame(9, 9, 9))) == []


@pytest.fixture
def only_small_pieces(monkeypatch):
    monkeypatch.setattr(samples, "MAX_TILE_CELLS", 0)
    monkeypatch.setattr(
        samples, "plain_tiling", lambda: large_frames.plain_tiling((2, 4, 4))
    )
    monkeypatch.delattr(samples, "read_vectors")


@pytest.mark.usefixtures("only_small_pieces")
@pytest.mark.parametrize(
    "size", [(1, 1, 1), (5, 5, 5), (13, 3, 7), (1, 19, 2), (2**31 - 1, 3, 1)], ids=str
)
def test_augment_from_fragments_matches_brute_force(spark, size):
    rng = np.random.default_rng(1)
    image = make_random_cells(rng, (11, 9, 6), density=0.8)
    dist = make_random_cells(rng, (11, 9, 7), range(7), density=0.2)
    scan_df = voxels(spark, image, dist)
    unlisted_df = voxels(spark, image, dist, volume_id=2)

    actual = samples.augment(
        scan_df.union(scan_df).union(unlisted_df),
        catalogue(spark, {1: (11, 9)}),
        Frame(*size),
    )
    assert rows(actual) == [
        (1, *sample)
        for sample in brute_force.compute_oriented_samples(image, dist, (11, 9), size)
    ]


@pytest.mark.usefixtures("only_small_pieces")
@pytest.mark.parametrize(
    "variants",
    [["rotate0_nomirror"], ["rotate270_mirror", "rotate90_nomirror"]],
    ids=str,
)
def test_augment_planes_returns_only_selected_variants(spark, variants):
    image = np.random.default_rng(2).integers(0, 256, (5, 4, 7))
    scan_df = planes(spark, dict(enumerate(image)), dict(enumerate(image % 7)))
    expected = brute_force.compute_oriented_samples(
        cells(image), cells(image % 7), (7, 4), (7, 3, 5)
    )
    actual = samples.augment_planes(scan_df, Frame(7, 3, 5), variants)
    assert rows(actual) == [
        (1, *sample) for sample in expected if sample[0] in variants
    ]


@pytest.mark.parametrize(
    ("side", "unused"), [(65, "assemble_vectors"), (129, "read_vectors")]
)
def test_switches_to_fragments_when_tile_with_halo_exceeds_limit(
    spark, monkeypatch, side, unused
):
    monkeypatch.delattr(samples, unused)
    image = {(0, 0, 0): 1, (64, 32, 64): 2, (65, 0, 3): 3}
    dist = {(0, 0, 0): 0, (65, 0, 3): 9}
    size = (side,) * 3
    with samples.augmenting(
        voxels(spark, image, dist), catalogue(spark, {1: (66, 33)}), [Frame(*size)]
    ) as get_samples:
        actual = rows(get_samples(Frame(*size)))
    assert actual == [
        (1, *sample)
        for sample in brute_force.compute_oriented_samples(image, dist, (66, 33), size)
    ]


def get_padded_neighbours(image, centre, size):
    return [
        image.get(cell, image[centre])
        for cell in brute_force.get_frame_cells(centre, size)
    ]


@pytest.mark.usefixtures("only_small_pieces")
@pytest.mark.parametrize("size", [(1, 1, 1), (3, 5, 1), (5, 3, 11)], ids=str)
def test_fill_mode_pads_vectors_for_traced_and_untraced_voxels(spark, size):
    actual = samples.neighbourhoods(
        voxels(spark, IMAGE, DIST), Frame(*size), edges=EdgeMode.FILL
    )
    expected = [
        (*pos, DIST.get(pos), get_padded_neighbours(IMAGE, pos, size))
        for pos in sorted(IMAGE)
    ]
    assert rows(actual, *"xyz", "distance", "neighbours") == expected


@pytest.mark.usefixtures("only_small_pieces")
def test_fill_mode_pads_missing_voxels_at_oriented_positions(spark):
    rng, size = np.random.default_rng(5), (7, 3, 5)
    image = make_random_cells(rng, (6, 5, 6), density=0.7)
    dist = make_random_cells(rng, (6, 5, 6), range(7), density=0.3)
    expected = [
        (
            x,
            y,
            z,
            variant,
            get_padded_neighbours(
                brute_force.turn(image, mapping), (*mapping[x, y], z), size
            ),
        )
        for variant, mapping in brute_force.build_position_mappings(6, 5)
        for x, y, z in brute_force.labelled(image, dist)
    ]
    actual = samples.oriented_vectors(
        voxels(spark, image, dist), Frame(*size), edges=EdgeMode.FILL
    )
    assert rows(actual, *"xyz", "variant", "neighbours") == sorted(expected)


@pytest.mark.usefixtures("only_small_pieces")
def test_skip_mode_keeps_only_complete_frames(spark):
    scan_df = voxels(spark, IMAGE, DIST)
    expected = [
        (1, *sample)
        for sample in brute_force.samples(IMAGE, DIST, (3, 1, 3))
        if len(sample[-1]) == 9
    ]
    assert (
        rows(samples.to_samples(scan_df, Frame(3, 1, 3), edges=EdgeMode.SKIP))
        == expected
        != []
    )
    assert (
        rows(samples.to_samples(scan_df, Frame(*[2**31 - 1] * 3), edges=EdgeMode.SKIP))
        == []
    )


@pytest.mark.usefixtures("only_small_pieces")
def test_planes_to_samples_matches_brute_force(spark):
    image = np.random.default_rng(6).integers(0, 256, (6, 5, 3))
    actual = samples.planes_to_samples(
        planes(spark, dict(enumerate(image)), dict(enumerate(image % 7))),
        Frame(5, 7, 5),
    )
    assert rows(actual) == [
        (1, *sample)
        for sample in brute_force.samples(cells(image), cells(image % 7), (5, 7, 5))
    ]
