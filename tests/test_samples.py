"""Check neighbourhood vectors and orientations against hand-computed values and brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, lit

from tests import brute_force
from tests.builders import (
    VOXEL_SCHEMA,
    catalogue,
    cells,
    planes_to_cells,
    planes,
    make_random_cells,
    table,
    make_voxel_rows,
    voxels,
)
from tests.compare import rows
from voxelmill import Frame
from voxelmill.functions.frames import CUBE
from voxelmill.operators import box_filters, samples
from voxelmill.operators.profiles import axis_profiles
from voxelmill.operators.tiles import Tiling
from voxelmill.operators.vectors import EdgeMode
from voxelmill.operators.voxels import join_channels

# Brightness is 9z + 3y + x, so each value uniquely identifies its source cell.
RAMP = cells(np.arange(27).reshape(3, 3, 3))
ON_FIBRE = dict.fromkeys(RAMP, 0)

shapes = st.tuples(*[st.integers(1, 8)] * 3)
sizes = st.tuples(*[st.integers(0, 5)] * 3)
tile_edges = st.sampled_from([(1, 1, 1), (4, 8, 2), (32, 32, 16)])
densities = st.sampled_from([0.5, 1.0])
seeds = st.integers(0, 1000)
few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def make_random_volume(seed, shape, density=0.9):
    rng = np.random.default_rng(seed)
    return make_random_cells(rng, shape, density=density), make_random_cells(
        rng, shape, range(7), density
    )


def vectors_by_position(samples_df):
    return {
        (x, y, z): vector
        for x, y, z, vector in rows(samples_df, "x", "y", "z", "neighbours")
    }


def test_vector_order_and_edges(spark):
    vectors = vectors_by_position(
        samples.to_samples(voxels(spark, RAMP, ON_FIBRE), CUBE)
    )
    assert vectors[0, 0, 0] == [9, 3, 12, 1, 10, 4, 13, 0]
    assert vectors[1, 1, 1][:14] == [0, 9, 18, 3, 12, 21, 6, 15, 24, 1, 10, 19, 4, 22]
    assert vectors[1, 1, 1][14:] == [7, 16, 25, 2, 11, 20, 5, 14, 23, 8, 17, 26, 13]


GEOMETRIC_ORIENTATIONS = {
    "rotate0_nomirror": [0, 1, [0, 6, 1, 4, 7, 3]],
    "rotate0_mirror": [2, 1, [1, 4, 7, 0, 6, 3]],
    "rotate90_nomirror": [1, 2, [1, 0, 4, 7, 6, 3]],
    "rotate90_mirror": [1, 2, [7, 6, 4, 1, 0, 3]],
    "rotate180_nomirror": [2, 1, [7, 4, 1, 6, 0, 3]],
    "rotate180_mirror": [0, 1, [6, 0, 7, 4, 1, 3]],
    "rotate270_nomirror": [1, 0, [6, 7, 4, 0, 1, 3]],
    "rotate270_mirror": [1, 0, [0, 1, 4, 6, 7, 3]],
}
COMPAT_ORIENTATIONS = {
    "rotate0_nomirror": [0, 1, [0, 6, 1, 4, 7, 3]],
    "rotate0_mirror": [3, 1, [2, 5, 8, 3, 9, 6]],
    "rotate90_nomirror": [1, 3, [6, 9, 7, 8, 11, 10]],
    "rotate90_mirror": [2, 3, [7, 10, 8, 9, 12, 11]],
    "rotate180_nomirror": [3, 2, [5, 8, 11, 6, 12, 9]],
    "rotate180_mirror": [0, 2, [3, 9, 4, 7, 10, 6]],
    "rotate270_nomirror": [-1, 0, [1, 4, 5, 3, 6, 2]],
    "rotate270_mirror": [1, 0, [0, 3, 4, 2, 5, 1]],
}


@pytest.mark.parametrize(
    ("augment", "expected"), [(samples.augment, GEOMETRIC_ORIENTATIONS)]
)
def test_single_voxel_in_eight_orientations(spark, augment, expected):
    augmented_df = augment(
        voxels(spark, RAMP, {(0, 1, 0): 0}),
        catalogue(spark, {1: (3, 3)}),
        Frame(3, 3, 1),
    )
    assert {
        variant: fields
        for variant, *fields in rows(augmented_df, "variant", "x", "y", "neighbours")
    } == expected


@few_examples
@given(seeds, shapes, sizes, tile_edges, densities)
def test_augment_matches_sampling_transformed_volume(
    spark, seed, shape, size, tile_edge, density
):
    image, dist = make_random_volume(seed, shape, density)
    volumes_df = catalogue(spark, {1: shape[:2]})
    augmented_df = samples.augment(
        voxels(spark, image, dist), volumes_df, Frame(*size), tile_edge=tile_edge
    )
    assert rows(augmented_df.drop("volume_id")) == brute_force.compute_oriented_samples(
        image, dist, shape[:2], size
    )


@pytest.mark.parametrize(
    "corner", [(-3, -2, -1), (254, 16382, 1023), (2**31 - 5, -(2**31), 2**31 - 3)]
)
def test_supports_negative_and_extreme_coordinates(spark, corner):
    def translate(volume):
        return {
            tuple(a + b for a, b in zip(coord, corner)): value
            for coord, value in volume.items()
        }

    image, dist = map(translate, make_random_volume(1, (5, 4, 3)))
    samples_df = samples.to_samples(voxels(spark, image, dist), CUBE)
    assert rows(samples_df.drop("volume_id")) == brute_force.samples(
        image, dist, (3, 3, 3)
    )


def test_duplicates_and_other_volumes_do_not_affect_samples(spark):
    image, dist = make_random_volume(2, (5, 4, 3))
    target_rows = make_voxel_rows(2**40, image, dist)
    voxels_df = table(
        spark,
        VOXEL_SCHEMA,
        target_rows * 3
        + target_rows[:1] * 500
        + make_voxel_rows(0, *make_random_volume(3, (5, 4, 3))),
    )
    samples_df = samples.to_samples(voxels_df.repartition(5), CUBE).where(
        col("volume_id") == 2**40
    )
    assert rows(samples_df.drop("volume_id")) == brute_force.samples(
        image, dist, (3, 3, 3)
    )
    assert join_channels(voxels_df).where(col("volume_id") == 2**40).count() == len(
        image.keys() & dist.keys()
    )


def test_tile_size_is_bounded_for_deep_volume_and_heavily_duplicated_voxel(spark):
    deep_volume_df = spark.range(40_000).selectExpr(
        "1L AS volume_id", "int(id % 2) AS x", "0 AS y", "int(id div 2) AS z"
    )
    duplicates_df = spark.range(40_000).selectExpr("1L", "0", "0", "0")
    skewed_df = deep_volume_df.union(duplicates_df).withColumns(
        {"value": lit(9), "is_centre": lit(False)}
    )
    tiles_df = Tiling.reaching(CUBE.offsets, (8, 8, 8)).cut(skewed_df)
    assert tiles_df.agg(F.max(F.size(flatten("cells.voxels")))).first()[0] == 2 * 10


def test_supports_frame_too_large_for_one_batch(spark):
    image, dist = make_random_volume(4, (9, 8, 5))
    samples_df = samples.to_samples(voxels(spark, image, dist), Frame(21, 21, 21))
    assert rows(samples_df.drop("volume_id")) == brute_force.samples(
        image, dist, (21, 21, 21)
    )


@pytest.mark.parametrize(
    ("shape", "size"),
    [
        ((2, 300, 1), (130, 3, 1)),
        ((600, 1, 1), (301, 1, 1)),
        ((1, 1, 600), (1, 1, 301)),
        ((4, 3, 2), (2**31 - 1,) * 3),
    ],
)
def test_supports_arbitrary_frame_sizes(spark, shape, size):
    image, dist = make_random_volume(8, shape)
    augmented_df = samples.augment(
        voxels(spark, image, dist), catalogue(spark, {1: shape[:2]}), Frame(*size)
    )
    assert rows(augmented_df.drop("volume_id")) == brute_force.compute_oriented_samples(
        image, dist, shape[:2], size
    )


def make_random_stacks(seed, shape):
    """Generate the image and distance channels as {z: array}, randomly omitting planes from each."""
    rng = np.random.default_rng(seed)
    return (
        {
            z: rng.choice(values, shape[1::-1])
            for z in range(shape[2])
            if rng.random() < 0.85
        }
        for values in (range(256), [0, 1, 2, 4, 200])
    )


@few_examples
@given(seeds, shapes, sizes, tile_edges)
def test_augment_planes_matches_voxel_sampling(spark, seed, shape, size, tile_edge):
    image, dist = make_random_stacks(seed, shape)
    augmented_df = samples.augment_planes(
        planes(spark, image, dist), Frame(*size), tile_edge=tile_edge
    )
    expected = brute_force.compute_oriented_samples(
        planes_to_cells(image), planes_to_cells(dist), shape[:2], size
    )
    assert rows(augmented_df.drop("volume_id")) == expected


@pytest.mark.parametrize(
    ("shape", "size"),
    [
        ((13, 11, 12), (17, 6, 21)),
        ((2, 2, 400), (301, 130, 301)),
        ((3, 2, 2), (2**31 - 1, 0, 2**31 - 1)),
    ],
)
def test_axis_profiles_match_single_axis_vectors(spark, shape, size):
    image, dist = make_random_stacks(2, shape)
    profiles_df = axis_profiles(
        planes(spark, image, dist), Frame(*size), tile_edge=(2, 4, 2)
    )
    axis_frame_sizes = (size[0], 1, 1), (1, size[1], 1), (1, 1, size[2])
    samples_per_axis = (
        brute_force.samples(planes_to_cells(image), planes_to_cells(dist), frame_size)
        for frame_size in axis_frame_sizes
    )
    assert (
        rows(profiles_df.drop("volume_id"))
        == [(*x, y[-1], z[-1]) for x, y, z in zip(*samples_per_axis)]
        != []
    )


def test_missing_cells_can_be_skipped_or_filled(spark):
    image, dist = make_random_volume(5, (7, 6, 5), density=0.98)
    ragged_samples = brute_force.samples(image, dist, (3, 3, 3))

    complete_df = samples.to_samples(
        voxels(spark, image, dist), CUBE, edges=EdgeMode.SKIP, tile_edge=(4, 4, 4)
    )
    assert (
        rows(complete_df.drop("volume_id"))
        == [row for row in ragged_samples if len(row[-1]) == 27]
        != []
    )

    filled_vectors = vectors_by_position(
        samples.to_samples(voxels(spark, image, dist), CUBE, edges=EdgeMode.FILL)
    )
    for *coord, brightness, _, _ in ragged_samples:
        frame_cells = brute_force.get_frame_cells(tuple(coord), (3, 3, 3))
        assert filled_vectors[tuple(coord)] == [
            image.get(cell, brightness) for cell in frame_cells
        ]


def test_every_image_voxel_has_a_neighbourhood(spark):
    image, dist = make_random_volume(6, (9, 6, 5), density=0.7)
    neighbourhoods_df = samples.neighbourhoods(
        voxels(spark, image, dist), Frame(4, 3, 3), tile_edge=(1, 1, 1)
    )
    expected = sorted(
        (*coord, dist.get(coord), brute_force.vector(image, coord, (4, 3, 3)))
        for coord in image
    )
    assert rows(neighbourhoods_df, "x", "y", "z", "distance", "neighbours") == expected


@pytest.mark.parametrize("size", [(5, 5, 3), (1, 3, 7)])
def test_box_filters_match_vector_aggregates(spark, size):
    image, dist = make_random_volume(7, (11, 10, 6), density=0.8)
    voxels_df = voxels(spark, image, dist)
    frame = Frame(*size)
    expected_samples = brute_force.samples(image, dist, size)

    stats = rows(
        box_filters.neighbourhood_stats(voxels_df, frame, tile_edge=(1, 1, 1)).drop(
            "volume_id", "label"
        )
    )
    expected_stats = [
        (x, y, z, len(v), min(v), max(v), np.mean(v), np.var(v))
        for x, y, z, _, _, v in expected_samples
    ]
    np.testing.assert_allclose(stats, expected_stats)

    lengths_df = box_filters.vector_lengths(
        voxels_df, [frame, Frame(1, 1, 1)], tile_edge=(1, 1, 1)
    )
    assert rows(lengths_df, "label", "lengths") == sorted(
        (row[4], [len(row[5]), 1]) for row in expected_samples
    )

    values_by_label_offset = {}
    for (x, y, z), label in brute_force.labelled(image, dist).items():
        for dx, dy, dz in frame.offsets:
            if (x + dx, y + dy, z + dz) in image:
                values_by_label_offset.setdefault((label, dx, dy, dz), []).append(
                    image[x + dx, y + dy, z + dz]
                )
    means_df = box_filters.mean_vector_by_label(voxels_df, frame, tile_edge=(1, 1, 1))
    assert rows(means_df) == sorted(
        (*key, len(values), sum(values) / len(values))
        for key, values in values_by_label_offset.items()
    )
