"""Check reports whose implementation differs most from their definition against brute force on random volumes."""

from fractions import Fraction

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
from voxelmill import Frame
from voxelmill.functions.frames import CUBE
from voxelmill.operators.queries import to_samples
from voxelmill.reports import brightness, queries, vectors


@pytest.fixture(scope="module")
def lumpy_volumes():
    """Build volumes with skewed, low-cardinality brightness values to produce ties and multiple stable thresholds."""
    rng = np.random.default_rng(0)
    volumes = {}
    for volume_id in range(300):
        values = rng.choice(rng.choice([4, 256]), rng.integers(1, 8))
        shape = (int(rng.integers(1, 30)), 1, 1)
        volumes[volume_id] = make_random_cells(rng, shape, values), make_random_cells(
            rng, shape, [0, 2, 9]
        )
    return volumes


def make_voxel_df(spark, volumes):
    return table(
        spark,
        VOXEL_SCHEMA,
        [
            row
            for volume_id, channels in volumes.items()
            for row in make_voxel_rows(volume_id, *channels)
        ],
    )


def test_iterative_threshold_matches_brute_force(spark, lumpy_volumes):
    expected = []
    for volume_id, (image, _) in lumpy_volumes.items():
        threshold = brute_force.compute_iterative_threshold(list(image.values()))
        expected.append(
            (
                volume_id,
                threshold,
                len(image),
                sum(value > threshold for value in image.values()),
            )
        )
    assert (
        rows(brightness.iterative_threshold(make_voxel_df(spark, lumpy_volumes)))
        == expected
    )


def test_best_threshold_matches_exhaustive_search(spark, lumpy_volumes):
    def sum_recalls(foreground, background, threshold):
        return Fraction(sum(foreground >= threshold), len(foreground)) + Fraction(
            sum(background < threshold), len(background)
        )

    expected = []
    for volume_id, (image, dist) in lumpy_volumes.items():
        class_values = [
            np.array([image[coord] for coord in image if dist[coord] == distance])
            for distance in (0, 9)
        ]
        if all(map(len, class_values)):
            recall_sums = [
                sum_recalls(*class_values, threshold) for threshold in range(257)
            ]
            best_threshold = recall_sums.index(max(recall_sums))
            expected.append(
                (
                    volume_id,
                    best_threshold,
                    float(max(recall_sums) / 2),
                    *(sum(values >= best_threshold) for values in class_values),
                )
            )
    np.testing.assert_allclose(
        rows(brightness.best_brightness_threshold(make_voxel_df(spark, lumpy_volumes))),
        expected,
    )


def test_output_size_forecast_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    image = make_random_cells(rng, (9, 4, 3), density=0.97)
    dist = make_random_cells(rng, (9, 4, 3), range(6))
    expected = []
    for size in [(3, 3, 3), (7, 1, 3)]:
        lengths = [
            len(sample[-1])
            for sample in brute_force.compute_oriented_samples(
                image, dist, (9, 4), size
            )
        ]
        expected.append(
            (
                1,
                str(Frame(*size)),
                len(lengths),
                sum(lengths),
                lengths.count(np.prod(size)),
            )
        )
    assert (
        rows(
            vectors.forecast_output_size(
                voxels(spark, image, dist), [CUBE, Frame(7, 1, 3)]
            )
        )
        == expected
    )


def assert_estimates_are_close(estimates, labelled_vectors, frame):
    patches_by_label = {}
    for label, vector in labelled_vectors:
        if len(vector) == frame.cell_count:
            flat_patch = np.insert(vector[:-1], len(vector) // 2, vector[-1])
            patches_by_label.setdefault(label, []).append(
                flat_patch.reshape(frame.sx, frame.sy, frame.sz)
            )
    assert len(estimates) == len(patches_by_label) == 2
    for label, sample_count, *approx_counts in estimates:
        original = np.array(patches_by_label[label])
        mirror_variants = original, original[:, ::-1]
        augmented = np.concatenate(
            [
                np.rot90(variant, quarter_turns, (1, 2))
                for variant in mirror_variants
                for quarter_turns in range(4)
            ]
        )
        assert sample_count == len(original)
        exact_counts = [
            len({patch.tobytes() for patch in patches})
            for patches in (original, augmented)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_approx_distinct_vectors_with_many_duplicates(spark):
    rng = np.random.default_rng(2)
    image = make_random_cells(rng, (20, 20, 2), [0, 0, 0, 1])
    dist = make_random_cells(rng, (20, 20, 2), [0, 9])
    expected = [sample[-2:] for sample in brute_force.samples(image, dist, (3, 3, 1))]
    frame = Frame(3, 3, 1)
    assert_estimates_are_close(
        rows(vectors.estimate_distinct_vectors(voxels(spark, image, dist), frame)),
        expected,
        frame,
    )


def test_approx_distinct_vectors_on_sample_data(spark, data_dir):
    expected = to_samples(spark, data_dir).select("label", "neighbours").collect()
    assert_estimates_are_close(
        rows(queries.approx_distinct_vectors(spark, data_dir)), expected, CUBE
    )
