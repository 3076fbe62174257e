"""Tests for nearest-neighbour search over background samples, checked against brute force."""

import numpy as np
import pytest

from tests.builders import table
from tests.compare import rows
from tests.failures import get_operator_input_columns, executed_plans
from voxelmill.learning import nearest
from voxelmill.learning.nearest import find_nearest_background
from voxelmill.learning.queries import nearest_background_sample
from voxelmill.operators.queries import to_samples

SCHEMA = "volume_id bigint, x int, y int, z int, label string, neighbours array<int>"


def make_synthetic_samples(foreground, background):
    vectors_by_label = {"foreground": foreground, "background": background}
    return [
        (volume_id, x, 0, 0, label, list(map(int, vector)))
        for volume_id, (label, vectors) in enumerate(vectors_by_label.items())
        for x, vector in enumerate(vectors)
    ]


def check_match_recall(tolerance, matches_df, samples):
    """Assert one valid match per foreground sample and return the fraction within tolerance of the exact nearest."""
    foreground, background = (
        {tuple(row[:4]): np.array(row[5]) for row in samples if row[4] == label}
        for label in ("foreground", "background")
    )
    background_vectors = np.array(list(background.values()))
    matches = matches_df.collect()
    assert sorted(match[:4] for match in matches) == sorted(foreground)
    within_tolerance = []
    for match in matches:
        vector = foreground[match[:4]]
        assert match.squared_gap == np.square(vector - background[match[4:8]]).sum()
        within_tolerance.append(
            match.squared_gap
            <= tolerance * np.square(background_vectors - vector).sum(axis=1).min()
        )
    return np.mean(within_tolerance)


def test_recall_on_sample_data_meets_threshold(spark, data_dir):
    samples = (
        to_samples(spark, data_dir)
        .where("size(neighbours) = 27")
        .drop("brightness")
        .collect()
    )
    assert (
        check_match_recall(1.5, nearest_background_sample(spark, data_dir), samples)
        >= 0.95
    )


def test_multilevel_search_expands_until_recall_target_is_met(spark):
    rng = np.random.default_rng(0)
    samples = make_synthetic_samples(
        rng.integers(0, 256, (150, 9)), rng.integers(0, 256, (700, 9))
    )
    samples_df = table(spark, SCHEMA, samples)
    matches_df = find_nearest_background(
        samples_df, tolerance=1, audited_share=1, cell_size=50, max_fanout=4
    )
    assert check_match_recall(1, matches_df, samples) == 1


def test_full_foreground_is_routed_once_regardless_of_search_expansions(
    spark, monkeypatch
):
    descend, routed_counts = nearest._descend, []

    def record_point_counts(df):
        points = descend(df)
        routed_counts.append(points.select("id").distinct().count())
        return points

    monkeypatch.setattr(nearest, "_descend", record_point_counts)
    monkeypatch.setattr(nearest, "_AUDIT_SIZE", 100)
    rng = np.random.default_rng(1)
    samples = make_synthetic_samples(
        rng.integers(0, 256, (150, 9)), rng.integers(0, 256, (700, 9))
    )
    assert (
        find_nearest_background(
            table(spark, SCHEMA, samples), tolerance=1, audited_share=1, cell_size=10
        ).count()
        == 150
    )
    assert routed_counts.count(100) > 1 == routed_counts.count(150)


def test_handles_many_duplicate_vectors(spark):
    samples = make_synthetic_samples(
        [[200, 201]] * 9000 + [[0, 0]], [[0, 0]] * 9000 + [[190, 190]]
    )
    assert (
        check_match_recall(
            1, find_nearest_background(table(spark, SCHEMA, samples)), samples
        )
        == 1
    )


@pytest.mark.parametrize(("foreground", "background"), [([[1, 2]], []), ([], [[1, 2]])])
def test_no_matches_without_both_classes(spark, foreground, background):
    assert (
        find_nearest_background(
            table(spark, SCHEMA, make_synthetic_samples(foreground, background))
        ).collect()
        == []
    )


def test_cell_assignment_is_identical_with_and_without_shuffle(spark, monkeypatch):
    vectors = np.random.default_rng(2).integers(0, 256, (300, 9)).tolist()
    points = table(
        spark,
        "cell bigint, id bigint, vector array<int>",
        [(0, *point) for point in enumerate(vectors)],
    )
    levels, _ = nearest._build_index(points, cell_size=20, max_fanout=4)
    with executed_plans() as plans:
        assignments = rows(nearest._assign_to_cells(points, levels, 3))
    assert (
        len(levels) == 2
        and len(assignments) == 900
        and "vector" not in get_operator_input_columns("Exchange", plans)
    )
    monkeypatch.setattr(nearest, "_SHARED_VALUES", 0)
    assert rows(nearest._assign_to_cells(points, levels, 3)) == assignments


def test_distances_are_correct_for_values_outside_byte_range(spark):
    samples = make_synthetic_samples([[-5, 300]], [[0, 44], [-9, 290]])
    assert (
        check_match_recall(
            1, find_nearest_background(table(spark, SCHEMA, samples)), samples
        )
        == 1
    )
