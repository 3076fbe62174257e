"""Tests for daily sample loads, compaction and bounding box queries."""

import itertools

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    VOXEL_SCHEMA,
    make_timestamp,
    make_volume_row,
    make_random_cells,
    table,
    make_voxel_rows,
)
from tests.compare import rows
from tests.failures import get_file_mtimes, input_files, stopped_at
from voxelmill import Frame
from voxelmill.functions.boxes import Z_ORDER_EXPR, Box
from voxelmill.plans.compaction import DailyTrainingSet
from voxelmill.reports.vectors import sample_checksums

FRAME_SIZE = (3, 3, 1)
SHAPES = {1: (16, 12, 16), **dict.fromkeys(range(2, 14), (4, 3, 2))}
# Use the last minute of a UTC day, which falls on the next day in the session time zone.
REGISTRATION_TIMES = {
    volume_id: make_timestamp(1 + volume_id // 3, 23, 59) for volume_id in SHAPES
}


@pytest.fixture(scope="module")
def scans():
    rng = np.random.default_rng(0)
    return {
        volume_id: (
            make_random_cells(rng, shape),
            make_random_cells(rng, shape, range(9)),
        )
        for volume_id, shape in SHAPES.items()
    }


@pytest.fixture(scope="module")
def expected(scans):
    return [
        (volume_id, *sample)
        for volume_id, scan in scans.items()
        for sample in brute_force.compute_oriented_samples(
            *scan, SHAPES[volume_id][:2], FRAME_SIZE
        )
    ]


@pytest.fixture
def store(spark, object_store):
    return DailyTrainingSet(spark, object_store, Frame(*FRAME_SIZE))


@pytest.fixture
def add_days(spark, scans, store):
    voxels = table(
        spark,
        VOXEL_SCHEMA,
        [
            row
            for volume_id, scan in scans.items()
            for row in make_voxel_rows(volume_id, *scan)
        ],
    )

    def add_days(before):
        volume_rows = [
            (*make_volume_row(volume_id, *SHAPES[volume_id][:2])[:-1], registered_at)
            for volume_id, registered_at in REGISTRATION_TIMES.items()
            if registered_at < before
        ]
        store.add_days(voxels, table(spark, "scan_volumes", volume_rows))

    return add_days


def compute_z_order(point):
    return int(
        "".join(map("".join, zip(*(f"{coord:021b}" for coord in point[::-1])))), 2
    )


def test_box_intersection_with_z_order_range_matches_reference():
    rng = np.random.default_rng(0)
    for _ in range(300):
        box, min_key = Box(*np.sort(rng.integers(0, 10, (3, 2))).tolist()), int(
            rng.integers(1000)
        )
        max_key, box_points = min_key + int(rng.integers(200)), itertools.product(
            *(range(low, high + 1) for low, high in box)
        )
        assert box.meets_curve(min_key, max_key) == any(
            min_key <= compute_z_order(point) <= max_key for point in box_points
        )
    assert Box((2**21, 2**21), (0, 0), (0, 0)).meets_curve(0, 0)


def test_z_order_interleaves_coordinate_bits(spark):
    points = list(itertools.product((0, 1, 6, 2**21 - 1), repeat=3))
    actual = table(spark, "x int, y int, z int", points).selectExpr("*", Z_ORDER_EXPR)
    assert rows(actual) == [(*point, compute_z_order(point)) for point in points]


def test_compaction_is_idempotent_and_preserves_rows_when_interrupted(
    store, add_days, expected, object_store
):
    store.compact()
    add_days(before=make_timestamp(3))
    store.compact()
    add_days(before=make_timestamp(9))
    assert store.days() == [make_timestamp(day).date() for day in range(1, 6)]

    with stopped_at("samples"):
        store.compact()
    assert len(input_files(store.samples())) > 3 and rows(store.samples()) == expected
    store.compact()
    assert len(input_files(store.samples())) == 1 and rows(store.samples()) == expected

    mtimes_before = get_file_mtimes(object_store)
    add_days(before=make_timestamp(9))
    store.compact()
    assert get_file_mtimes(object_store) == mtimes_before


def test_compaction_targets_file_size_and_small_box_queries_skip_most_files(
    store, add_days, expected
):
    add_days(before=make_timestamp(9))
    for target_bytes in (60_000, 10_000):
        store.compact(target_bytes)
        file_sizes = [file.stat().st_size for file in input_files(store.samples())]
        assert (
            target_bytes / 2 < np.mean(file_sizes) <= max(file_sizes) < 2 * target_bytes
        )

    assert rows(store.samples()) == expected
    for box in (
        Box((2, 5), (1, 3), (0, 1)),
        Box((7, 8), (7, 8), (7, 8)),
        Box((50, 60), (0, 9), (0, 9)),
    ):
        rows_in_box = [
            row
            for row in expected
            if all(low <= coord <= high for coord, (low, high) in zip(row[4:7], box))
        ]
        assert rows(store.samples(box)) == rows_in_box
        assert len(input_files(store.samples(box))) < len(file_sizes) / 3


def test_checksums_are_exact_for_short_and_long_vectors(spark):
    vectors = {
        length: [2**31 - 1 - n for n in range(length)] for length in (0, 1, 26, 27, 28)
    }
    schema = "volume_id bigint, variant string, neighbours array<int>"
    samples = table(
        spark, schema, [(length, "any", vector) for length, vector in vectors.items()]
    )
    assert rows(sample_checksums(samples), "volume_id", "checksum") == [
        (
            length,
            sum(position * value for position, value in enumerate(vector, start=1)),
        )
        for length, vector in vectors.items()
    ]
