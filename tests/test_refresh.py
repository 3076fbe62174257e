"""Tests for upserting planes and incrementally refreshing the samples derived from them."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import catalogue, make_plane_row, table
from tests.compare import rows
from tests.failures import get_file_mtimes, input_files, stopped_at
from voxelmill import Frame
from voxelmill.plans.refresh import PlaneStore, SampleStore


def rebuilt(plane_rows, frame_size):
    """Recompute the expected samples for volume 1 (2 x 1 planes) from the latest revision of each plane."""
    channels = {"image": {}, "dist": {}}
    for _, channel, z, _, pixels, _, _ in sorted(plane_rows, key=lambda row: row[3]):
        channels[channel] |= {(x, 0, z): value % 256 for x, value in enumerate(pixels)}
    return [
        (1, *sample)
        for sample in brute_force.samples(
            channels["image"], channels["dist"], frame_size
        )
    ]


@pytest.fixture
def volumes(spark):
    return catalogue(spark, {1: (2, 1)})


def test_merge_upserts_only_new_planes_and_higher_revisions(spark, volumes, output):
    first_load = [make_plane_row(1, "image", z, [z, z], revision=2) for z in range(3)]
    second_load = [
        make_plane_row(1, "image", 0, [7, 7], revision=3),
        make_plane_row(1, "image", 1, [8, 8], revision=1),
        make_plane_row(1, "image", 2, [9], revision=3),
        make_plane_row(1, "image", 3, [-1, -1]),
    ]
    store = PlaneStore(spark, output)
    store.merge(1, table(spark, "scan_planes", first_load), volumes)
    store.merge(2, table(spark, "scan_planes", second_load), volumes)

    expected = [
        (0, [7, 7], "updated"),
        (1, [1, 1], "unchanged"),
        (2, [2, 2], "unchanged"),
        (3, [-1, -1], "inserted"),
    ]
    assert rows(store.current(), "z", "pixels", "action") == expected
    assert rows(store.quarantine.history(), "item", "reason") == [
        ("image plane 2 revision 3", "wrong_pixel_count")
    ]

    mtimes_before = get_file_mtimes(output)
    store.merge(2, table(spark, "scan_planes", second_load), volumes)
    assert get_file_mtimes(output) == mtimes_before
    store.merge(store.next_load(), table(spark, "scan_planes", second_load), volumes)
    assert rows(store.current(), "z", "pixels", "action") == [
        (z, pixels, "unchanged") for z, pixels, _ in expected
    ]


def test_merge_rejects_out_of_order_load(spark, volumes, output):
    store = PlaneStore(spark, output)
    planes_df = table(spark, "scan_planes", [make_plane_row(1, "image", 0, [1, 2])])
    store.merge(2, planes_df, volumes)
    with pytest.raises(ValueError, match="3 or higher"):
        store.merge(1, planes_df, volumes)


def test_change_feed_covers_updated_and_adjacent_planes(spark, volumes, output):
    first_load = [make_plane_row(1, "image", z, [z, 9]) for z in range(5)] + [
        make_plane_row(1, "dist", z, [0, 2]) for z in range(5)
    ]
    second_load = [
        make_plane_row(1, "image", 0, [50, 9], revision=2),
        make_plane_row(1, "dist", 4, [3, 4], revision=2),
    ]
    store = SampleStore(spark, output, Frame(1, 1, 3))
    store.refresh(1, table(spark, "scan_planes", first_load), volumes)
    store.refresh(2, table(spark, "scan_planes", second_load), volumes)

    assert rows(store.changes(2)) == [
        (1, 0, 0, 0, "update", 50, "foreground", [1, 50]),
        (1, 0, 0, 1, "update", 1, "foreground", [50, 2, 1]),
        (1, 0, 0, 4, "delete", None, None, None),
        (1, 1, 0, 4, "insert", 9, "background", [9, 9]),
    ]
    store.refresh(3, table(spark, "scan_planes", second_load), volumes)
    assert rows(store.changes(3)) == []
    assert rows(store.current()) == rebuilt(first_load + second_load, (1, 1, 3))


def test_refresh_matches_full_rebuild_after_out_of_order_revisions_and_failure(
    spark, volumes, output
):
    rng = np.random.default_rng(0)
    plane_rows = [
        make_plane_row(1, channel, z, rng.integers(-1, 6, 2).tolist(), revision)
        for channel in ("image", "dist")
        for z in range(16)
        for revision in (1, 2, 3)
    ]
    plane_rows = [plane_rows[index] for index in rng.permutation(len(plane_rows))]
    store = SampleStore(spark, output, Frame(3, 1, 5))

    store.refresh(1, table(spark, "scan_planes", plane_rows[:40]), volumes)
    with stopped_at("samples"):
        store.refresh(2, table(spark, "scan_planes", plane_rows[40:85]), volumes)
    store.refresh(3, table(spark, "scan_planes", plane_rows[85:90]), volumes)
    assert rows(store.current()) == rebuilt(plane_rows[:90], (3, 1, 5))
    uncompacted_files = set(input_files(store.current()))
    store.compact()
    assert rows(store.current()) == rebuilt(plane_rows[:90], (3, 1, 5))
    (compacted_file,) = input_files(store.current())
    assert compacted_file not in uncompacted_files
    store.refresh(4, table(spark, "scan_planes", plane_rows[90:]), volumes)
    assert rows(store.current()) == rebuilt(plane_rows, (3, 1, 5))


def test_single_plane_refresh_skips_unrelated_files(spark, volumes, object_store):
    first_load = [
        make_plane_row(1, channel, z, [z % 2, 9])
        for channel in ("image", "dist")
        for z in range(80)
    ]
    second_load = [make_plane_row(1, "image", 40, [50, 9], revision=2)]
    store = SampleStore(spark, object_store, Frame(1, 1, 3), file_bytes=500)
    store.refresh(1, table(spark, "scan_planes", first_load), volumes)

    files = input_files(store.planes.current()) + input_files(store.current())
    unrelated_files = (
        file
        for file in files
        if all(abs(z - 40) > 2 for z in pq.ParquetFile(file).read()["z"].to_pylist())
    )
    backups = {file: file.read_bytes() for file in unrelated_files}
    assert len(backups) > 0.8 * len(files)
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    store.refresh(2, table(spark, "scan_planes", second_load), volumes)
    for file, content in backups.items():
        file.write_bytes(content)
    assert rows(store.current()) == rebuilt(first_load + second_load, (1, 1, 3))
