"""Tests for selecting the latest valid plane revisions and reshaping planes."""

import numpy as np

from tests.builders import catalogue, make_plane_row, make_random_cells, table, voxels
from tests.compare import rows
from voxelmill import Mode
from voxelmill.operators import planes
from voxelmill.sinks.quarantine import get_rejected_planes
from voxelmill.sources.plane_feed import check_planes, current_planes

PIXELS = [1, 2, 3, 4, 5, 6]


def checked(spark, plane_rows):
    return check_planes(
        table(spark, "scan_planes", plane_rows), catalogue(spark, {1: (3, 2)})
    )


def test_selects_latest_valid_revision(spark):
    plane_rows = [
        make_plane_row(1, "image", 0, PIXELS, revision=2),
        make_plane_row(1, "image", 0, PIXELS[::-1], revision=1),
        make_plane_row(1, "image", 0, None, revision=3),
        make_plane_row(1, "image", 0, PIXELS[1:], revision=4),
        make_plane_row(1, "image", 0, [None, *PIXELS[1:]], revision=5),
        make_plane_row(2, "dist", 7, PIXELS),
    ]
    assert rows(
        current_planes(checked(spark, plane_rows * 2)), "revision", "pixels"
    ) == [(2, PIXELS)]
    assert rows(
        get_rejected_planes(checked(spark, plane_rows * 2)),
        "volume_id",
        "item",
        "reason",
    ) == [
        (1, "image plane 0 revision 3", "no_pixels"),
        (1, "image plane 0 revision 4", "wrong_pixel_count"),
        (1, "image plane 0 revision 5", "null_pixel"),
        (2, "dist plane 7 revision 1", "unlisted_volume"),
    ]


def test_oriented_planes_match_numpy_rotations_and_flips(spark):
    expected = []
    for quarter_turns in range(4):
        rotated = np.rot90(np.reshape(PIXELS, (2, 3)), quarter_turns)
        for suffix, image in (("nomirror", rotated), ("mirror", np.fliplr(rotated))):
            expected.append(
                (
                    f"rotate{90 * quarter_turns}_{suffix}",
                    *image.shape[::-1],
                    image.ravel().tolist(),
                )
            )
    oriented_df = planes.orient_planes(
        current_planes(checked(spark, [make_plane_row(1, "dist", 0, PIXELS)]))
    )
    assert rows(oriented_df, "variant", "x_dim", "y_dim", "pixels") == sorted(expected)


def test_pack_planes_and_to_voxels_round_trip(spark):
    image = make_random_cells(
        np.random.default_rng(0),
        (3, 2, 9),
        [-(2**31), -1, 0, 255, 2**31 - 1],
        density=0.5,
    )
    voxels_df = voxels(spark, image)
    packed_df = planes.pack_planes(
        voxels_df.union(voxels_df), catalogue(spark, {1: (3, 2)})
    )
    assert rows(planes.to_voxels(packed_df, Mode.COMPAT).dropna()) == rows(voxels_df)
    assert all(
        len(row.pixels) == 6 and row.pixels.count(None) == row.missing_count
        for row in packed_df.collect()
    )


def test_slabs_split_at_missing_planes_and_concatenate_to_volume(spark):
    plane_rows = [make_plane_row(1, "image", z, [z] * 6) for z in (4, 2, 0, 3, 1)]
    plane_rows += [make_plane_row(1, "dist", z, PIXELS) for z in (3, 5)]
    current_df = current_planes(checked(spark, plane_rows))
    slabs = rows(
        planes.assemble_slabs(current_df, depth=3),
        "channel",
        "z_start",
        "plane_count",
        "pixels",
    )
    assert slabs == [
        ("dist", 3, 1, PIXELS),
        ("dist", 5, 1, PIXELS),
        ("image", 0, 3, [0] * 6 + [1] * 6 + [2] * 6),
        ("image", 3, 2, [3] * 6 + [4] * 6),
    ]
    assert rows(planes.assemble_volumes(current_df), "channel", "pixels") == [
        ("image", slabs[2][-1] + slabs[3][-1])
    ]
