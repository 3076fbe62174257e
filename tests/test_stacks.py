"""Tests for listing, validating, decoding and converting image stacks. The corrupted files are synthetic."""

from pathlib import Path

import numpy as np
import pytest

from tests import brute_force, java_images
from tests.builders import (
    catalogue,
    cells,
    make_timestamp,
    make_stack_file_row,
    table,
    tiff,
    make_volume_text,
    write_files,
)
from tests.compare import rows
from voxelmill import Mode
from voxelmill.plans import queries as jobs
from voxelmill.plans.conversion import convert_stacks
from voxelmill.sources import queries, stacks
from voxelmill.sources.files import read_stack_files
from voxelmill.sources.tables import DataFolder

PAGES = np.arange(190, 214).reshape(2, 3, 4)


def test_only_exact_file_name_matches_are_listed_and_paired(spark):
    valid_paths = [
        "a/7_image.tiff",
        "a/7_dist.tiff",
        "b/7_dist.tiff",
        "a/007_image.tiff",
        "8_image.tiff",
    ]
    invalid_paths = [
        "a/7_IMAGE.tiff",
        "a/7_image.tiff.tmp",
        "a/x7_image.tiff",
        "a/7_image.tiff\n",
        "9" * 19 + "_dist.tiff",
    ]
    file_rows = [
        make_stack_file_row(path, b"data", make_timestamp(index))
        for index, path in enumerate(valid_paths + invalid_paths, start=1)
    ]
    files_df = table(
        spark, "stack_files", [*file_rows, make_stack_file_row("8_dist.tiff", b"")]
    )

    assert rows(stacks.list_volumes(files_df), "path") == sorted(
        (path,) for path in valid_paths
    )
    assert rows(stacks.pair_volumes(files_df).drop("ready_at")) == [
        ("a/7_image.tiff", "a/7_dist.tiff", 7, 8)
    ]
    assert rows(stacks.infer_catalogue(files_df, 4, 3)) == [
        (7, 4, 3, "a/7_image.tiff", "a/7_dist.tiff"),
        (8, 4, 3, "8_image.tiff", "8_dist.tiff"),
    ]


@pytest.mark.parametrize(
    ("mode", "oversized"), [(Mode.GEOMETRIC, "shape_mismatch"), (Mode.COMPAT, "ok")]
)
def test_every_expected_file_gets_a_status(spark, mode, oversized):
    cases = {
        "1_image.tiff": (tiff(PAGES), "ok", 2),
        "1_dist.tiff": (tiff(PAGES.swapaxes(1, 2)), oversized, 2),
        "2_image.tiff": (tiff([*PAGES, [[1]]]), "shape_mismatch", 3),
        "2_dist.tiff": (tiff(PAGES)[:-5], "unsupported_format", None),
        "3_image.tiff": (b"", "missing_or_empty", None),
        "3_dist.tiff": (None, "missing_or_empty", None),
        "4_image.tiff": (tiff(np.ones((1, 5, 5))), oversized, 1),
    }
    file_rows = [
        make_stack_file_row(path, content) for path, (content, _, _) in cases.items()
    ]
    file_rows.append(make_stack_file_row("9_image.tiff", b"?"))
    volumes_df = catalogue(spark, dict.fromkeys((1, 2, 3, 4), (4, 3)), "stack")
    checked_df = stacks.check_stacks(
        volumes_df, table(spark, "stack_files", file_rows), mode
    )
    expected = [(path, *outcome) for path, (_, *outcome) in cases.items()] + [
        ("4_dist.tiff", "missing_or_empty", None)
    ]
    assert rows(checked_df, "path", "status", "page_count") == sorted(expected)


def test_read_any_format_returns_planes_or_error_status(spark):
    contents = {
        "1_image.tiff": tiff(PAGES),
        "1_dist.tiff": b"\x89PNG\r\n",
        "2_image.tiff": tiff(PAGES)[:-5],
    }
    files_df = table(
        spark,
        "stack_files",
        [make_stack_file_row(*entry) for entry in contents.items()],
    )
    result_df = stacks.read_any_format(
        catalogue(spark, dict.fromkeys((1, 2), (4, 3)), "stack"), files_df
    )
    assert rows(result_df, "path", "format", "status", "z") == [
        ("1_dist.tiff", "png", "no_decoder", None),
        ("1_image.tiff", "tiff", "ok", 0),
        ("1_image.tiff", "tiff", "ok", 1),
        ("2_dist.tiff", None, "missing_or_empty", None),
        ("2_image.tiff", "tiff", "unsupported_format", None),
    ]


def test_compat_mode_keeps_leading_bytes_instead_of_cropping(spark):
    files_df = table(
        spark, "stack_files", [make_stack_file_row("1_image.tiff", tiff(PAGES))]
    )
    planes_df = stacks.stack_planes(
        stacks.check_stacks(
            catalogue(spark, {1: (2, 2)}, "stack"), files_df, Mode.COMPAT
        )
    )
    assert rows(planes_df, "z", "z_dim", "pixels") == [
        (0, 2, [-66, -65, -64, -63]),
        (1, 2, [-54, -53, -52, -51]),
    ]


def test_read_stack_files_returns_relative_paths(spark, tmp_path):
    contents = {
        "1_image.tiff": b"a",
        "prüfung/copy of 2_dist.tiff": b"bc",
        "k=v/50%.tiff": b"d",
    }
    files_df = read_stack_files(spark, write_files(tmp_path / "scans ä", contents))
    assert rows(files_df.drop("modified_at")) == sorted(
        (path, len(data), data) for path, data in contents.items()
    )


def test_conversion_writes_valid_pairs_and_quarantines_invalid_pairs(
    spark, tmp_path, output
):
    contents = {
        "1_image.tiff": tiff(PAGES, ">", deflate=True),
        "1_dist.tiff": tiff(PAGES[:1] % 5),
        "2_image.tiff": tiff(PAGES),
        "2_dist.tiff": b"not an image",
    }
    input_dir = write_files(tmp_path / "input", contents)
    volumes_df = catalogue(spark, {1: (4, 3), 2: (4, 3)}, "stack")

    manifest_df = convert_stacks(volumes_df, input_dir, output)

    assert rows(manifest_df, "volume_id", "file_name", "image_depth", "dist_depth") == [
        (1, "1_image.txt", 2, 1)
    ]
    written_texts = {
        file.name: file.read_text() for file in Path(output, "texts").iterdir()
    }
    assert written_texts == {"1_image.txt": make_volume_text(PAGES, PAGES[:1] % 5)}
    assert rows(spark.read.parquet(f"{output}/quarantine"), "item", "reason") == [
        ("2_dist.tiff", "unsupported_format"),
        ("2_image.tiff", "partner_rejected"),
    ]
    with pytest.raises(FileExistsError):
        convert_stacks(volumes_df, input_dir, output)


@pytest.fixture(scope="module")
def sample_stacks(spark, data_dir):
    """Return {(volume_id, channel): (file record, pages)} for the sample files the Java reference decoder can read."""
    data = DataFolder(spark, data_dir)
    files = (
        stacks.list_expected_stacks(data.volumes())
        .join(data.table("stack_files"), "path")
        .toArrow()
        .to_pylist()
    )
    decoded = (
        (file, java_images.read_pages(spark, file["content"] or b"")) for file in files
    )
    return {
        (file["volume_id"], file["channel"]): (file, pages)
        for file, pages in decoded
        if pages
    }


def expected_planes(sample_stacks, is_valid_page, dtype):
    return sorted(
        (
            *key,
            z,
            len(pages),
            page.ravel()[: file["x_dim"] * file["y_dim"]].view(dtype).tolist(),
        )
        for key, (file, pages) in sample_stacks.items()
        if all(is_valid_page(file, page) for page in pages)
        for z, page in enumerate(pages)
    )


def has_shape(file, page):
    return page.shape == (file["y_dim"], file["x_dim"], 1)


def has_enough_bytes(file, page):
    return page.size >= file["x_dim"] * file["y_dim"]


@pytest.fixture(scope="module")
def plain_stacks(spark, sample_stacks):
    """Return the greyscale sample stacks that are uncompressed or Deflate-compressed."""
    return {
        key: (file, pages)
        for key, (file, pages) in sample_stacks.items()
        if pages[0].shape[2] == 1
        and java_images.compression(spark, file["content"]) in (1, 8)
    }


def get_complete_pairs(plain_stacks, is_valid_page):
    """Return {volume_id: (latest modified_at, image array, distance array)} for volumes with both channels valid."""
    valid_keys = {
        key
        for key, (file, pages) in plain_stacks.items()
        if all(is_valid_page(file, page) for page in pages)
    }
    pairs = {}
    for volume_id in {
        volume_id
        for volume_id, _ in valid_keys
        if {(volume_id, "image"), (volume_id, "dist")} <= valid_keys
    }:
        channel_stacks = [
            plain_stacks[volume_id, channel] for channel in ("image", "dist")
        ]
        arrays = [
            np.array(
                [np.resize(page, (file["y_dim"], file["x_dim"])) for page in pages]
            )
            for file, pages in channel_stacks
        ]
        pairs[volume_id] = (
            max(file["modified_at"] for file, _ in channel_stacks),
            *arrays,
        )
    return pairs


def test_decoded_sample_stacks_match_reference_decoder(
    spark, data_dir, sample_stacks, plain_stacks
):
    columns = "volume_id", "channel", "z", "z_dim", "pixels"
    assert len(plain_stacks) < len(sample_stacks)
    assert rows(queries.read_stacks(spark, data_dir), *columns) == expected_planes(
        plain_stacks, has_shape, np.uint8
    )
    compat_df = queries.read_stacks_compat(spark, data_dir)
    any_format_df = queries.read_stacks_any_format(spark, data_dir)
    assert rows(compat_df, *columns) == expected_planes(
        plain_stacks, has_enough_bytes, np.int8
    )
    assert rows(any_format_df.where("status = 'ok'"), *columns) == expected_planes(
        sample_stacks, has_enough_bytes, np.int8
    )

    readable_df = queries.validate_stacks(spark, data_dir).where(
        "page_count IS NOT NULL"
    )
    assert rows(readable_df, "volume_id", "channel", "status", "page_count") == sorted(
        (
            *key,
            "ok" if all(has_shape(file, page) for page in pages) else "shape_mismatch",
            len(pages),
        )
        for key, (file, pages) in plain_stacks.items()
    )


@pytest.mark.parametrize(
    ("query", "fits"),
    [(jobs.convert_stacks, has_shape), (jobs.convert_stacks_compat, has_enough_bytes)],
)
def test_converts_sample_stacks_to_volume_text(
    spark, data_dir, plain_stacks, query, fits
):
    assert rows(query(spark, data_dir)) == sorted(
        (
            volume_id,
            f"{volume_id}_image.txt",
            len(image),
            len(dist),
            make_volume_text(image, dist),
        )
        for volume_id, (_, image, dist) in get_complete_pairs(
            plain_stacks, fits
        ).items()
    )


def test_converts_sample_stacks_to_training_set(spark, data_dir, plain_stacks):
    result_table = jobs.stacks_to_training_set(spark, data_dir).toArrow()
    assert sorted(zip(*result_table.to_pydict().values())) == sorted(
        (volume_id, *sample)
        for volume_id, (_, image, dist) in get_complete_pairs(
            plain_stacks, has_shape
        ).items()
        for sample in brute_force.compute_oriented_samples(
            cells(image), cells(dist), image.shape[:0:-1], (3, 3, 3)
        )
    )


def test_converts_sample_stacks_to_legacy_text(spark, data_dir, plain_stacks):
    expected = []
    for volume_id, (_, image, dist) in get_complete_pairs(
        plain_stacks, has_enough_bytes
    ).items():
        channels = cells(image.view(np.int8)), cells(dist.view(np.int8))
        for variant, _, _, *sample, vector in brute_force.compat_samples(
            *channels, image.shape[:0:-1], (3, 3, 3)
        ):
            line = "(({},{},{}),({},{},List({})))".format(
                *sample, ", ".join(map(str, vector))
            )
            suffixes = (
                [variant, "neighours"] if variant == "rotate0_nomirror" else [variant]
            )
            expected += [
                (volume_id, f"{volume_id}_{suffix}", line) for suffix in suffixes
            ]
    result_table = jobs.stacks_to_training_set_compat(spark, data_dir).toArrow()
    assert sorted(zip(*result_table.to_pydict().values())) == sorted(expected)
