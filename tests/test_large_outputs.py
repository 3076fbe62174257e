"""Tests that jobs whose output is far larger than their input do not shuffle or sort that output."""

import gzip
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import (
    catalogue,
    cells,
    make_plane_row,
    table,
    tiff,
    make_volume_text,
    voxels,
    write_files,
)
from tests.compare import rows
from tests.failures import get_operator_input_columns, executed_plans
from voxelmill.functions.batches import is_map_batches_output, map_batches
from voxelmill.functions.frames import CUBE, Frame
from voxelmill.functions.values import Mode
from voxelmill.learning.models import compute_class_moments
from voxelmill.operators import patches, profiles
from voxelmill.operators.samples import oriented_vectors
from voxelmill.operators.tiles import Tiling
from voxelmill.plans import queries, refresh, training_set
from voxelmill.plans.versions import VersionedTrainingSet
from voxelmill.reports.vectors import sample_totals
from voxelmill.session import cached
from voxelmill.sinks import data_files, plain_table
from voxelmill.sources.tables import DataFolder
from voxelmill.streaming.files import TrainingSetStream

# Volume 2 is deeper than a tile, so several tasks write its files. All voxels are labelled.
SHAPES = {1: (3, 2), 2: (3, 2)}
SCANS = {
    volume_id: (
        np.arange(depth * 6).reshape(depth, 2, 3) % 256,
        np.tile([[0, 9, 9], [1, 9, 9]], (depth, 1, 1)),
    )
    for volume_id, depth in {1: 2, 2: 70}.items()
}


@pytest.fixture
def texts(spark, tmp_path):
    files = {
        f"{volume_id}_image.txt": make_volume_text(*scan)
        for volume_id, scan in SCANS.items()
    }
    return catalogue(spark, SHAPES, "text"), write_files(tmp_path / "input", files)


@pytest.fixture
def stacks(spark, tmp_path):
    files = {
        f"{volume_id}_{channel}.tiff": tiff(pages)
        for volume_id, scan in SCANS.items()
        for channel, pages in zip(("image", "dist"), scan)
    }
    return catalogue(spark, SHAPES, "stack"), write_files(tmp_path / "input", files)


@pytest.fixture
def planes(spark):
    plane_rows = [
        make_plane_row(volume_id, channel, z, pixels.astype(np.int8).ravel().tolist())
        for volume_id, scan in SCANS.items()
        for channel, pages in zip(("image", "dist"), scan)
        for z, pixels in enumerate(pages)
    ]
    return table(spark, "scan_planes", plane_rows)


@pytest.fixture
def many_files(monkeypatch):
    monkeypatch.setattr(data_files, "_MANY_FILES", 8)


def expected_samples(size):
    return [
        (volume_id, *sample)
        for volume_id, scan in SCANS.items()
        for sample in brute_force.compute_oriented_samples(
            *map(cells, scan), SHAPES[volume_id], size
        )
    ]


def get_shuffled_or_sorted_columns(plans):
    return get_operator_input_columns("Exchange", plans) | get_operator_input_columns(
        "Sort", plans
    )


def test_published_lines_are_not_shuffled_or_sorted(texts, output):
    with executed_plans() as plans:
        manifest = training_set.publish_legacy_folders(*texts, CUBE, output)
    assert (
        rows(manifest.drop("folder"))
        == [(1, 1, 12, 4, True)] * 9 + [(2, 1, 420, 140, True)] * 9
    )
    assert "patch" in get_shuffled_or_sorted_columns(plans) and not {
        "text",
        "neighbours",
    } & get_shuffled_or_sorted_columns(plans)


def test_legacy_lines_from_stacks_are_not_shuffled_or_sorted(stacks, output):
    with executed_plans() as plans:
        lines = training_set.build_from_stacks(
            *stacks, CUBE, output, Mode.COMPAT
        ).collect()
    assert len(lines) == len(
        set(lines)
    ) == 9 * 432 and "text" not in get_shuffled_or_sorted_columns(plans)


def test_legacy_lines_from_text_are_not_shuffled_or_sorted(texts, output):
    with executed_plans() as plans:
        lines = training_set.build_from_text(
            *texts, CUBE, output, Mode.COMPAT
        ).collect()
    assert len(lines) == len(
        set(lines)
    ) == 9 * 432 and "text" not in get_shuffled_or_sorted_columns(plans)


@pytest.mark.usefixtures("many_files")
def test_samples_from_stacks_are_written_unsorted_and_read_without_file_discovery(
    stacks, output
):
    with executed_plans() as plans:
        stored_df = training_set.build_from_stacks(*stacks, CUBE, output)
    assert "neighbours" not in get_shuffled_or_sorted_columns(plans) and not any(
        output in file for file in stored_df.inputFiles()
    )
    assert rows(stored_df) == expected_samples((3, 3, 3))


@pytest.mark.usefixtures("many_files")
def test_samples_from_text_are_written_unsorted_and_read_without_file_discovery(
    texts, output
):
    with executed_plans() as plans:
        stored_df = training_set.build_from_text(*texts, CUBE, output)
    assert "neighbours" not in get_shuffled_or_sorted_columns(plans) and not any(
        output in file for file in stored_df.inputFiles()
    )
    assert rows(stored_df) == expected_samples((3, 3, 3))


def test_profiles_skip_out_of_bounds_tiles_and_use_zstd_compression(
    spark, planes, output
):
    with mock.patch.object(profiles, "gather", wraps=profiles.gather) as gather_spy:
        stored_df = training_set.build_axis_profiles(
            catalogue(spark, SHAPES, "planes"), planes, Frame(9, 9, 301), output
        )
    tiles = rows(
        gather_spy.call_args.args[0], "volume_id", "tile_x", "tile_y", "tile_z"
    )
    assert set(tiles) == {(1, 0, 0, 0), (2, 0, 0, 0), (2, 0, 0, 1)}
    footers = [
        pq.read_metadata(file) for file in Path(output, "samples").glob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert stored_df.count() == 432


def read_compressed_texts(root):
    """Return the decompressed text of each folder, asserting it holds only one gzip file and a _SUCCESS marker."""
    folders = list(Path(root).iterdir())
    assert all(
        {file.name for file in folder.iterdir()} == {"_SUCCESS", "part-00000.gz"}
        for folder in folders
    )
    contents = {
        folder.name: (folder / "part-00000.gz").read_bytes() for folder in folders
    }
    assert contents and all(contents.values())
    return {
        name: gzip.decompress(content).decode() for name, content in contents.items()
    }


def read_compressed_lines(root):
    return sorted(
        (folder, line)
        for folder, text in read_compressed_texts(root).items()
        for line in text.splitlines()
    )


@pytest.fixture
def query_output(output, monkeypatch):
    monkeypatch.setattr(queries, "fresh_folder", lambda spark, purpose: output)
    return output


def test_compressed_output_from_stacks_preserves_lines_and_reduces_size(
    stacks, tmp_path
):
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "packed"
    expected = training_set.build_from_stacks(
        *stacks, CUBE, str(plain_dir), Mode.COMPAT
    )
    lines = training_set.build_from_stacks(
        *stacks, CUBE, str(gzip_dir), Mode.COMPAT, compressed=True
    )
    assert rows(lines) == rows(expected) and read_compressed_lines(
        gzip_dir / "samples"
    ) == rows(expected, "folder", "line")
    plain_size, gzip_size = (
        sum(file.stat().st_size for file in root.glob("samples/*/*"))
        for root in (plain_dir, gzip_dir)
    )
    assert 3 * gzip_size < plain_size


def test_volume_without_samples_writes_nine_valid_gzip_files(spark, tmp_path, output):
    files = write_files(
        tmp_path / "input", {"1_image.txt": "5,~~0,", "2_image.txt": "5,~~2,"}
    )
    volumes = catalogue(spark, dict.fromkeys((1, 2), (1, 1)), "text")
    lines = training_set.build_from_text(
        volumes, files, Frame(1, 1, 1), output, Mode.COMPAT, compressed=True
    )
    text_by_folder = read_compressed_texts(f"{output}/samples")
    assert [
        text for folder, text in text_by_folder.items() if folder.startswith("2_")
    ] == [""] * 9
    assert text_by_folder["1_neighours"] == "((0,0,0),(5,foreground,List(5)))\n"
    assert (
        rows(lines, "folder", "line") == read_compressed_lines(f"{output}/samples")
        and len(text_by_folder) == 18
    )


@pytest.fixture
def sent_to_python(spark, monkeypatch):
    """Record the columns passed to mapInArrow, which Spark converts from rows to Arrow batches."""
    columns = set()
    dataframe_cls = type(spark.range(0))
    original = dataframe_cls.mapInArrow

    def record_columns(self, *args):
        columns.update(self.columns)
        return original(self, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", record_columns)
    return columns


def test_samples_from_stacks_are_written_directly_from_arrow_batches(
    stacks, output, sent_to_python
):
    assert rows(
        training_set.build_from_stacks(*stacks, CUBE, output)
    ) == expected_samples((3, 3, 3))
    assert "cells" in sent_to_python and "neighbours" not in sent_to_python


def test_cached_batches_are_not_recomputed_downstream(spark):
    mapped_df = map_batches(spark.range(3), lambda batches: batches, "id bigint")
    assert is_map_batches_output(mapped_df) and not is_map_batches_output(
        mapped_df.where("id > 0")
    )
    with cached(mapped_df):
        assert not is_map_batches_output(mapped_df)


@pytest.mark.usefixtures("many_files")
def test_samples_from_text_are_written_without_unused_min_max_stats(
    texts, output, sent_to_python
):
    with mock.patch.object(
        plain_table, "_revealed", wraps=plain_table._revealed
    ) as publish_spy:
        stored_df = training_set.build_from_text(*texts, CUBE, output)
    assert (
        rows(stored_df) == expected_samples((3, 3, 3))
        and "neighbours" not in sent_to_python
    )
    assert not [
        name
        for name in publish_spy.call_args.args[0].columns
        if name.startswith(("min_", "max_"))
    ]


def compute_control_totals(key_fn, samples):
    """Compute control totals per group for tuples that end in a label and a vector."""
    totals = {}
    for sample in samples:
        *_, label, vector = sample
        terms = np.array([1, label == "foreground", len(vector), sum(vector)])
        totals[key_fn(sample)] = totals.get(key_fn(sample), 0) + terms
    return sorted((*group, *sums.tolist()) for group, sums in totals.items())


def test_versions_are_written_and_aggregated_as_arrow_batches(
    spark, planes, output, sent_to_python
):
    store = VersionedTrainingSet(spark, output, CUBE)
    volumes = catalogue(spark, SHAPES, "planes")
    store.commit(1, planes.where("z < 5"), volumes)
    store.commit(2, planes.where("z >= 5"), volumes)
    assert rows(store.totals(2)) == compute_control_totals(
        lambda sample: (sample[0], sample[6]), expected_samples((3, 3, 3))
    )
    assert "cells" in sent_to_python and "neighbours" not in sent_to_python


def test_sample_totals_handle_empty_and_null_vectors(spark):
    vectors = [[], [2**31 - 1, 2**31 - 1], None, [], [5, None], [-3], []]
    samples = [(1, "a", "foreground", vector) for vector in vectors] + [
        (2, None, None, None)
    ]
    input_df = spark.createDataFrame(
        samples, "volume_id bigint, variant string, label string, neighbours array<int>"
    )
    totals = sample_totals(input_df.coalesce(1)).collect()
    assert set(totals) == {(1, "a", 7, 7, 5, 2**32 - 5), (2, None, 1, 0, None, None)}


def test_streamed_samples_are_written_and_aggregated_as_arrow_batches(
    spark, awkward_data_dir, output, sent_to_python
):
    data = DataFolder(spark, awkward_data_dir)
    job = TrainingSetStream(data.volumes(), output, CUBE)
    assert job.totals().isEmpty()
    sent_to_python.clear()
    job.catch_up(data.stream("volume_texts"))
    assert (
        rows(job.totals())
        == compute_control_totals(lambda sample: sample[:2], rows(job.result()))
        != []
    )
    assert "cells" in sent_to_python and "neighbours" not in sent_to_python


@pytest.mark.parametrize("is_centre", [False, True])
@pytest.mark.parametrize("spread", [1, 20, 100_000])
def test_packed_voxels_are_assigned_to_exactly_the_covering_tiles(is_centre, spread):
    tiling = Tiling((2, 1, 1), (8, 4, 4))
    positions = np.random.default_rng(1).integers(0, spread, (3, 200)) - 9
    packed = tiling.pack_arrays(positions, np.arange(200) - 100, is_centre)
    actual = []
    for index, tile in enumerate(zip(packed["tile_x"], packed["tile_y"])):
        coords, values = patches.unpack_patches(
            pa.ListArray.from_arrays([index, index + 1], packed["patch"])[0]
        )
        actual += [(*tile, *pos, value) for pos, value in zip(coords.T, values)]
    offsets = [(0, 0)] if is_centre else [(dx, dy) for dx in (-2, 2) for dy in (-1, 1)]
    expected = {
        ((x + 2 + dx) // 8, (y + 1 + dy) // 4, x, y, z, value)
        for value, (x, y, z) in enumerate(positions.T, start=-100)
        for dx, dy in offsets
    }
    assert sorted(actual) == sorted(expected)
