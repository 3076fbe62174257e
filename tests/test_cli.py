"""End-to-end tests for the CLI and the README example, run against real directories."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.streaming import StreamingQueryManager

from tests import brute_force
from tests.builders import cells, tiff, write_files
from tests.compare import assert_matches_sql, rows, run_sql
from voxelmill.cli import main
from voxelmill.plans import sql

IMAGE = np.arange(120, 132).reshape(2, 2, 3)
DIST = IMAGE % 6
SAMPLE_COLUMNS = (
    "variant",
    "src_x",
    "src_y",
    "x",
    "y",
    "z",
    "brightness",
    "label",
    "neighbours",
)


def run(command):
    main(command.split())


@pytest.fixture
def scans(tmp_path):
    contents = {
        "1_image.tiff": tiff(IMAGE),
        "1_dist.tiff": tiff(DIST),
        "2_dist.tiff": tiff(DIST),
    }
    contents["again/1_image.tiff"] = tiff(DIST)
    return write_files(tmp_path / "scans", contents)


def test_publish_quarantines_file_with_duplicate_number(spark, tmp_path, output):
    input_dir = write_files(
        tmp_path / "texts", {"a/1_image.txt": "5,~~0,", "b/1_image.txt": "6,~~2,"}
    )
    run(f"publish {input_dir} 1 1 1 {output} --shape 1 1")
    assert (
        rows(spark.read.parquet(f"{output}/manifest"), "line_count", "complete")
        == [(1, True)] * 9
    )
    assert rows(spark.read.parquet(f"{output}/quarantine"), "item", "reason") == [
        ("b/1_image.txt", "duplicate_number")
    ]


@pytest.mark.parametrize("options", ["", "--resume --split"])
def test_compat_build_from_stacks_then_reload(spark, scans, tmp_path, options):
    run(
        f"build {scans} 3 3 3 {tmp_path}/built --shape 3 2 --stacks --mode compat {options}"
    )
    run(f"reload {tmp_path}/built/samples {tmp_path}/table")

    expected = brute_force.compat_samples(
        cells(IMAGE.astype(np.int8)), cells(DIST), (3, 2), (3, 3, 3)
    )
    actual = spark.read.parquet(f"{tmp_path}/table/samples").where(
        "variant LIKE 'rotate%'"
    )
    assert rows(actual, "variant", *SAMPLE_COLUMNS[3:]) == sorted(
        (sample[0], *sample[3:]) for sample in expected
    )


def test_streaming_publish_ingests_volumes_added_after_startup(
    spark, tmp_path, output, monkeypatch
):
    def process_new_file_and_stop(streams):
        write_files(tmp_path, {"7_image.txt": "5,~~0,"})
        (tmp_path / "7_image.txt").rename(tmp_path / "texts" / "7_image.txt")
        (query,) = streams.active
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    (tmp_path / "texts").mkdir()
    monkeypatch.setattr(
        StreamingQueryManager, "awaitAnyTermination", process_new_file_and_stop
    )
    main(
        [
            *f"publish {tmp_path}/texts 1 1 1 {output} --shape 1 1 --resume --every".split(),
            "1 second",
        ]
    )
    assert (
        Path(output, "samples/7_neighours/part-00000").read_text()
        == "((0,0,0),(5,foreground,List(5)))\n"
    )


def test_repair_rewrites_truncated_text(spark, tmp_path, output):
    # The input text is deliberately truncated.
    run(
        f"repair {write_files(tmp_path / 'texts', {'1_image.txt': '200,+07,~~0,1,2'})} {output} --shape 2 1"
    )
    assert Path(output, "texts/1_image.txt").read_text() == "-56,7,~~0,1,"


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("repair {} {}", "texts/1_image.txt"),
        ("publish {} 1 1 1 {} --resume", "samples/1_rotate0_mirror/part-00000"),
    ],
)
def test_verify_fails_on_corrupt_file(spark, tmp_path, output, command, written):
    input_dir = write_files(
        tmp_path / "texts", {"1_image.txt": "5,~~0,", "2_image.txt": "5,"}
    )
    run(f"{command.format(input_dir, output)} --shape 1 1")
    run(f"verify {output} {tmp_path}/sound")
    # Simulate a corrupt output file.
    Path(output, written).write_text(
        Path(output, written).read_text().replace("5", "6")
    )
    with pytest.raises(SystemExit, match="damaged files: 1"):
        run(f"verify {output} {tmp_path}/damaged")


def test_commit_then_checkout(spark, awkward_data_dir, tmp_path, output):
    run(
        f"commit {awkward_data_dir} 3 3 5 {tmp_path}/store --version 2 --before 2025-03-15"
    )
    run(f"checkout {tmp_path}/store 3 3 5 {output} --version 2")
    totals = run_sql(
        f"FROM ({sql.COMMIT_TRAINING_VERSIONS}) WHERE version = 2", awkward_data_dir
    )
    assert (
        spark.read.parquet(output).count()
        == sum(totals["sample_count"].to_pylist())
        > 0
    )


def test_daily_then_box(spark, awkward_data_dir, tmp_path, output):
    run(
        f"daily {awkward_data_dir} 3 3 3 {tmp_path}/store --before 2025-04-01 --compact 1"
    )
    run(f"box {tmp_path}/store 3 3 3 {output} --x 4 11 --y 2 7 --z 1 3")
    totals = run_sql(sql.COMPACT_TRAINING_SET, awkward_data_dir)
    assert (
        spark.read.parquet(output).count() == sum(totals["box_count"].to_pylist()) > 0
    )


def test_bucket_then_join(spark, awkward_data_dir, tmp_path, output):
    for channel in ("image", "dist"):
        run(
            f"bucket {awkward_data_dir} {tmp_path}/{channel} --channel {channel} --buckets 3"
        )
    run(f"join {tmp_path}/image {output} --tracing {tmp_path}/dist")
    assert_matches_sql(
        spark.read.parquet(output), sql.JOIN_BUCKETED_CHANNELS, awkward_data_dir
    )


def test_readme_example_produces_expected_samples(spark, scans, tmp_path, monkeypatch):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text("utf-8"),
        re.S,
    )
    replacements = {
        '"scans"': repr(scans),
        '"samples"': f'"{tmp_path}/samples"',
        "512, y_dim=512": "3, y_dim=2",
    }
    for old, new in replacements.items():
        example = example.replace(old, new)
    monkeypatch.setattr("voxelmill.session.build_session", lambda: spark)
    exec(example, {})
    expected = brute_force.compute_oriented_samples(
        cells(IMAGE), cells(DIST), (3, 2), (5, 5, 3)
    )
    assert rows(spark.read.parquet(f"{tmp_path}/samples"), *SAMPLE_COLUMNS) == expected


def test_rejects_existing_output(spark, scans, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(f"convert {scans} {scans}")
    assert "Refusing to overwrite" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "",
        "build in out",
        "build in 3 three 3 out",
        "build in 3 -3 3 out",
        "build in 3 3 3 out --resume --waves 0",
        "repair in out --resume",
        "publish in 3 3 3 out --file-edge 8 8 8",
        "convert in out --every 1minute",
        "commit in 3 3 3 out",
        "daily in 3 3 3 out --before yesterday",
        "query nothing in out",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
