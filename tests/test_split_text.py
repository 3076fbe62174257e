"""Tests for reading and repairing volume text in byte-range splits. The corrupted inputs are synthetic."""

import re
from pathlib import Path

import numpy as np
import pytest

from tests.awkward_data import VOLUME_TEXTS
from tests.builders import catalogue, make_volume_text, write_files
from tests.compare import rows
from tests.failures import get_file_mtimes
from voxelmill.plans.repair import repair_texts
from voxelmill.sources.volume_text import check_texts, texts_to_planes

LONG_RUNS = [
    f"1,2,3,-{'0' * 9000}7,~~{'0' * 50},0,9,+{'0' * 5000}200",
    f"1,2,3,4{'0' * 9000},~~0,0,9,9,",
    f"1,2,3,4,{'x' * 9000}~\n~0,0,9,9{'~' * 9001}",
    f"1,2,3,4{'\r\n' * 3000}~~0,0,9,9{',' * 300}",
    f"1,2,3,4{'~' * 9000}",
    f"1,2,3,4{'~' * 9001}",
]


def make_corrupted_texts(count):
    """Yield volume texts with a few random edits applied. Each kind of edit leaves some files readable."""
    rng = np.random.default_rng(0)
    edits = ["\n", "\r\n", "\n", "0", ",", "~", "~~", "5,", "-", "é", ""]
    for _ in range(count):
        text = make_volume_text(
            rng.integers(0, 256, 4 * rng.integers(1, 4)),
            rng.integers(0, 9, 4 * rng.integers(1, 4)),
        )
        for offset in rng.integers(0, len(text), rng.integers(3)):
            text = text[:offset] + rng.choice(edits) + text[offset + rng.integers(2) :]
        yield text[: rng.choice([len(text), len(text), len(text) - rng.integers(9)])]


CONTENTS = [*VOLUME_TEXTS, *make_corrupted_texts(120), *LONG_RUNS]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts_by_file_name = {
        f"{volume_id}_image.txt": text
        for volume_id, text in enumerate(CONTENTS)
        if text is not None
    }
    return write_files(tmp_path_factory.mktemp("texts"), texts_by_file_name)


@pytest.fixture(scope="module")
def volumes(spark):
    return catalogue(spark, dict.fromkeys(range(len(CONTENTS)), (2, 2)), "text")


def repaired(text):
    """Return the expected repaired text for a file with 2 x 2 planes, or None if it is unrecoverable."""
    sections = [
        section.rstrip(",").split(",")
        for section in re.sub("[\r\n]", "", text or "").split("~~")[:2]
    ]
    trimmed_sections = [tokens[: len(tokens) // 4 * 4] for tokens in sections]
    is_byte = (
        re.fullmatch("[+-]?0*[0-9]{1,3}", token) and -128 <= number(token) <= 255
        for token in sum(trimmed_sections, [])
    )
    if len(trimmed_sections) == 2 and all(trimmed_sections) and all(is_byte):
        return make_volume_text(
            *(list(map(number, tokens)) for tokens in trimmed_sections)
        )


def number(token):
    return int(re.sub("0{4,}", "000", token))


def test_repair_keeps_complete_planes_and_is_idempotent(
    spark, volumes, folder, tmp_path, output
):
    mtimes_before = get_file_mtimes(folder)
    manifest_df = repair_texts(volumes, folder, output, split_bytes=50, part_bytes=30)

    expected_texts = {
        volume_id: text
        for volume_id, text in enumerate(map(repaired, CONTENTS))
        if text
    }
    written_texts = {
        int(file.name.split("_")[0]): file.read_text()
        for file in Path(output, "texts").iterdir()
    }
    assert written_texts == expected_texts and get_file_mtimes(folder) == mtimes_before
    expected_manifest = [
        (volume_id, "rejected", None, None) for volume_id in range(len(CONTENTS))
    ]
    for volume_id, text in expected_texts.items():
        status = (
            "intact"
            if text == re.sub("[\r\n]", "", CONTENTS[volume_id])
            else "repaired"
        )
        expected_manifest[volume_id] = (
            volume_id,
            status,
            *(section.count(",") // 4 for section in text.split("~~")),
        )
    assert (
        rows(manifest_df, "volume_id", "status", "image_depth", "dist_depth")
        == expected_manifest
    )

    reasons = dict(
        rows(spark.read.parquet(f"{output}/quarantine"), "volume_id", "reason")
    )
    assert reasons.keys() == set(range(len(CONTENTS))) - expected_texts.keys()
    assert set(reasons.values()) == {
        "missing_or_empty",
        "bad_sections",
        "no_whole_plane",
        "bad_token",
    }
    rerun_manifest_df = repair_texts(
        volumes, f"{output}/texts", str(tmp_path / "again")
    ).dropna()
    assert rows(rerun_manifest_df, "volume_id", "crc32") == rows(
        manifest_df.dropna(), "volume_id", "crc32"
    )
    assert rows(rerun_manifest_df.select("status").distinct()) == [("intact",)]
