"""Tests for reading TIFF stacks page by page. The corrupted files are synthetic."""

from pathlib import Path

import numpy as np
import pytest

from tests.builders import catalogue, tiff, make_volume_text, write_files
from tests.compare import rows
from voxelmill.plans.conversion import convert_stacks
from voxelmill.sources import stacks
from voxelmill.sources.tiff import iter_page_offsets, read_page

DEEP_STACK = np.random.default_rng(0).integers(0, 256, (150, 3, 4))
COMPRESSED_TIFF = tiff(DEEP_STACK, ">", rows_per_strip=2, deflate=True)
LATE_STRIP_OFFSET = COMPRESSED_TIFF.index(b"\x78\x9c", len(COMPRESSED_TIFF) * 9 // 10)

CONTENTS = {
    "1_image.tiff": COMPRESSED_TIFF,
    "1_dist.tiff": tiff(DEEP_STACK[:70] % 9),
    "2_image.tiff": COMPRESSED_TIFF[:LATE_STRIP_OFFSET]
    + bytes(2)
    + COMPRESSED_TIFF[LATE_STRIP_OFFSET + 2 :],
    "2_dist.tiff": tiff(DEEP_STACK[:2]),
    "3_image.tiff": COMPRESSED_TIFF[:-3],
    "3_dist.tiff": COMPRESSED_TIFF[:-4] + COMPRESSED_TIFF[4:8],
    "4_image.tiff": tiff([*DEEP_STACK[:40], [[1]]]),
    "4_dist.tiff": tiff(np.ones((2, 5, 5))),
    "5_image.tiff": b"not an image",
    "5_dist.tiff": tiff([]),
    "6_image.tiff": b"",
}


@pytest.fixture
def volumes(spark):
    return catalogue(spark, dict.fromkeys(range(1, 7), (4, 3)), "stack")


class ReadCountingBytes(bytes):
    """A bytes subclass that tracks the number of bytes read through slicing."""

    fetched = 0

    def __getitem__(self, byte_range):
        self.fetched += len(chunk := super().__getitem__(byte_range))
        return chunk


def test_offset_scan_and_page_read_fetch_only_required_bytes():
    pages = np.random.default_rng(0).integers(0, 256, (200, 40, 50))
    content = ReadCountingBytes(tiff(pages))
    offsets = list(iter_page_offsets(content))
    assert content.fetched == 8 + 6 * len(pages)

    content.fetched = 0
    np.testing.assert_array_equal(read_page(content, offsets[117])[..., 0], pages[117])
    assert content.fetched < 1.1 * pages[117].size


def test_split_conversion_writes_only_valid_pairs(spark, volumes, tmp_path, output):
    manifest_df = convert_stacks(
        volumes, write_files(tmp_path / "scans", CONTENTS), output, split=True
    )
    assert rows(manifest_df, "volume_id", "image_depth", "dist_depth") == [(1, 150, 70)]
    assert [file.read_text() for file in Path(output, "texts").iterdir()] == [
        make_volume_text(DEEP_STACK, DEEP_STACK[:70] % 9)
    ]
    assert ("2_dist.tiff", "partner_rejected") in rows(
        spark.read.parquet(f"{output}/quarantine"), "item", "reason"
    )
