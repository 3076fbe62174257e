"""Tests for the TIFF page reader. The corrupt files are synthetic."""

import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import java_images
from tests.builders import tiff
from voxelmill.sources.tiff import UnreadableImage, read_tiff

PAGES = np.arange(0, 252, 7).reshape(3, 3, 4)


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("rows_per_strip", [None, 1, 2, 2**32 - 1])
@pytest.mark.parametrize("deflate", [False, True])
def test_reads_same_pages_for_any_layout(order, rows_per_strip, deflate):
    np.testing.assert_array_equal(
        read_tiff(tiff(PAGES, order, rows_per_strip, deflate)), PAGES[..., None]
    )


def test_decodes_horizontal_differencing_predictor():
    differenced = tiff(
        np.diff(PAGES[:, :, ::-1], axis=2, prepend=0), deflate=True, tags={317: [2]}
    )
    np.testing.assert_array_equal(read_tiff(differenced), PAGES[:, :, ::-1, None])


def test_interleaves_separate_colour_planes():
    planar = tiff(
        [PAGES.reshape(9, 4)],
        rows_per_strip=3,
        tags={257: [3], 258: [8] * 3, 262: [2], 277: [3], 284: [2]},
    )
    np.testing.assert_array_equal(
        read_tiff(planar, any_encoding=True), [np.moveaxis(PAGES, 0, 2)]
    )


@pytest.mark.parametrize("deflate", [False, True])
def test_rejects_file_truncated_at_any_offset(deflate):
    content = tiff(PAGES, rows_per_strip=2, deflate=deflate)
    for length in range(len(content)):
        with pytest.raises(UnreadableImage):
            read_tiff(content[:length])


def make_cyclic_tiff():
    content = tiff(PAGES[:1])
    return content[:-4] + content[4:8]


def make_bad_checksum_tiff():
    content = bytearray(tiff(PAGES, deflate=True))
    content[struct.unpack_from("<I", content, 4)[0] - 1] ^= 1
    return bytes(content)


UNREADABLE_FILES = {
    "not an image": b"transfer stopped",
    "no pages": tiff([]),
    "16-bit": tiff(PAGES, tags={256: [2], 258: [16]}),
    "colour": tiff(PAGES, tags={257: [1], 258: [8, 8, 8], 262: [2], 277: [3]}),
    "palette": tiff(PAGES, tags={262: [3]}),
    "other compression": tiff(PAGES, tags={259: [32773]}),
    "short strip": tiff(PAGES, tags={279: [11]}),
    "too few strips": tiff(PAGES, tags={278: [1]}),
    "absurd size": tiff(PAGES, tags={256: [2**32 - 1], 257: [2**32 - 1]}),
    "looping pages": make_cyclic_tiff(),
    "bad checksum": make_bad_checksum_tiff(),
}


@pytest.mark.parametrize("content", UNREADABLE_FILES.values(), ids=UNREADABLE_FILES)
def test_rejects_unsupported_and_corrupt_files(content):
    with pytest.raises(UnreadableImage):
        read_tiff(content)


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from([1, 5, 8, 32773]),
    st.dictionaries(st.integers(0, 400), st.integers(0, 255), max_size=6),
)
def test_random_corruption_raises_only_unreadable_image(compression, mutations):
    content = bytearray(
        tiff(
            PAGES, rows_per_strip=2, deflate=compression == 8, tags={259: [compression]}
        )
    )
    for offset, byte in mutations.items():
        content[offset] = byte
    try:
        pages = read_tiff(bytes(content), any_encoding=True)
    except UnreadableImage:
        return
    assert all(page.dtype == np.uint8 and page.size > 0 for page in pages)


@pytest.mark.parametrize("compression", ["LZW", "PackBits", "Deflate", "ZLib"])
@pytest.mark.parametrize("samples", [1, 3])
def test_reads_files_from_java_encoder(spark, compression, samples):
    rng = np.random.default_rng(0)
    noisy_page = rng.integers(0, 256, (90, 130, samples))
    repetitive_page = rng.integers(0, 3, (90, 13, samples)).repeat(10, axis=1)
    pages = np.array([noisy_page, repetitive_page], np.uint8)
    content = java_images.write_pages(spark, pages, compression)
    np.testing.assert_array_equal(read_tiff(content, any_encoding=True), pages)
