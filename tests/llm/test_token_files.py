"""Round-trip tests for token files, checking for an exact match with token IDs from the `tokenizers` library."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.compare import sort_rows, rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_random_text,
    read_texts,
)
from voxelmill.llm import queries, token_files
from voxelmill.llm.rans import RansCoder, CorruptBlockError, scaled_frequencies
from voxelmill.llm.token_files import TokenFileLayout

TEXTS = {
    doc_id: make_random_text(doc_id, 20 + doc_id % 90)
    for doc_id in range(200, -100, -3)
}
SMALL_LAYOUT = TokenFileLayout(block_tokens=1500, shard_tokens=6000)


def make_coder(ids):
    return RansCoder(scaled_frequencies(np.bincount(ids, minlength=1)))


def stream(spark, folder):
    return b"".join(
        ids
        for _, ids in rows(token_files.read_documents(spark, folder), "start", "ids")
    )


@pytest.fixture(scope="module")
def expected(library_ids):
    return np.array(
        [
            token
            for doc_id in sorted(TEXTS)
            for token in (*library_ids(TEXTS[doc_id]), 2)
        ],
        "<u4",
    )


@pytest.fixture
def written(spark, tokenizer, output):
    token_files.write_tokens(
        documents(spark, TEXTS), tokenizer, 2, output, SMALL_LAYOUT
    )
    return output


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 255, 70_000]), max_size=300),
    st.integers(1, 9),
    st.data(),
)
def test_any_block_range_decodes_to_original_ids(id_list, checkpoint_steps, data):
    ids = np.array(id_list, np.uint32)
    coder = make_coder(ids)
    block = coder.encode(ids, checkpoint_steps)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids) + 3))
    assert coder.decode(block).tolist() == id_list
    assert coder.decode(block, start, end).tolist() == id_list[start:end]


def test_encoded_block_size_is_close_to_entropy_bound():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 1_000_000), 50_000).astype(
        np.uint32
    )
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    block = make_coder(ids).encode(ids)
    assert 8 * len(block) < 1.03 * len(ids) * -(probabilities @ np.log2(probabilities))
    assert np.array_equal(make_coder(ids).decode(block), ids)


def test_corruption_is_confined_to_one_checkpoint_interval():
    ids = np.random.default_rng(1).integers(0, 100, 20_000).astype(np.uint32)
    coder = make_coder(ids)
    # Simulate corruption by flipping one bit.
    block = bytearray(coder.encode(ids, checkpoint_steps=16))
    block[-8000] ^= 1
    assert np.array_equal(coder.decode(block, 0, 8000), ids[:8000])
    with pytest.raises(CorruptBlockError):
        coder.decode(block)


def test_rejects_id_missing_from_frequency_table():
    for unknown_id in (1, 3):
        with pytest.raises(ValueError, match="frequency table"):
            make_coder([0, 2]).encode(np.array([unknown_id], np.uint32))


def test_files_and_blocks_preserve_token_order(spark, written, expected):
    blocks = rows(
        token_files.read_index(spark, written),
        "file",
        "offset",
        "byte_count",
        "start",
        "n_tokens",
    )
    assert [start for *_, start, _ in blocks] == [
        0,
        *itertools.accumulate(row[-1] for row in blocks[:-1]),
    ]
    file_sizes = {
        name: sum(row[2] for row in file_blocks)
        for name, file_blocks in itertools.groupby(blocks, lambda row: row[0])
    }
    assert file_sizes == {
        file.name: file.stat().st_size for file in Path(written).glob("*.rans")
    }
    assert 1 < len(file_sizes) < len(blocks)
    assert stream(spark, written) == expected.tobytes()

    for start, end in (
        (0, 1),
        (1400, 9000),
        (len(expected) - 3, len(expected) + 5),
        (7, 7),
    ):
        actual = rows(token_files.read_range(spark, written, start, end))
        assert b"".join(ids for _, ids in actual) == expected[start:end].tobytes()


def test_rejects_overwrite_and_reports_corruption_location(spark, tokenizer, written):
    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents(spark, TEXTS), tokenizer, 2, written)
    # Simulate a truncated shard.
    shard = Path(written, "shard-000001.rans")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(
        Exception, match=r"shard-000001.rans at byte \d+: The block does not match"
    ):
        stream(spark, written)


def test_windows_of_any_length_cover_full_corpus(spark, written, expected):
    for length in (1, 128, 4000, len(expected), len(expected) + 1):
        starts = range(0, len(expected), length)
        actual = rows(token_files.read_windows(spark, written, length))
        assert actual == [
            (start, expected[start : start + length].tobytes()) for start in starts
        ]
    with pytest.raises(ValueError, match="at least one id"):
        token_files.read_windows(spark, written, 0)


def test_document_range_read_skips_unrelated_blocks(spark, written):
    all_rows = rows(token_files.read_documents(spark, written))
    # Deliberately empty the last shard so that reading it would fail.
    max(Path(written).glob("*.rans")).write_bytes(b"")
    for min_doc_id, max_doc_id in ((-500, -97), (-50, 20), (2, 2), (3, 4), (9, 1)):
        actual = rows(
            token_files.read_documents(spark, written, (min_doc_id, max_doc_id))
        )
        assert actual == [row for row in all_rows if min_doc_id <= row[0] <= max_doc_id]


def test_check_blocks_reports_exactly_the_corrupt_blocks(spark, written):
    assert set(rows(token_files.check_blocks(spark, written), "fault")) == {(None,)}
    # Simulate a bit flip, a truncated shard and a missing shard.
    corrupt_shard, truncated_shard, missing_shard = sorted(
        Path(written).glob("*.rans")
    )[:3]
    content = bytearray(corrupt_shard.read_bytes())
    content[100] ^= 1
    corrupt_shard.write_bytes(content)
    truncated_shard.write_bytes(truncated_shard.read_bytes()[:10])
    missing_shard.unlink()

    results = rows(token_files.check_blocks(spark, written), "file", "offset", "fault")
    missing_blocks = {
        (name, offset)
        for name, offset, _ in results
        if name in (truncated_shard.name, missing_shard.name)
    }
    assert {
        (name, offset) for name, offset, fault in results if fault
    } == missing_blocks | {(corrupt_shard.name, 0)}
    assert {fault for name, _, fault in results if name == missing_shard.name} == {
        "The file is missing"
    }


def test_empty_corpus_has_no_windows_or_blocks(spark, tokenizer, output):
    token_files.write_tokens(
        documents(spark, TEXTS).where("false"), tokenizer, 2, output
    )
    assert (
        rows(token_files.read_windows(spark, output, 8))
        == rows(token_files.check_blocks(spark, output))
        == []
    )


def test_task_retry_after_partial_write_produces_same_output(
    spark, tokenizer, output, expected, monkeypatch
):
    original_in_blocks = token_files._in_blocks

    def fail_on_first_attempt(*args):
        for block in original_in_blocks(*args):
            yield block
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    monkeypatch.setattr(token_files, "_in_blocks", fail_on_first_attempt)
    token_files.write_tokens(
        documents(spark, TEXTS), tokenizer, 2, output, SMALL_LAYOUT
    )
    assert stream(spark, output) == expected.tobytes()


def test_stored_tokens_match_reference_on_sample_corpus(spark, data_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts(data_dir).items()):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.stored_tokens(spark, data_dir)) == expected


def test_handles_edge_case_documents(spark, tokenizer, library_ids, output):
    token_files.write_tokens(
        make_edge_case_documents(spark), tokenizer, 70_000, output, SMALL_LAYOUT
    )
    actual = rows(token_files.read_documents(spark, output), "start", "doc_id", "ids")
    expected = sort_rows(
        (i, np.array([*library_ids(text), 70_000], "<u4").tobytes())
        for i, text in make_edge_case_pairs()
    )
    assert [row[1:] for row in actual] == expected
    assert [row[0] for row in actual] == [
        0,
        *itertools.accumulate(len(ids) // 4 for _, ids in expected[:-1]),
    ]
    rows_with_doc_id = rows(
        token_files.read_documents(spark, output, (-(2**63), 2**63 - 1)),
        "start",
        "doc_id",
        "ids",
    )
    assert rows_with_doc_id == [row for row in actual if row[1] is not None]
