"""Tests that every operator and stage processes a 5 MB text without truncation. Each result depends on the end of the text.

The text and its password are synthetic test data.
"""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.builders import table
from tests.compare import rows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_random_text
from voxelmill.llm import queries

PASSAGE = make_random_text("passage", 60)
PASSWORD = "made-up-0000"
BODY = "\n".join(f"{make_random_text(line, 700)}." for line in range(900))
LONG_TEXT = f"{BODY}\n{PASSAGE}\npassword={PASSWORD} !\nReleased under the MIT License."
TEXTS = {1: f"{make_random_text('opening', 80)} {PASSAGE}", 2: LONG_TEXT}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    assert len(LONG_TEXT.encode()) > 5_000_000
    corpus_dir = tmp_path_factory.mktemp("long")
    documents(spark, TEXTS).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", [(1, 0), (2, 1)]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def of_long_text(spark, corpus):
    return lambda query, *columns: rows(
        query(spark, corpus).where("doc_id = 2"), *columns
    )


def test_tokenization_processes_full_text(of_long_text, library_ids):
    ids = np.array([*library_ids(LONG_TEXT), 2], "<u4")
    decoded = of_long_text(queries.token_round_trip, "n_tokens", "decoded_sha256")
    assert decoded == [(len(ids) - 1, brute_force.sha256(LONG_TEXT))]
    assert of_long_text(queries.stored_tokens, "n_tokens", "ids_crc32") == [
        (len(ids), zlib.crc32(ids))
    ]
    assert of_long_text(queries.packed_pieces, "start", "ids_crc32")[-1] == (
        len(ids) - 1024,
        zlib.crc32(ids[-1024:]),
    )


def test_deduplication_processes_full_text(of_long_text):
    assert of_long_text(queries.near_duplicate_groups, "fingerprint") == [
        (f"{brute_force.simhash(LONG_TEXT):016x}",)
    ]
    assert of_long_text(queries.repeated_passages, "n_words", "n_removed") == [
        (len(LONG_TEXT.split()), 60)
    ]


def test_quality_and_language_queries_process_full_text(of_long_text):
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert of_long_text(queries.quality_verdicts, *metric_columns) == [
        brute_force.compute_quality_metrics(LONG_TEXT)
    ]
    assert of_long_text(queries.quality_scores, "predicted") == [(1,)]
    assert of_long_text(queries.document_languages, "lang_pred") == [("xx",)]


def test_pipeline_removes_duplicate_passage_and_redacts_password(
    of_long_text, library_tokenizer
):
    ids = np.frombuffer(
        b"".join(ids for _, ids in of_long_text(corpus_pipeline.run, "piece", "ids")),
        "<u4",
    )
    expected = LONG_TEXT.replace(PASSAGE, "").replace(PASSWORD, "[REDACTED]")
    assert library_tokenizer.decode(ids[:-1].tolist()).split() == expected.split()
