"""Tests for language identification, evaluated on held-out documents."""

import random
import string
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.builders import table
from tests.compare import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_random_text,
    read_rows,
)
from voxelmill.llm import language, queries, training
from voxelmill.llm.tables import read_table

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "on"),
    "bb": ("ver", "ung", "sch", "on"),
    "cc": ("ко", "на", "ст"),
}
SMALL_TRAINING_CONFIG = language.TrainingConfig(max_rows=90, feature_bits=12)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return an imbalanced corpus of three synthetic languages, with duplicates and rows unusable for training."""
    languages = ["aa"] * 400 + ["bb"] * 100 + ["cc"] * 2
    labelled_rows = [
        (i, make_random_text(i, 30, SYLLABLES[lang]), lang, None, None)
        for i, lang in enumerate(languages)
    ]
    invalid_rows = [
        (900, None, "dd", None, None),
        (901, "123", "ee", None, None),
        (902, "text", None, None, None),
    ]
    return table(
        spark, DOCUMENT_SCHEMA, labelled_rows + labelled_rows[:5] + invalid_rows
    )


def test_predicts_language_of_held_out_documents(spark, data_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    masked_lang = when(is_held_out, "zz").otherwise(col("lang"))
    read_table(spark, data_dir, "documents").withColumn(
        "lang", masked_lang
    ).write.parquet(f"{tmp_path}/documents.parquet")
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")
    }

    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    held_out_rows = [row for row in predictions if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == true_labels[row.doc_id] for row in held_out_rows]
    )
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_capped_sample_keeps_rare_language_and_is_independent_of_partitioning(
    lopsided, monkeypatch
):
    monkeypatch.setattr(training, "SHARD_ROWS", 40)
    model, repartitioned_model = (
        language.train(docs, SMALL_TRAINING_CONFIG)
        for docs in (lopsided, lopsided.repartition(7))
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [
        model.predict(make_random_text(-1, 10, syllables))[0]
        for syllables in SYLLABLES.values()
    ] == list(SYLLABLES)
    assert (
        np.array_equal(model.weights, repartitioned_model.weights)
        and model.temperature == repartitioned_model.temperature != 1
    )


def test_l1_penalty_produces_sparse_weights(lopsided):
    baseline, regularised = (
        language.train(lopsided, language.TrainingConfig(90, 12, passes=1, l1=l1))
        for l1 in (0, 0.1)
    )
    assert (
        0
        < np.count_nonzero(regularised.weights)
        < np.count_nonzero(baseline.weights) / 2
    )


def test_predictions_match_reference_and_ties_resolve_to_first_language(
    spark, lopsided
):
    model = language.train(lopsided, SMALL_TRAINING_CONFIG)
    texts = {
        i: f"{make_random_text(i, i % 5, SYLLABLES['aa']).upper()}, 12 {make_random_text(i, 2, SYLLABLES['bb'])}!"
        for i in range(30)
    }
    for doc_id, lang, score in rows(
        language.identify_languages(documents(spark, texts), model)
    ):
        probabilities = brute_force.compute_language_probabilities(texts[doc_id], model)
        assert (lang, score) == (
            max(probabilities, key=probabilities.get),
            pytest.approx(max(probabilities.values()), rel=1e-4),
        )
    assert replace(model, weights=0 * model.weights).predict("verung") == (
        "aa",
        pytest.approx(1 / 3),
    )


def test_weight_count_is_bounded_with_over_a_thousand_languages(spark):
    rng = random.Random(0)
    syllables_by_lang = {
        f"x{i:04}": [
            "".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(3)
        ]
        for i in range(1200)
    }
    labelled_rows = [
        (i, make_random_text(i, 8, syllables_by_lang[lang]), lang, None, None)
        for i, lang in enumerate([*syllables_by_lang] * 3)
    ]
    model = language.train(
        table(spark, DOCUMENT_SCHEMA, labelled_rows),
        language.TrainingConfig(max_weights=60_000, passes=1),
    )
    assert model.languages == tuple(syllables_by_lang)
    assert len(model.weights) <= 60_000 + len(syllables_by_lang)
    assert (
        np.mean(
            [
                model.predict(make_random_text(-1, 10, syllables))[0] == lang
                for lang, syllables in syllables_by_lang.items()
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_documents(spark, lopsided):
    predictions = rows(
        language.identify_languages(
            make_edge_case_documents(spark),
            language.train(lopsided, SMALL_TRAINING_CONFIG),
        )
    )
    assert len(predictions) == len(make_edge_case_pairs())
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (-(2**63), -1, 0, 4)
    ]
    assert all(
        1 / 3 <= score <= 1 for _, lang, score in predictions if lang in SYLLABLES
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [({1: None}, ("und", 0)), ({1: "only one language"}, ("xx", 1))],
)
def test_predicts_with_zero_or_one_training_language(spark, texts, expected):
    assert (
        language.train(documents(spark, texts), SMALL_TRAINING_CONFIG).predict(
            "anything"
        )
        == expected
    )
