"""Tests for the factorisation machine quality model, evaluated on held-out documents."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.builders import table
from tests.compare import rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_random_text,
    read_rows,
)
from voxelmill.llm import quality_model, queries
from voxelmill.llm.tables import read_table

LABEL_SCHEMA = "doc_id bigint, label int"


def test_linear_time_log_odds_match_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(12, 5))
    values = rng.normal(size=12)
    pairs = itertools.combinations(zip(parameters[:, 1:], values), 2)
    expected = values @ parameters[:, 0] + sum(
        u @ v * x * y for (u, x), (v, y) in pairs
    )
    assert quality_model.log_odds(parameters, values) == pytest.approx(expected)


def test_scores_match_sigmoid_of_pairwise_sum(spark):
    texts = {i: f"{make_random_text(i, 5 * i)}\n{'#1 ' * i}" for i in range(8)}
    untrained_model = quality_model.train(
        documents(spark, texts), table(spark, LABEL_SCHEMA, [])
    )
    parameters = np.random.default_rng(1).normal(
        0, 0.1, untrained_model.parameters.shape
    )
    for doc_id, score in rows(
        quality_model.score(
            documents(spark, texts), quality_model.QualityModel(parameters)
        )
    ):
        features = list(
            zip(
                *quality_model._extract_features(
                    texts[doc_id].encode(), np.zeros(0, int)
                )
            )
        )
        log_odds, pairs = sum(
            parameters[i, 0] * x for i, x in features
        ), itertools.combinations(features, 2)
        log_odds += sum(
            parameters[i, 1:] @ parameters[j, 1:] * x * y for (i, x), (j, y) in pairs
        )
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)), rel=1e-5)


def test_predicts_quality_of_held_out_documents(spark, data_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    quality = col("quality")
    flipped_quality = when(is_held_out, 1 - quality).otherwise(quality)
    read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }

    held_out_rows = [
        row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
        if row.held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if true_labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_learns_interaction_between_word_and_metadata(spark):
    input_rows = [
        (i, ("left", "west")[i % 2], ("blog", "news")[i // 2 % 2]) for i in range(40)
    ]
    docs = table(spark, "doc_id bigint, text string, genre string", input_rows)
    xor_labels = [(i, int(i % 4 in (1, 2))) for i in range(40)]
    labels = table(spark, LABEL_SCHEMA, xor_labels)
    config = quality_model.TrainingConfig(learning_rate=0.2)
    scored = quality_model.score(
        docs, quality_model.train(docs, labels, ["genre"], config)
    )
    assert [(i, round(score)) for i, score in rows(scored)] == xor_labels


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    labels = table(
        spark,
        LABEL_SCHEMA,
        [(-1, 0), (-1, 0), (6, 1), (7, 0), (3, None), (4, 5), (None, 1), (999, 1)],
    )
    scored = rows(
        quality_model.score(
            docs, quality_model.train(docs, labels, ["n_chars", "source"])
        )
    )
    scores = dict(scored)
    assert len(scored) == len(make_edge_case_pairs()) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[-(2**63)] == scores[-1] < 0.1 and scores[6] > 0.9


def test_scores_default_to_one_half_without_labels(spark):
    model = quality_model.train(
        make_edge_case_documents(spark), table(spark, LABEL_SCHEMA, [])
    )
    assert set(
        rows(quality_model.score(make_edge_case_documents(spark), model), "score")
    ) == {(0.5,)}
