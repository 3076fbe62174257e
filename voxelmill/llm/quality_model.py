"""A quality classifier: a factorisation machine (Rendle, 2010) over words, structural statistics and metadata.

Each feature has a weight and a short vector of latent factors, and pairwise interactions are the inner products of
those vectors. The sum over all pairs equals (square of the sum - sum of the squares) / 2, so scoring a document is
linear in its number of features.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, lit, pmod, xxhash64
from pyspark.sql.types import NumericType

from voxelmill.llm.texts import (
    map_rows,
    document_id,
    ngram_hashes,
    document_text,
    word_hashes,
)
from voxelmill.llm.training import (
    sample_labelled_documents,
    train_with_parameter_averaging,
    shuffled_example_indices,
)

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&|<>",
    "!?",
    ".,;:",
    string.whitespace,
)
_CLASS_MEMBERS = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _CHARACTER_CLASSES],
    float,
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 8
_NUM_KNOTS = 12

# Feature index layout: bias term, knots for each statistic, hashed metadata values, hashed words.
_METADATA_BUCKETS = 1 << 12
_WORD_BUCKETS = 1 << 16
_METADATA_OFFSET = 1 + _NUM_STATISTICS * _NUM_KNOTS
_WORD_FEATURE_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad training on log loss. `max_rows` caps the number of labelled rows sampled."""

    max_rows: int = 20_000
    factors: int = 8
    passes: int = 3
    learning_rate: float = 0.05
    l2: float = 0.002


@dataclass(frozen=True)
class QualityModel:
    """A trained model. `parameters` has a (weight, *factors) row per feature; `metadata` lists extra input columns."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def probability(self, text: bytes, metadata_features: np.ndarray) -> float:
        """Return the predicted probability that the document has label 1."""
        indices, values = _extract_features(text, metadata_features)
        return _sigmoid(log_odds(self.parameters.take(indices, axis=0), values))


def train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the documents that have a `label` of 0 or 1 in `labels`. If there are none, every score is 0.5.

    The `metadata` columns of `docs` are treated as categorical features. Numeric values are first bucketed on a log
    scale, and null is a separate category.
    """
    valid_labels_df = (
        labels.where(col("label").isin(0, 1))
        .select(document_id(), col("label").cast("int"))
        .dropna()
    )
    inputs_df = docs.select(document_id(), *_input_columns(docs, metadata))
    sample_df = sample_labelled_documents(
        inputs_df,
        valid_labels_df,
        training.max_rows,
        stratum_rows=valid_labels_df.count(),
    )
    # Per-feature state: the parameters and their AdaGrad accumulators (sums of squared gradients).
    state = np.zeros(
        (_WORD_FEATURE_OFFSET + _WORD_BUCKETS, 2, 1 + training.factors), np.float32
    )
    if not sample_df.isEmpty():
        state[:, 0, 1:] = np.random.default_rng(0).normal(
            0, 0.02, (len(state), training.factors)
        )
        state = train_with_parameter_averaging(
            sample_df,
            state,
            lambda local_state, shard: _run_adagrad(local_state, shard, training),
            training.passes,
        )
    return QualityModel(state[:, 0].copy(), tuple(metadata))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a quality `score` in [0, 1] for each input row, without truncating long texts.

    Null text is scored as empty. Identical inputs get identical scores, duplicate rows are preserved, and empty input
    yields empty output. Extra columns other than the model's metadata are ignored regardless of name.
    """
    input_cols = _input_columns(docs, model.metadata)
    return map_rows(
        docs,
        [document_id()],
        input_cols,
        lambda *row: (model.probability(*row),),
        "score double",
    )


def log_odds(parameters: np.ndarray, values: np.ndarray) -> float:
    """Compute the factorisation machine's logit from the `parameters` and `values` of the active features."""
    sums = values @ parameters
    sum_of_squares = values**2 @ parameters[:, 1:] ** 2
    return float(sums[0] + (sums[1:] ** 2 - sum_of_squares).sum() / 2)


def _sigmoid(value: float) -> float:
    return (1 + math.tanh(value / 2)) / 2


def _input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    def hash_feature(col_name: str) -> Column:
        is_numeric = isinstance(docs.schema[col_name].dataType, NumericType)
        value = F.round(2 * asinh(col_name)) if is_numeric else col(col_name)
        return _METADATA_OFFSET + pmod(
            xxhash64(lit(col_name), value), lit(_METADATA_BUCKETS)
        )

    features = array(*map(hash_feature, metadata)).cast("array<long>")
    return [document_text().cast("binary").alias("text"), features.alias("metadata")]


def _extract_features(
    text: bytes, metadata: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and values. Statistics are interpolated between adjacent knots for non-linear effects."""
    hashes = word_hashes(text.split())
    word_buckets, counts = np.unique(
        (hashes % _WORD_BUCKETS).astype(np.int32), return_counts=True
    )
    knot_position = np.clip(_text_statistics(text, hashes, counts), 0, 1) * (
        _NUM_KNOTS - 1
    )
    lower_knot = np.minimum(knot_position.astype(int), _NUM_KNOTS - 2)
    knot_indices = 1 + _NUM_KNOTS * np.arange(_NUM_STATISTICS) + lower_knot
    upper_weight = knot_position - lower_knot
    word_values = np.sqrt(counts / max(len(hashes), 1))
    indices = np.concatenate(
        [
            [0],
            knot_indices,
            knot_indices + 1,
            metadata,
            _WORD_FEATURE_OFFSET + word_buckets,
        ]
    )
    values = np.concatenate(
        [[1], 1 - upper_weight, upper_weight, np.ones(len(metadata)), word_values]
    )
    return indices, values.astype(np.float32)


def _text_statistics(text: bytes, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute structural text statistics, each scaled to roughly [0, 1]."""
    num_words = max(len(hashes), 1)
    lines = text.split(b"\n")
    char_class_ratios = (
        _CLASS_MEMBERS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    trigrams = np.sort(ngram_hashes(hashes, 3))
    return np.array(
        [
            *np.sqrt(char_class_ratios),
            math.log1p(len(hashes)) / 8,
            math.log1p(num_words / len(lines)) / 8,
            len(text) / num_words / 16,
            len(counts) / num_words,
            math.sqrt(counts.max(initial=0) / num_words),
            np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
            np.count_nonzero(trigrams[1:] == trigrams[:-1]) / num_words,
            1 - len(set(lines)) / len(lines),
        ]
    )


def _run_adagrad(state: np.ndarray, shard: pa.Table, training: TrainingConfig) -> None:
    examples = list(
        map(_extract_features, shard["text"].to_pylist(), shard["metadata"].to_numpy())
    )
    labels = shard["label"].to_pylist()
    for i in shuffled_example_indices(len(labels), least_steps=2000):
        indices, values = examples[i]
        active_state = state.take(indices, axis=0)
        parameters = active_state[:, 0]
        squared_grad_sums = active_state[:, 1]
        logit_grad = values[:, None] * (
            values @ parameters - values[:, None] * parameters
        )
        logit_grad[:, 0] = values
        loss_grad = (
            _sigmoid(log_odds(parameters, values)) - labels[i]
        ) * logit_grad + training.l2 * parameters
        squared_grad_sums += loss_grad**2
        parameters -= (
            training.learning_rate * loss_grad / np.sqrt(squared_grad_sums + 0.1)
        )
        state[indices] = active_state
