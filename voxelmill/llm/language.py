"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Only a bounded number of (n-gram, language) pairs have a weight. Weights are learned with FTRL-Proximal (McMahan et
al., 2013) using L1 and L2 regularisation, and zero weights are pruned after training. Probabilities are calibrated by
temperature scaling on held-out documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from voxelmill.llm.tables import skew_aware_join, store
from voxelmill.llm.texts import map_rows, document_id, slice_batches, document_text
from voxelmill.llm.training import (
    sample_labelled_documents,
    train_with_parameter_averaging,
    shuffled_example_indices,
)
from voxelmill.llm.vectors import concat_ranges

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_CALIBRATION_FOLDS = 10
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    `max_rows` limits the sample used for training and calibration. `max_weights` limits the model size: each language
    gets an equal share of the weights for its n-grams with the highest document frequency, plus an intercept.
    """

    max_rows: int = 20_000
    feature_bits: int = 18
    passes: int = 2
    alpha: float = 2.0
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.01
    max_weights: int = 2_000_000


@dataclass(frozen=True)
class Support:
    """Sparsity pattern of the weight matrix, in compressed sparse row (CSR) format.

    The weights for feature f begin at offset `starts[f]`, and `owners` holds the language index of each weight. The
    features are the hashed n-grams followed by the intercept.
    """

    starts: np.ndarray
    owners: np.ndarray

    def spread(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weight index, language index and feature value for every weight of `features`."""
        starts = self.starts.take(features)
        ends = self.starts.take(features + 1)
        weight_indices = concat_ranges(starts, ends)
        return (
            weight_indices,
            self.owners.take(weight_indices),
            np.repeat(values, ends - starts),
        )

    def only(self, mask: np.ndarray) -> "Support":
        """Return the support restricted to the weights selected by `mask`."""
        return Support(
            np.append(0, np.cumsum(mask))[self.starts].astype(np.int32),
            self.owners[mask],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sparse language classifier. `weights` holds the non-zero weights, indexed by `support`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    support: Support
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        weight_indices, language_indices, values = self.support.spread(
            *_tf_idf(text, self.idf)
        )
        return np.bincount(
            language_indices,
            self.weights.take(weight_indices) * values,
            len(self.languages),
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows that have an id, a `lang` and text containing at least one letter.

    Document frequencies are computed over all valid rows. Any number of languages is supported. The sample has one
    row per id and is class-balanced, so rare languages keep all their rows. If there are no valid rows, the returned
    model has no languages.
    """
    valid_docs = docs.select(
        document_id(),
        document_text().alias("text"),
        col("lang").cast("string").alias("label"),
    )
    valid_docs = valid_docs.dropna().where(col("text").rlike(r"\p{L}"))
    labels = store(valid_docs.drop("text"), "language-labels")
    if labels.isEmpty():
        return LanguageModel(
            (),
            np.ones(0),
            Support(np.zeros(2, np.int32), np.zeros(0, np.int32)),
            np.zeros(0),
        )

    idf = _compute_idf(valid_docs, labels.count(), 1 << training.feature_bits)
    label_counts = store(
        labels.groupBy("label").agg(count("*").alias("occurrences")), "language-sizes"
    )
    labels_with_counts = skew_aware_join(labels, label_counts, "label")
    sampled_docs = sample_labelled_documents(
        valid_docs.drop("label"),
        labels_with_counts,
        training.max_rows,
        col("occurrences"),
    )
    sample_counts = dict(sorted(sampled_docs.groupBy("label").count().collect()))
    examples = sampled_docs.withColumn(
        "label", array_position(lit(list(sample_counts)), col("label")) - 1
    )
    is_holdout = (
        pmod(xxhash64("doc_id", lit("calibration")), lit(_CALIBRATION_FOLDS)) == 0
    )
    # Skip the holdout for languages with very few documents, which need all of them for training.
    is_holdout &= lit(list(sample_counts.values()))[col("label")] >= _CALIBRATION_FOLDS

    train_examples = examples.where(~is_holdout)
    support = _build_support(
        train_examples, len(sample_counts), len(idf), training.max_weights
    )
    initial_state = np.zeros((len(support.owners), 2), np.float32)
    state = train_with_parameter_averaging(
        train_examples,
        initial_state,
        partial(_run_ftrl_updates, idf=idf, support=support, training=training),
        training.passes,
    )
    weights = _proximal_weights(state, training)
    model = LanguageModel(
        tuple(sample_counts), idf, support.only(weights != 0), weights[weights != 0]
    )
    return replace(
        model, temperature=_fit_temperature(model, examples.where(is_holdout))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each input row, returning `doc_id`, `lang_pred` and its probability as `score`.

    The full text is used regardless of length. Text that is null or has no letters gets `und` with score 0, as does
    all text if the model has no languages. Ties are broken alphabetically. Duplicate rows are preserved, and empty
    input returns no rows. Extra columns are ignored regardless of name.
    """
    return map_rows(
        docs,
        [document_id()],
        [document_text()],
        model.predict,
        "lang_pred string, score double",
    )


def _count_ngrams(text: str, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-grams and their counts, after lowercasing and replacing ASCII non-letters with spaces."""
    normalised = f" {text.lower()} ".encode().translate(_LETTERS_ONLY).decode()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    code_points = code_points[
        np.append(True, (code_points[1:] != ord(" ")) | (code_points[:-1] != ord(" ")))
    ]
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_SIZE):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
        )
    return np.unique(
        np.concatenate(ngram_hashes) // np.uint32((1 << 32) // num_buckets),
        return_counts=True,
    )


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and L2-normalised sublinear TF-IDF values, plus a small constant for the intercept."""
    features, counts = _count_ngrams(text, len(idf))
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return np.append(features, len(idf)), np.append(
        values / np.linalg.norm(values), np.float32(0.05)
    )


def _compute_idf(docs: DataFrame, num_docs: int, num_buckets: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_buckets, np.int64)
        for batch in slice_batches(batches):
            for text in batch["text"].to_pylist():
                doc_counts[_count_ngrams(text, num_buckets)[0]] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_frequencies = np.zeros(num_buckets)
    doc_frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _build_support(
    examples: DataFrame, num_languages: int, num_buckets: int, max_weights: int
) -> Support:
    """Allocate each language an intercept and an equal share of `max_weights` for its top n-grams by document frequency.

    Any remaining budget gives the n-grams shared by the most languages a weight in every language, so they can also
    act as negative evidence for the languages that lack them.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = zip(batch["text"].to_pylist(), batch["label"].to_pylist())
            encoded_pairs = [
                _count_ngrams(text, num_buckets)[0].astype(np.int64) * num_languages
                + label
                for text, label in rows
            ]
            yield pa.record_batch(
                list(np.unique(np.concatenate(encoded_pairs), return_counts=True)),
                ["pair", "uses"],
            )

    partial_counts = examples.select("text", "label").mapInArrow(
        count_pairs, "pair long, uses long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("uses").alias("uses"))
    rank = row_number().over(
        Window.partitionBy(col("pair") % num_languages).orderBy(desc("uses"), "pair")
    )
    top_pairs_df = (
        counts.withColumn("rank", rank)
        .where(col("rank") <= max(1, max_weights // num_languages))
        .select("pair")
    )
    top_pairs = top_pairs_df.toArrow()["pair"].to_numpy()
    features, language_counts = np.unique(
        top_pairs // num_languages, return_counts=True
    )
    shared_features = features[
        np.argsort(-language_counts, kind="stable")[
            : max(0, max_weights - len(top_pairs)) // num_languages
        ]
    ]
    pairs = np.union1d(
        top_pairs,
        np.add.outer(
            np.append(shared_features, num_buckets) * num_languages,
            np.arange(num_languages),
        ),
    )
    starts = np.searchsorted(pairs, np.arange(num_buckets + 2) * num_languages)
    return Support(starts.astype(np.int32), (pairs % num_languages).astype(np.int32))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _proximal_weights(state: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Compute the weights that minimise the regularised loss so far, from FTRL's gradient and squared-gradient sums."""
    gradient_sums = state[:, 0]
    squared_gradient_sums = state[:, 1]
    soft_thresholded = gradient_sums - np.clip(gradient_sums, -training.l1, training.l1)
    return -soft_thresholded / (
        (training.beta + np.sqrt(squared_gradient_sums)) / training.alpha + training.l2
    )


def _run_ftrl_updates(
    state: np.ndarray,
    shard: pa.Table,
    idf: np.ndarray,
    support: Support,
    training: TrainingConfig,
) -> None:
    examples = [_tf_idf(text.as_py(), idf) for text in shard["text"]]
    labels = shard["label"].to_numpy()
    for example_index in shuffled_example_indices(len(labels), least_steps=1500):
        weight_indices, language_indices, values = support.spread(
            *examples[example_index]
        )
        accumulators = state.take(weight_indices, axis=0)
        weights = _proximal_weights(accumulators, training)
        error = _softmax(np.bincount(language_indices, weights * values)).astype(
            np.float32
        )
        error[labels[example_index]] -= 1
        gradient = values * error.take(language_indices)
        squared_gradient_sums = accumulators[:, 1] + gradient**2
        accumulators[:, 0] += (
            gradient
            - weights
            * (np.sqrt(squared_gradient_sums) - np.sqrt(accumulators[:, 1]))
            / training.alpha
        )
        accumulators[:, 1] = squared_gradient_sums
        state[weight_indices] = accumulators


def _fit_temperature(model: LanguageModel, holdout: DataFrame) -> float:
    """Return the temperature that minimises log loss on `holdout`, or 1 if it is empty.

    Applies label smoothing with the weight of one example, so an error-free sample does not lead to overconfidence.
    """

    def compute_losses(text: str, label: int) -> tuple[np.ndarray, np.ndarray]:
        neg_log_probs = -np.log(
            _softmax(model.logits(text) / _TEMPERATURES[:, None]) + 1e-300
        )
        return neg_log_probs[:, label].copy(), neg_log_probs.mean(axis=1)

    losses = map_rows(
        holdout,
        [],
        ["text", "label"],
        compute_losses,
        "own array<double>, any array<double>",
    ).collect()
    if not losses:
        return 1.0
    true_label_loss, uniform_loss = np.array(sorted(losses)).sum(axis=0)
    return float(_TEMPERATURES[np.argmin(len(losses) * true_label_loss + uniform_loss)])
