"""Toxicity scoring with FTRL-proximal logistic regression on hashed word n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each
feature has its own learning rate, so a rare slur is learned as fast as a common one, and the L1 term
keeps all but a few weights at exactly zero. The model is broadcast, so scoring needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import tanh

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64, zeroifnull

from fleetdeed.llm.frames import (
    sample_labelled_docs,
    broadcast_with_worker_cache,
    apply_per_row,
    restore_columns,
    stash_columns,
    whole_text,
)
from fleetdeed.sources.scratch import materialize_with_metrics

_WORD_PATTERN = re.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words and word pairs hash into separate index ranges. The last index is the intercept.
_HASH_BITS = 20
_PAIR_FEATURE_OFFSET = 1 << _HASH_BITS
_INTERCEPT_INDEX = 2 << _HASH_BITS
NUM_FEATURES = _INTERCEPT_INDEX + 1
# Roughly the feature value of a predictive word, so the intercept is learned at a similar rate.
_INTERCEPT_VALUE = 3.0
# Log odds that an untrained model assigns to every text.
_UNTRAINED_LOG_ODDS = -5.0


def word_hashes(text: str) -> bytes:
    """Hash each word to four bytes, ignoring case and punctuation."""
    return b"".join(map(xxhash.xxh32_digest, _WORD_PATTERN.findall(text.lower())))


def extract_hashed_features(hashes: bytes, max_skip: int) -> np.ndarray:
    """Return distinct indices for the intercept, words, bigrams and skip-grams up to `max_skip`."""
    words = np.frombuffer(hashes, ">u4").astype(np.uint64)
    indices = [words >> 32 - _HASH_BITS, np.array([_INTERCEPT_INDEX], np.uint64)]
    for gap in range(1, max_skip + 2):
        pair_hashes = (
            words[:-gap] * _HASH_MULTIPLIER + words[gap:] + np.uint64(gap > 1)
        ) * _HASH_MULTIPLIER
        indices.append(_PAIR_FEATURE_OFFSET + (pair_hashes >> 64 - _HASH_BITS))
    sorted_indices = np.sort(np.concatenate(indices).astype(np.int32))
    return sorted_indices[
        np.append(True, sorted_indices[1:] != sorted_indices[:-1])
    ].astype(np.intp)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training.

    Attributes:
        max_rows, max_bytes: Limits on the labelled sample's row count and total text size. FTRL
            is sequential, so training runs in a single task.
        max_skip: Maximum number of words a skip-gram may skip.
        alpha, beta: A feature's learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        l1, l2: Regularization strengths. A weight is zero until its accumulator |z| exceeds l1.
        pair_scale: Scale of word-pair features relative to words; pairs are numerous and noisy.
        smoothing: Pseudo-count, in documents, that shrinks log-count ratios to the overall ratio.
    """

    max_rows: int = 40_000
    max_bytes: int = 96 << 20
    epochs: int = 3
    max_skip: int = 2
    alpha: float = 0.6
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    pair_scale: float = 0.25
    smoothing: float = 5.0


class FtrlProximal:
    """Online logistic regression with per-coordinate learning rates."""

    def __init__(self, size: int, training: TrainingConfig):
        self._training = training
        # Each feature's z accumulator and gradient norm are adjacent, so one lookup fetches both.
        self._state = np.zeros((size, 2))

    def weights(self) -> np.ndarray:
        """Compute the current weights from the optimizer state in closed form."""
        return self._weights(*self._state.T)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one example. Feature indices must be distinct."""
        z, grad_norm = self._state.take(indices, axis=0).T
        weights = self._weights(z, grad_norm)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_grad_norm = np.sqrt(grad_norm * grad_norm + gradient * gradient)
        proximal_term = (new_grad_norm - grad_norm) / self._training.alpha * weights
        self._state[indices, 0], self._state[indices, 1] = (
            z + gradient - proximal_term,
            new_grad_norm,
        )

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        config = self._training
        return (z.clip(-config.l1, config.l1) - z) / (
            (config.beta + grad_norm) / config.alpha + config.l2
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse model storing only nonzero weights: typically hundreds, at most `NUM_FEATURES`."""

    slots: np.ndarray
    weights: np.ndarray
    max_skip: int

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add a `score` from 0 to 1 for `text`, and `predicted` (1 if score >= threshold, else 0).

        Null or empty text scores the same as text with no known words. Rows are scored
        independently, so duplicates are preserved. Existing columns with these names are replaced.
        """
        get_weights = broadcast_with_worker_cache(
            docs.sparkSession, _to_dense, (self.slots, self.weights)
        )
        max_skip = self.max_skip

        def predict_probability(text: str) -> float:
            return _sigmoid(
                get_weights()[
                    extract_hashed_features(word_hashes(text), max_skip)
                ].sum()
            )

        scored = stash_columns(
            docs, score=apply_per_row(predict_probability, "double", whole_text())
        )
        score = col("score")
        return restore_columns(
            scored, score=score, predicted=(score >= threshold).cast("int")
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    Only their texts are featurized. The result doesn't depend on partitioning. Unless both classes
    are present, training is skipped and the model gives every text a score near 0.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (row["words"], row["label"])
            for batch in batches
            for row in batch.to_pylist()
        ]
        if len({label for _, label in examples}) == 2:
            weights = _train_weights(examples, training)
            indices = np.flatnonzero(weights)
            yield pa.record_batch({"slot": indices, "weight": weights[indices]})

    examples = _shuffle_into_single_partition(
        build_training_sample(docs, labels, training)
    )
    model = examples.mapInArrow(train_partition, "slot long, weight double").toArrow()
    if not len(model):
        return ToxicityModel(
            np.array([_INTERCEPT_INDEX]),
            np.array([_UNTRAINED_LOG_ODDS]),
            training.max_skip,
        )
    return ToxicityModel(
        model["slot"].to_numpy(), model["weight"].to_numpy(), training.max_skip
    )


def build_training_sample(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return the `doc_id`, `label`, text `size` and hashed `words` of the training documents.

    Sampled texts are selected greedily, in a deterministic order, if they still fit in `max_bytes`.
    Selection uses only the sizes, so the training task never receives more than that budget.
    """

    def apply_byte_budget(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remaining_bytes = training.max_bytes
        for batch in batches:
            mask = np.zeros(len(batch), bool)
            for i, size in enumerate(batch["size"].to_pylist()):
                if size <= remaining_bytes:
                    mask[i], remaining_bytes = True, remaining_bytes - size
            yield batch.filter(mask)

    words = apply_per_row(word_hashes, "binary", col("text")).alias("words")
    labelled_docs = sample_labelled_docs(docs, labels, "toxic", training.max_rows)
    hashed = labelled_docs.select(
        "doc_id", "label", octet_length("text").alias("size"), words
    )
    sample, metrics = materialize_with_metrics(hashed, size=zeroifnull(F.sum("size")))
    if metrics["size"] <= training.max_bytes:
        return sample
    sizes = _shuffle_into_single_partition(sample.select("doc_id", "size"))
    return sample.join(
        broadcast(sizes.mapInArrow(apply_byte_budget, sizes.schema)),
        "doc_id",
        "left_semi",
    )


def _shuffle_into_single_partition(sample: DataFrame) -> DataFrame:
    """Move a bounded sample into one partition, in a deterministic pseudorandom order."""
    return sample.repartition(1).sortWithinPartitions(xxhash64("doc_id"), "doc_id")


def _train_weights(
    examples: Sequence[tuple[bytes, int]], training: TrainingConfig
) -> np.ndarray:
    """Train one weight per feature. A text's log odds are the sum of its features' weights."""
    feature_values = _compute_log_count_ratios(examples, training)
    optimizer = FtrlProximal(NUM_FEATURES, training)
    for _ in range(training.epochs):
        for hashes, label in examples:
            indices = extract_hashed_features(hashes, training.max_skip)
            optimizer.learn(indices, feature_values[indices], label)
    return optimizer.weights() * feature_values


def _compute_log_count_ratios(
    examples: Sequence[tuple[bytes, int]], training: TrainingConfig
) -> np.ndarray:
    """Compute the log-count ratios used as feature values (Wang and Manning, 2012).

    This lets two insults stand out among a long text's thousands of harmless features.
    """
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for hashes, label in examples:
        counts[label, extract_hashed_features(hashes, training.max_skip)] += 1
    clean_counts, toxic_counts = (
        row / (row.sum() / counts.sum()) + training.smoothing for row in counts
    )
    feature_values = np.log(toxic_counts / clean_counts)
    feature_values[_PAIR_FEATURE_OFFSET:] *= training.pair_scale
    feature_values[_INTERCEPT_INDEX] = _INTERCEPT_VALUE
    return feature_values


def _to_dense(sparse: tuple[Sequence[int], Sequence[float]]) -> np.ndarray:
    indices, weights = sparse
    dense = np.zeros(NUM_FEATURES)
    dense[indices] = weights
    return dense


def _sigmoid(log_odds: float) -> float:
    return 0.5 + 0.5 * tanh(log_odds / 2)
