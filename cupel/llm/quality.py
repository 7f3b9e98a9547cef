"""A quality classifier: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013), whose L1 penalty keeps most weights at
exactly zero. Scoring is one sparse dot product per document and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm import batches
from cupel.llm.training import Example, SparseRows, fit_in_shards, sample_labels


@dataclass(frozen=True)
class WordFeatures:
    """Word n-grams of up to ``longest`` words and word shape features, hashed into ``2 ** bits`` buckets.

    Each value is the square root of the bucket's relative frequency, so every text with words has unit L2 norm.
    """

    longest: int = 2
    bits: int = 19

    def __call__(self, texts: pa.Array) -> SparseRows:
        data, offsets = batches.to_utf8_buffer(texts)
        starts, ends, indptr = batches.find_word_spans(data, offsets)
        word_hashes = batches.hash_spans(data, starts, ends)
        text_indices = batches.get_group_indices(indptr)
        hashes = [_hash_word_shapes(data, starts, ends, word_hashes, text_indices)]
        rows = [text_indices]
        for length in range(1, self.longest + 1):
            ngrams = batches.hash_ngrams(word_hashes, length)
            within_text = text_indices[: len(ngrams)] == text_indices[length - 1 :]
            hashes.append(ngrams[within_text])
            rows.append(text_indices[: len(ngrams)][within_text])
        buckets = batches.get_bucket_indices(np.concatenate(hashes), self.bits)
        indptr, buckets, freqs = batches.compute_bucket_frequencies(
            np.concatenate(rows), buckets, len(texts), self.bits
        )
        return indptr, buckets, np.sqrt(freqs)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimiser with a learning rate schedule (``alpha``, ``beta``) and L1 and L2 penalties.

    The state has two rows: adjusted gradient sums and sums of squared gradients. The last column is the bias.
    """

    alpha: float = 20.0
    beta: float = 2.0
    l1: float = 0.02
    l2: float = 0.001

    def weights(self, grad_sums: np.ndarray, sq_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        soft_thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return soft_thresholded / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, examples: Iterable[Example], _epoch: int
    ) -> None:
        """Update ``state`` in place, one example at a time."""
        for label, buckets, values in examples:
            buckets = np.append(buckets, -1)
            values = np.append(values, 1.0)
            grad_sums = state[0, buckets]
            sq_sums = state[1, buckets]
            weights = self.weights(grad_sums, sq_sums)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_sq_sums = sq_sums + gradient**2
            state[0, buckets] = (
                grad_sums
                + gradient
                - weights * (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha
            )
            state[1, buckets] = new_sq_sums


@dataclass(frozen=True)
class QualityModel:
    """A trained logistic regression model with one weight per hash bucket."""

    features: WordFeatures
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability of label 1 for the full ``text``. Null or empty texts are scored by the bias only."""
        return batches.map_texts(self._probabilities, "double")

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        indptr, buckets, values = self.features(texts)
        dot_products = np.bincount(
            batches.get_group_indices(indptr),
            self.weights[buckets] * values,
            len(texts),
        )
        return pa.array(_sigmoid(dot_products + self.bias))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 24_000,
    epochs: int = 4,
    features: WordFeatures = WordFeatures(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    seed: int = 0,
) -> QualityModel:
    """Train on at most ``max_examples`` rows sampled from ``labels`` (``doc_id`` and a ``label`` of 0 or 1).

    Other label values, null ids and ids with no matching document are ignored. Labels are deduplicated, and every
    document row with a sampled id is a training example. With no examples, every text scores 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    state = np.zeros((2, (1 << features.bits) + 1), np.float32)
    state = fit_in_shards(
        docs,
        sample_labels(valid_labels, max_examples, seed),
        features,
        optimizer.learn,
        state,
        epochs,
    )
    weights = optimizer.weights(*state)
    return QualityModel(features, weights[:-1], float(weights[-1]))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _hash_word_shapes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    word_hashes: np.ndarray,
    text_indices: np.ndarray,
) -> np.ndarray:
    """Hash features that generalise to unseen words: first and last character class, and a consecutive-repeat flag."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"09", b"AZ", b"az", b"\x80\xff"):
        char_classes[first : last + 1] = first
    is_repeat = np.zeros(len(word_hashes), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return batches.splitmix64_finalize(
        (char_classes[data[starts]] * 256 + char_classes[data[ends - 1]]) * 2
        + is_repeat
    )
