"""Language identification with a softmax classifier over averaged hashed subword embeddings.

The model follows fastText (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016) and is trained
with stochastic gradient descent. A held-out calibration split is used for temperature scaling and to choose the
confidence threshold below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm import batches
from cupel.llm.documents import text
from cupel.llm.training import (
    Example,
    SparseRows,
    fit_in_shards,
    join_labelled_texts,
    sample_labels,
)

UNDETERMINED = "und"

_CALIBRATION_SPLIT_MODULUS = 8


@dataclass(frozen=True)
class SubwordFeatures:
    """Character n-grams of lowercased words with boundary markers, hashed into ``2 ** bits`` buckets."""

    lengths: tuple[int, ...] = (2, 3, 4)
    bits: int = 16

    def shares(self, texts: pa.Array) -> SparseRows:
        """Return the relative frequency of each hash bucket in each text."""
        words, text_indices = _split_words(texts)
        word_indices, buckets = self._of_words(words)
        return batches.compute_bucket_frequencies(
            text_indices[word_indices], buckets, len(texts), self.bits
        )

    def average(self, embeddings: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text. Each distinct word is looked up only once."""
        words, text_indices = _split_words(texts)
        encoded = words.dictionary_encode()
        word_indices, buckets = self._of_words(encoded.dictionary)
        codes = encoded.indices.to_numpy().astype(np.intp)

        def sum_per_text(values: np.ndarray | None) -> np.ndarray:
            return np.bincount(
                text_indices,
                np.bincount(word_indices, values, len(encoded.dictionary))[codes],
                len(texts),
            )

        totals = np.column_stack(
            [
                sum_per_text(column[buckets])
                for column in np.ascontiguousarray(embeddings.T)
            ]
        )
        return totals / np.maximum(sum_per_text(None), 1)[:, None]

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = batches.to_utf8_buffer(
            pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_indices = batches.get_group_indices(np.searchsorted(char_offsets, offsets))
        starts_by_n = [
            np.flatnonzero(
                word_indices[n - 1 :]
                == word_indices[: max(len(word_indices) - n + 1, 0)]
            )
            for n in self.lengths
        ]
        starts = np.concatenate(starts_by_n)
        ends = np.concatenate(
            [start + n for start, n in zip(starts_by_n, self.lengths)]
        )
        hashes = batches.hash_spans(data, char_offsets[starts], char_offsets[ends])
        return word_indices[starts], batches.get_bucket_indices(hashes, self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: subword embeddings, one output vector per language, and calibration values."""

    languages: tuple[str, ...]
    subwords: SubwordFeatures
    embeddings: np.ndarray
    outputs: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.0

    def logits(self) -> Column:
        """Return the uncalibrated logits for the ``text`` column, one per language."""
        # Averaging is linear, so project the embeddings onto the span of the output vectors first.
        # This saves work when there are fewer languages than dimensions.
        basis, outputs = np.linalg.qr(self.outputs.T)
        projected = self.embeddings @ basis
        subwords = self.subwords

        def compute_logits(texts: pa.Array) -> pa.Array:
            logits = np.einsum("td,dl->tl", subwords.average(projected, texts), outputs)
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * logits.shape[1],
                logits.ravel(),
            )

        return batches.map_texts(compute_logits, "array<double>", slice_bytes=1 << 21)


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 12_000,
    precision: float = 0.99,
    dimensions: int = 16,
    epochs: int = 4,
    learning_rate: float = 0.3,
    subwords: SubwordFeatures = SubwordFeatures(),
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for the ``lang`` column on a sample of at most ``max_examples`` document ids.

    Rows with a null id or language and texts without words are ignored in training. The acceptance threshold is the
    lowest confidence at which predictions on the calibration split reach the target ``precision``.
    """
    sample = sample_labels(
        docs.select("doc_id", F.col("lang").alias("label")), max_examples, seed
    )
    counts = dict(sample.groupBy("label").count().collect())
    languages = tuple(sorted(counts))
    num_buckets = 1 << subwords.bits
    outputs = np.random.default_rng(seed).normal(
        0, dimensions**-0.5, (len(languages), dimensions)
    )
    parameters = np.vstack([np.zeros((num_buckets, dimensions)), outputs]).astype(
        np.float32
    )
    if not languages:
        return LanguageModel(
            languages, subwords, parameters[:num_buckets], parameters[num_buckets:]
        )
    # Exclude rare languages from the calibration split, since they need all their examples for training.
    is_common = F.col("label").isin(
        [
            language
            for language in languages
            if counts[language] >= _CALIBRATION_SPLIT_MODULUS
        ]
    )
    is_held_out = is_common & (
        F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_SPLIT_MODULUS)) == 0
    )
    label_index = F.array_position(F.lit(list(languages)), F.col("label")) - 1
    training, calibration = (
        sample.filter(split).withColumn("label", label_index)
        for split in (~is_held_out, is_held_out)
    )
    run_epoch = partial(
        _run_sgd_epoch,
        num_buckets,
        np.linspace(learning_rate, 0, epochs, endpoint=False).tolist(),
    )
    parameters = fit_in_shards(
        docs, training, subwords.shares, run_epoch, parameters, epochs
    )
    model = LanguageModel(
        languages, subwords, parameters[:num_buckets], parameters[num_buckets:]
    )
    return _calibrate_model(model, join_labelled_texts(docs, calibration), precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted ``language``, its ``confidence`` and an ``accepted`` flag for every row.

    Null texts and texts without letters get ``und`` with confidence 0, as do all texts if the model has no
    languages. Ties are broken by language sort order.
    """
    if not model.languages:
        defaults = {
            "language": F.lit(UNDETERMINED),
            "confidence": F.lit(0.0),
            "accepted": F.lit(False),
        }
        return docs.select("doc_id").withColumns(defaults)
    scored = docs.select(
        "doc_id",
        text().rlike(r"\p{L}").alias("lettered"),
        model.logits().alias("logits"),
    )
    logits = F.col("logits")
    has_letters = F.col("lettered")
    max_logit = F.array_max(logits)
    language = F.element_at(
        F.lit(list(model.languages)), F.array_position(logits, max_logit).cast("int")
    )
    confidence = 1 / F.aggregate(
        logits,
        F.lit(0.0),
        lambda acc, x: acc + F.exp((x - max_logit) / model.temperature),
    )
    return scored.select(
        "doc_id",
        F.when(has_letters, language).otherwise(UNDETERMINED).alias("language"),
        F.when(has_letters, confidence).otherwise(0.0).alias("confidence"),
        (has_letters & (confidence >= model.min_confidence)).alias("accepted"),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy. Label smoothing prevents overconfidence on small samples."""
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    candidates = np.geomspace(0.02, 50, 200)
    return float(
        min(
            candidates,
            key=lambda temperature: -(
                targets * _log_softmax(logits / temperature)
            ).sum(),
        )
    )


def fit_threshold(
    confidences: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest confidence threshold that achieves the target precision, capped at ``precision``."""
    order = np.lexsort((is_correct, -confidences))
    meets_precision = np.cumsum(is_correct[order]) >= precision * np.arange(
        1, len(order) + 1
    )
    return float(confidences[order][meets_precision].min(initial=precision))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _run_sgd_epoch(
    rows: int,
    rates: list[float],
    parameters: np.ndarray,
    examples: Iterable[Example],
    epoch: int,
) -> None:
    embeddings = parameters[:rows]
    outputs = parameters[rows:]
    for label, buckets, freqs in examples:
        if not len(buckets):
            continue
        vectors = embeddings[buckets]
        hidden = freqs @ vectors
        error = np.exp(_log_softmax(outputs @ hidden))
        error[label] -= 1
        # Normalise each update by the squared norm of the layer's input, so long and short texts contribute equally.
        embeddings[buckets] = vectors - np.outer(
            freqs * (rates[epoch] / (freqs @ freqs)), error @ outputs
        )
        outputs -= np.outer(
            error, hidden * (rates[epoch] / (len(hidden) + hidden @ hidden))
        )


def _calibrate_model(
    model: LanguageModel, examples: DataFrame, precision: float
) -> LanguageModel:
    scored = sorted(
        examples.select("doc_id", "label", model.logits().alias("logits"))
        .distinct()
        .collect()
    )
    if not scored:
        return replace(model, min_confidence=precision)
    labels = np.array([row.label for row in scored])
    logits = np.array([row.logits for row in scored])
    temperature = fit_temperature(logits, labels)
    confidences = np.exp(_log_softmax(logits / temperature).max(axis=1))
    threshold = fit_threshold(confidences, logits.argmax(axis=1) == labels, precision)
    return replace(model, temperature=temperature, min_confidence=threshold)
