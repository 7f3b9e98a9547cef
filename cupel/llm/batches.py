"""Vectorized word splitting and hashing over Arrow batches of text, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cupel.llm.documents import text

BATCH_BYTES = 6 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_BASE = 0x9E3779B97F4A7C15


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, slice_bytes: int = 1 << 20
) -> Column:
    """Apply ``kernel`` to the text column in slices of about ``slice_bytes``, with nulls replaced by empty strings.

    Texts are never split, so task memory scales with the larger of the slice size and the longest text. Several copies
    of each Arrow batch are held off-heap, so the session's batch size limit is set to ``BATCH_BYTES`` if it is unset.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    @F.arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        _, offsets = to_utf8_buffer(texts)
        _, slice_starts = np.unique(offsets[:-1] // slice_bytes, return_index=True)
        results = pa.concat_arrays(
            [
                kernel(texts[start:end])
                for start, end in pairwise([*slice_starts, len(texts)])
            ]
        )
        pa.default_memory_pool().release_unused()
        return results

    return apply_kernel(text())


def to_utf8_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes of a string or binary array and its ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, and the text boundaries as word indices."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    return (
        starts,
        np.flatnonzero(is_boundary[1:] & is_word_byte) + 1,
        np.searchsorted(starts, offsets),
    )


def get_group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each item, for contiguous groups delimited by ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each byte span."""
    size = len(data)
    powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.multiply(data, powers[:-1], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    return splitmix64_finalize(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - starts]
        * np.uint64(pow(_HASH_BASE, -size, 1 << 64))
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.full(num_ngrams, ngram_size, np.uint64)
    for offset in range(ngram_size):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[offset : offset + num_ngrams]
    return splitmix64_finalize(combined)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def get_bucket_indices(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the top ``num_bits`` bits of each hash as its bucket index."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def compute_bucket_frequencies(
    text_indices: np.ndarray, buckets: np.ndarray, num_texts: int, num_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the relative frequency of each feature bucket per text, in CSR format (indptr, indices, values)."""
    packed_keys, counts = np.unique(
        text_indices << num_bits | buckets, return_counts=True
    )
    row_indices = packed_keys >> num_bits
    frequencies = counts / np.bincount(row_indices, counts)[row_indices]
    return (
        np.searchsorted(row_indices, np.arange(num_texts + 1)),
        packed_keys & ((1 << num_bits) - 1),
        frequencies,
    )
