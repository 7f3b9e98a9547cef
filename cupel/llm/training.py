"""Distributed online learning on Spark using iterative parameter mixing (McDonald, Hall and Mann, 2010).

Examples are partitioned into shards. In each epoch, every shard starts from the same parameters and trains on its
examples sequentially, then the executors each average a slice of the results. Shard assignment and example order
are derived from hashes of the ids, so the model does not depend on the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import map_texts
from cupel.llm.documents import uniform
from cupel.session import cached, materialize

# Sparse rows in CSR format: row offsets, column indices and values.
SparseRows = tuple[np.ndarray, np.ndarray, np.ndarray]
# A label with the column indices and values of one sparse row.
Example = tuple[int, np.ndarray, np.ndarray]

_SHARD_ROWS = 2_000
_MAX_SHARDS = 64
_PARAMETER_PARTS_SCHEMA = "part int, parameters binary"


def sample_labels(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Uniformly sample at most ``max_rows`` distinct (``doc_id``, ``label``) pairs, excluding those with nulls."""
    valid_labels = labels.select("doc_id", "label").dropna()
    random_key = uniform(seed, "doc_id")
    # Downsample first to keep the number of rows in the top-k sort close to the sample size.
    candidates = valid_labels.filter(
        random_key < 2 * max_rows / max(valid_labels.count(), 1)
    ).distinct()
    return materialize(
        candidates.orderBy(random_key, "doc_id", "label").limit(max_rows),
        "label-sample",
    )


def join_labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Broadcast-join a bounded label sample with its texts. The corpus is scanned but not shuffled."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def fit_in_shards(
    docs: DataFrame,
    sample: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    learn: Callable[[np.ndarray, Iterable[Example], int], None],
    parameters: np.ndarray,
    epochs: int,
) -> np.ndarray:
    """Fit float32 ``parameters`` to integer labels. ``learn(parameters, examples, epoch)`` must update in place."""
    num_shards = min(math.ceil(sample.count() / _SHARD_ROWS), _MAX_SHARDS)
    if not num_shards:
        return parameters
    features = map_texts(
        lambda texts: _sparse_rows_to_arrow(*featurize(texts)),
        "columns array<int>, values array<float>",
    )
    examples = (
        join_labelled_texts(docs, sample)
        .repartitionById(num_shards, F.pmod(F.hash("doc_id"), F.lit(num_shards)))
        .sortWithinPartitions(F.xxhash64("doc_id", "label", "text"))
        .select("label", features.alias("features"))
    )
    with cached(examples):
        for epoch in range(epochs):
            shard_parameters = examples.mapInArrow(
                partial(_train_shard, learn, parameters, epoch, num_shards),
                _PARAMETER_PARTS_SCHEMA,
            )
            by_part = shard_parameters.repartitionById(num_shards, "part").groupBy(
                "part"
            )
            if means := sorted(
                by_part.applyInArrow(
                    _average_parameters, _PARAMETER_PARTS_SCHEMA
                ).collect()
            ):
                parameters = np.frombuffer(
                    b"".join(mean for _, mean in means), np.float32
                ).reshape(parameters.shape)
    return parameters


def _sparse_rows_to_arrow(
    row_offsets: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.Array:
    flat_arrays = columns.astype(np.int32), values.astype(np.float32)
    list_arrays = [
        pa.ListArray.from_arrays(row_offsets.astype(np.int32), array)
        for array in flat_arrays
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _iter_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
    for batch in batches:
        for label, columns, values in zip(
            batch["label"].to_pylist(), *batch["features"].flatten()
        ):
            yield label, columns.values.to_numpy().astype(
                np.intp
            ), values.values.to_numpy()


def _train_shard(
    learn: Callable,
    parameters: np.ndarray,
    epoch: int,
    parts: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    local_parameters = parameters.copy()
    learn(local_parameters, _iter_examples(batches), epoch)
    chunks = [
        chunk.tobytes() for chunk in np.array_split(local_parameters.ravel(), parts)
    ]
    yield pa.record_batch(
        {"part": np.arange(parts, dtype=np.int32), "parameters": chunks}
    )


def _average_parameters(results: pa.Table) -> pa.Table:
    # Sort before summing so floating-point rounding does not depend on which shard finished first.
    chunks = [
        np.frombuffer(chunk, np.float32)
        for chunk in sorted(results["parameters"].to_pylist())
    ]
    return pa.table(
        {
            "part": results["part"][:1],
            "parameters": [(sum(chunks) / len(chunks)).tobytes()],
        }
    )
