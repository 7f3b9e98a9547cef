"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and the corpus into shards. Each (block, shard) pair forms a tile, processed
with a matrix multiplication and a partial selection. A tree aggregation then merges each query's top-k lists. Nothing
is broadcast, so both inputs can be arbitrarily large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_MAX_SCORES_PER_BATCH = 1 << 21


def quantize(vector: Column, scale: float) -> Column:
    """Convert each component ``x`` to ``floor(scale * x)`` as a long. Non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(_is_finite(x), F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    tile_components: int = 1 << 21,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches of each query.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Ties are broken by the smaller id. If both have
    integer embeddings, scores are exact and clamped to the long range; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded.
    Corpus rows are not deduplicated. Query rows are, and those with the same id share one result list. Each side of a
    tile holds about ``tile_components`` vector components, and each merge combines up to ``fan_in`` lists.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    dtype = "long" if is_integral else "double"
    queries, corpus = _filter_valid_embeddings(
        queries, dtype
    ).distinct(), _filter_valid_embeddings(corpus, dtype)
    num_blocks = _compute_num_partitions(queries, tile_components)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        _compute_num_partitions(corpus, tile_components),
        math.ceil(parallelism / num_blocks),
    )

    def search_tile(
        tile_key: tuple[pa.Scalar, ...], block: pa.Table, shard: pa.Table
    ) -> pa.Table:
        tile_top_k = _top_k_in_tile(block, shard.sort_by("vec_id"), k, skip_own_id)
        return tile_top_k.append_column(
            "branch", pa.repeat(tile_key[1], len(tile_top_k))
        )

    tiles = _group_by_tile(queries, "block", num_blocks, "shard", num_shards).cogroup(
        _group_by_tile(corpus, "shard", num_shards, "block", num_blocks)
    )
    candidates = tiles.applyInArrow(
        search_tile,
        f"query_id long, ids array<long>, scores array<{dtype}>, branch long",
    )
    # Bitwise-invert the ids so that a single descending sort orders by score descending, then id ascending.
    matches = F.zip_with(
        "scores",
        "ids",
        lambda s, i: F.struct(s.alias("score"), F.bitwise_not(i).alias("flipped")),
    )
    top_k = _merge_top_k_lists(
        candidates.select("query_id", "branch", matches.alias("matches")),
        num_shards,
        k,
        fan_in,
    )
    return top_k.select(
        "query_id", F.posexplode("matches").alias("place", "match")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.bitwise_not("match.flipped").alias("vec_id"),
        "match.score",
    )


def _is_finite(number: Column) -> Column:
    return F.coalesce(F.abs(number.cast("double")) < math.inf, F.lit(False))


def _filter_valid_embeddings(df: DataFrame, number: str) -> DataFrame:
    valid_rows = df.where(
        F.col("vec_id").isNotNull() & F.forall("embedding", _is_finite)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>")
    )


def _compute_num_partitions(df: DataFrame, components_per_partition: int) -> int:
    num_rows, max_dim = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return max(math.ceil(num_rows * (max_dim or 1) / components_per_partition), 1)


def _group_by_tile(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
):
    """Group rows by tile, hash-partitioning them into ``partition_col`` and replicating them across ``replica_col``."""
    replicated = df.select(
        F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).alias(
            partition_col
        ),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))).alias(
            replica_col
        ),
        "vec_id",
        "embedding",
    )
    return replicated.groupBy("block", "shard")


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _prepare_operands(
    block: pa.Table, shard: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return both operands as doubles, or as Python ints if integer dot products could lose precision as doubles."""
    left, right = _to_matrix(block), _to_matrix(shard)
    dim = min(left.shape[1], right.shape[1])
    score_bound = dim * math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
    )
    dtype = object if left.dtype.kind == "i" and score_bound >= 2**53 else float
    return left[:, :dim].astype(dtype), right[:, :dim].astype(dtype).T


def _top_k_in_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` matches in ``shard``, which must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    left, right = _prepare_operands(block, shard)
    score_type = block["embedding"].type.value_type
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "ids": pa.list_(pa.int64()),
            "scores": pa.list_(score_type),
        }
    )
    batch_size = max(_MAX_SCORES_PER_BATCH // max(len(ids), 1), 1)
    batches = []
    for start in range(0, len(query_ids) if len(ids) else 0, batch_size):
        batch_ids = query_ids[start : start + batch_size]
        scores = left[start : start + batch_size] @ right
        scores = (
            np.clip(scores, -(2**63), 2**63 - 1)
            if scores.dtype == object
            else np.nan_to_num(scores, copy=False)
        )
        if skip_own_id:
            scores[batch_ids[:, None] == ids] = -math.inf
        rows, columns = _top_k_indices(scores, min(k, len(ids)))
        offsets = np.searchsorted(rows, np.arange(len(batch_ids) + 1)).astype(np.int32)
        matches = ids[columns], scores[rows, columns].astype(
            score_type.to_pandas_dtype()
        )
        batches.append(
            pa.record_batch(
                [
                    batch_ids,
                    *(pa.ListArray.from_arrays(offsets, values) for values in matches),
                ],
                schema,
            )
        )
    return pa.Table.from_batches(batches, schema)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores without sorting. Ties are broken by the lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = (scores == kth_score) & (kth_score > -math.inf)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _merge_top_k_lists(
    df: DataFrame, num_branches: int, k: int, fan_in: int
) -> DataFrame:
    merged = F.slice(
        F.sort_array(F.flatten(F.collect_list("matches")), asc=False), 1, k
    ).alias("matches")
    df = df.groupBy("query_id", F.floor(F.col("branch") / fan_in).alias("branch")).agg(
        merged
    )
    return (
        df
        if num_branches <= fan_in
        else _merge_top_k_lists(df, math.ceil(num_branches / fan_in), k, fan_in)
    )
