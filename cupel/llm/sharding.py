"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Based on Gustedt, "Efficient Sampling of Random Permutations" (2008): sample the number of rows each partition sends
to each target, as distributed under a uniform permutation; permute each partition; exchange; permute each target.

Partitions are defined by a hash of the id rather than by input file, because after an executor loss Spark may split
files differently for the counting pass and the exchange. Targets are slot ranges within a shard, so no task handles
a whole shard. The numbers of partitions and targets are both on the order of the square root of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import quoted, row_hash


def shuffle_into_shards(
    df: DataFrame, num_shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within it. Shard sizes differ by at most one.

    The result depends only on the rows and the seed. Duplicates and rows with nulls are treated like any other row.
    All input columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_count = df.count()
    num_partitions = math.isqrt(row_count) // 2 + 1
    partitioned = df.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(num_partitions))
        .cast("int")
        .alias("partition"),
        F.xxhash64(F.lit(seed), row_hash(df.schema)).alias("order"),
    )
    sent = np.zeros(num_partitions, np.int64)
    for partition, count in partitioned.groupBy("partition").count().collect():
        sent[partition] = count
    received = np.array(
        [
            _split_evenly(size, -(-num_partitions // num_shards))
            for size in _split_evenly(row_count, num_shards)
        ]
    )

    with_targets = _with_group_rank(partitioned, "partition", num_partitions).select(
        "row",
        _target_slot_range(sent, received, seed).alias("address"),
        F.xxhash64(F.lit(seed), "partition", "rank").alias("order"),
    )
    shuffled = _with_group_rank(
        with_targets.select("row", "address.*", "order"), "target", received.size
    )
    passthrough_cols = [
        f"row.{quoted(name)}"
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return shuffled.select(
        *passthrough_cols, "shard", (F.col("first_slot") + F.col("rank")).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. Reading its files in name order yields the rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def matrix_row(
    sent: np.ndarray, received: np.ndarray, seed: int, partition: int
) -> np.ndarray:
    """Return one row of the random matrix with row sums ``sent`` and column sums ``received``.

    The column totals are split recursively between the two halves of the rows, down to the requested row. Each split
    has its own deterministic seed, so all tasks agree on the matrix without materializing it.
    """
    low, high = 0, len(sent)
    while high - low > 1:
        middle = (low + high) // 2
        first_half = sample_hypergeometric(
            np.random.default_rng([seed % 2**64, low, high]),
            received,
            sent[low:middle].sum(),
        )
        if partition < middle:
            high, received = middle, first_half
        else:
            low, received = middle, received - first_half
    return received


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the number drawn from each category of ``counts``.

    NumPy's sampler is limited to a billion items. This one selects each item with a Bernoulli trial, then corrects
    the small surplus or shortfall the same way. All items are treated symmetrically, so the distribution is exact.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _with_group_rank(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Add a zero-based ``rank`` by ``order`` within each group, spreading the integer group ids evenly across tasks."""
    num_tasks = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy("order")) - 1
    return df.repartitionById(num_tasks, group_col).withColumn("rank", rank)


def _target_slot_range(sent: np.ndarray, received: np.ndarray, seed: int) -> Column:
    """Map each row's ``partition`` and ``rank`` to its target slot range. ``received`` has one row per shard."""
    first_slots = (received.cumsum(axis=1) - received).ravel()

    @F.arrow_udf("target int, shard int, first_slot long")
    def assign_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_matrix_row = lru_cache(1)(partial(matrix_row, sent, received.ravel(), seed))
        for batch in batches:
            partitions, ranks = (column.to_numpy() for column in batch)
            target = np.empty(len(ranks), np.int32)
            for partition in np.unique(partitions):
                mask = partitions == partition
                target[mask] = np.searchsorted(
                    get_matrix_row(partition).cumsum(), ranks[mask], side="right"
                )
            fields = [target, target // received.shape[1], first_slots[target]]
            yield pa.StructArray.from_arrays(fields, ["target", "shard", "first_slot"])

    return assign_targets("partition", "rank")
