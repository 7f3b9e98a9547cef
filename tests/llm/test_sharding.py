"""Tests for shuffling into shards: exact shard sizes, the allocation matrix distribution and row preservation."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cupel.llm.sharding import (
    sample_hypergeometric,
    matrix_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_rows


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    sample_counts = Counter(
        tuple(sample_hypergeometric(rng, np.array([3, 0, 2, 4]), 4))
        for _ in range(6000)
    )
    for (first, _, second, third), count in sample_counts.items():
        assert count / 6000 == pytest.approx(
            comb(3, first) * comb(2, second) * comb(4, third) / comb(9, 4), abs=0.02
        )


@pytest.mark.parametrize("scale", [1, 10**11])
def test_separately_sampled_matrix_rows_match_row_and_column_totals(scale):
    partition_sizes = np.array([5, 0, 9, 1, 6]) * scale
    shard_sizes = np.array([7, 7, 0, 7]) * scale
    matrix = np.array(
        [
            matrix_row(partition_sizes, shard_sizes, 3, partition)
            for partition in range(5)
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == partition_sizes).all()
        and (matrix.sum(axis=0) == shard_sizes).all()
    )


@pytest.mark.parametrize(("rows", "shards"), [(0, 3), (2, 5), (1003, 1), (5003, 7)])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, rows, shards):
    sharded = shuffle_into_shards(spark.range(rows), shards, key="id").collect()
    assert sorted(row.id for row in sharded) == list(range(rows))
    assert sorted((row.slot, row.shard) for row in sharded) == [
        divmod(index, shards) for index in range(rows)
    ]


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This stands for the loss of an executor")

    def collect_shuffled_ids(df, seed):
        return [
            row.id
            for row in shuffle_into_shards(df, 4, key="id", seed=seed)
            .orderBy("shard", "slot")
            .collect()
        ]

    baseline_ids = collect_shuffled_ids(spark.range(2000, numPartitions=1), 1)
    assert baseline_ids == collect_shuffled_ids(
        spark.range(2000, numPartitions=3).mapInArrow(fail_first_attempt, "id long"), 1
    )
    for other_ids in (
        range(2000),
        baseline_ids[1:] + baseline_ids[:1],
        collect_shuffled_ids(spark.range(2000), 2),
    ):
        assert abs(np.corrcoef(baseline_ids, other_ids)[0, 1]) < 0.08


def test_sharding_preserves_edge_case_rows_and_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    sharded = shuffle_into_shards(docs.withColumn("Shard", F.lit("replaced")), 3)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert_rows(sharded.drop("shard", "slot"), docs)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(20), 2, key="id"), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pyarrow.parquet.read_table(file)["slot"].to_pylist()
    ] == list(range(10))
