"""Tests for top-k inner product search, checked against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cupel.llm.search import quantize, top_k_inner_products
from tests.support import assert_rows, make_df


def make_vectors_df(spark, rows, element_type="bigint"):
    df = make_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    return df.withColumns(
        dict.fromkeys(("block", "shard", "score", "rank", "query_id"), F.lit("extra"))
    )


def brute_force_top_k(queries, corpus, k, skip_own_id):
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if not (skip_own_id and vec_id == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize(
    ("k", "skip_own_id", "number"),
    [(7, True, "long"), (200, True, "int"), (3, False, "double")],
)
def test_top_k_matches_brute_force_with_ties_across_tiles_and_merge_levels(
    spark, k, skip_own_id, number
):
    rng = random.Random(0)
    scale = 0.5 if number == "double" else 1
    corpus = [
        (vec_id, [rng.randint(-2, 2) * scale for _ in range(3)])
        for vec_id in range(-30, 90)
    ]
    queries_df = make_vectors_df(spark, corpus[::6], number)
    corpus_df = make_vectors_df(spark, corpus, number)
    actual = top_k_inner_products(
        queries_df, corpus_df, k, skip_own_id=skip_own_id, tile_components=40, fan_in=3
    )
    assert_rows(actual, brute_force_top_k(corpus[::6], corpus, k, skip_own_id))


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    df = make_vectors_df(
        spark, [(1, [0.3, -0.3]), *[(2, [1.0])] * 2, (3, []), *invalid_rows], "float"
    )
    df = df.withColumn("embedding", quantize(F.col("embedding"), 4))
    valid_rows = [(1, [1, -2]), (2, [4]), (3, [])]
    expected = brute_force_top_k(
        valid_rows, [*valid_rows, valid_rows[1]], 10, skip_own_id=True
    )
    assert_rows(top_k_inner_products(df, df, 10, skip_own_id=True), expected)


def test_large_scores_are_exact_and_clamped_to_int64_range(spark):
    queries = [(0, [2**31 + 1, 1])]
    corpus = [(1, [2**31, 0]), (2, [2**31, 1]), (3, [2**60, 0]), (4, [-(2**60), 0])]
    expected = [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**62 + 2**31 + 1),
        (0, 3, 1, 2**62 + 2**31),
        (0, 4, 4, -(2**63)),
    ]
    actual = top_k_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, corpus + queries),
        9,
        skip_own_id=True,
    )
    assert_rows(actual, expected)


def test_query_without_candidates_returns_no_rows(spark):
    df = make_vectors_df(spark, [(1, [1])])
    assert top_k_inner_products(df, df, 3, skip_own_id=True).collect() == []
    assert top_k_inner_products(df, make_vectors_df(spark, []), 3).collect() == []
