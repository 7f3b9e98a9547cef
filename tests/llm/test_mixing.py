"""Tests for source mixing: target sizes, exponentially tilted sampling rates and integer copy counts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cupel.llm.mixing import mix_sources, plan_mix
from tests.llm.support import EDGE_CASE_ROWS, documents, initial_plan, split_words
from tests.support import assert_rows, make_df


def group_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def compute_expected_targets(sizes, weights, total_share, max_copies):
    targets, remaining, limits = (
        {},
        dict(weights),
        {source: max_copies * size for source, size in sizes.items()},
    )
    while sum(remaining.values()):
        scale = (total_share * sum(sizes.values()) - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = {
            source: limits[source]
            for source in remaining
            if scale * remaining[source] > limits[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in remaining.items()
        }
        remaining = {
            source: weight
            for source, weight in remaining.items()
            if source not in targets
        }
    return dict.fromkeys(remaining, 0) | targets


def assert_meets_targets(rows_by_source, weights, total_share=1.0, max_copies=3):
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(
        sizes, weights, total_share, max_copies
    ).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-4
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= max_copies
            for row in rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-200 < row.rate < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def make_token_counts_df(spark, doc_counts):
    rng = random.Random(0)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, int(rng.lognormvariate(5, 1.3)))
        for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, rows, "doc_id bigint, source string, tokens int")


def test_weights_are_assigned_in_code_point_order_and_excess_is_redistributed(spark):
    doc_counts = {
        "Z": 3,
        "a": 3000,
        "b10": 100,
        "b2": 200,
        "￿": 1,
        "😀": 700,
        None: 400,
    }
    docs = make_token_counts_df(spark, doc_counts)
    plan = plan_mix(docs, (5, 2, 1), size=F.col("tokens"))
    rows_by_source = group_by_source(plan)
    assert_meets_targets(rows_by_source, dict(zip(doc_counts, [5, 2, 1] * 3)))
    assert sum(row.copies for row in rows_by_source["a"]) == pytest.approx(
        sum(row.rate for row in rows_by_source["a"]), rel=0.05
    )
    repartitioned_plan = plan_mix(docs.repartition(5), (5, 2, 1), size=F.col("tokens"))
    assert_rows(
        plan.select("doc_id", "copies"), repartitioned_plan.select("doc_id", "copies")
    )


@pytest.mark.parametrize("share", [0.001, 1.3, 50.0])
def test_named_weights_meet_tiny_and_near_limit_targets(spark, share):
    docs = make_token_counts_df(spark, {"a": 200, None: 200, "unnamed": 200})
    weights = {"a": 1.0, None: 1.0}
    plan = plan_mix(
        docs, weights, total_share=share, max_copies=2, size=F.col("tokens")
    )
    assert_meets_targets(
        group_by_source(plan), {**weights, "unnamed": 0}, share, max_copies=2
    )


def test_mixing_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [*EDGE_CASE_ROWS, (30, "", None, "wordless")]
    docs = documents(spark, rows)
    rows_by_source = group_by_source(plan_mix(docs, (5, 2, 1)))
    plan_rows = [row for source_rows in rows_by_source.values() for row in source_rows]
    assert_rows(
        [(row.doc_id, row.size) for row in plan_rows],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    assert_meets_targets(
        rows_by_source, {"a": 5, "b": 2, "wordless": 1, "é": 5, None: 2}
    )
    assert {row.copies for row in plan_rows if not row.size} == {1}
    mixed = mix_sources(docs, (5, 2, 1))
    assert mixed.columns == docs.columns and "Python" not in initial_plan(mixed)
    assert_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)],
    )
