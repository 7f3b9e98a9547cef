"""Tests for substring deduplication, checked against brute-force n-gram counts."""

import random
from collections import Counter

import pytest

from cupel.llm import substrings
from cupel.llm.substrings import find_repeats, remove_repeats
from cupel.session import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text, split_words
from tests.support import assert_rows, final_plan, settings


def brute_force_substring_dedup(rows, length):
    tokenized_docs = [(row[0], split_words(row[1])) for row in rows]
    ngrams_per_doc = [
        [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        for _, words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenized_docs, ngrams_per_doc):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )


@pytest.mark.parametrize(
    ("length", "anchor", "vocabulary"), [(12, 3, 2), (6, 1, 4), (3, 3, 20)]
)
def test_matches_brute_force_on_overlapping_repeats_with_small_vocabulary(
    spark, length, anchor, vocabulary
):
    rows = [
        (doc_id, random_text(doc_id, doc_id % 50, vocabulary)) for doc_id in range(80)
    ]
    expected = list(brute_force_substring_dedup(rows, length))
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows(
        remove_repeats(documents(spark, rows), length, anchor_words=anchor).drop(
            "repeats"
        ),
        expected,
    )


def test_matches_brute_force_on_near_duplicates_shared_passages_and_edge_cases(spark):
    rng = random.Random(0)
    original = random_text(0, 200).split()
    near_duplicates = [
        (
            100 + n,
            "\n".join(f"e{n % 9}" if rng.random() < 0.03 else w for w in original),
        )
        for n in range(30)
    ]
    shared_passage_rows = [
        (
            n,
            f"{random_text(n, 20)}  {random_text(n % 2 + 1, 34 + n % 2)}\t{random_text(n + 99, 9)}",
        )
        for n in range(200, 240)
    ]
    rows = [
        *near_duplicates,
        *shared_passage_rows,
        (300, "again " * 35),
        (301, "more " * 36),
        (302, "x y z " * 30),
        *EDGE_CASE_ROWS,
    ]
    assert_rows(
        remove_repeats(documents(spark, rows), 35).drop("repeats"),
        brute_force_substring_dedup(rows, 35),
    )


def test_removes_thousands_of_repeats_from_long_text(spark):
    text = " ".join(f"{random_text(0, 40)} own{n}" for n in range(5_000))
    [result] = remove_repeats(documents(spark, [(1, text)]), 35).collect()
    assert (result.n_removed, result.text) == (
        200_000,
        " ".join(f"own{n}" for n in range(5_000)),
    )


def test_repeat_spans_are_maximal_and_adjacent_spans_are_merged(spark):
    rows = [(1, "x a b c d e f g h y"), (2, "a b c d e z f g h"), (3, "A b c")]
    assert_rows(
        find_repeats(documents(spark, rows), 3), [(1, 1, 9), (2, 0, 5), (2, 6, 9)]
    )


def test_texts_are_shuffled_once_for_match_extension_and_once_for_removal(
    spark, data_dir, monkeypatch
):
    plans = {}

    def materialize_spy(df, label):
        plans[label] = final_plan(df) if label == "matches" else ""
        return materialize(df, label)

    monkeypatch.setattr(substrings, "materialize", materialize_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        removal_plan = final_plan(
            remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), 35)
        )
    # The other three shuffles are for the seeds, the pivots and the occurrences joined with them.
    assert plans["matches"].count("- Exchange") == 4
    assert [
        plan.count("FileScan parquet [doc_id")
        for plan in (plans["matches"], removal_plan)
    ] == [1, 1]
