"""Tests for exact and near-duplicate detection and removal, checked against brute-force comparison."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cupel.llm import exact, simhash
from cupel.llm.documents import document_key
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    initial_plan,
    random_text,
    split_words,
)
from tests.support import assert_rows, make_df


def ascii_lowercase_bytes(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize(
    ("keep", "ranges"), [("smallest", 1), ("smallest", 9), ("largest", 9)]
)
def test_exact_duplicate_groups_are_independent_of_range_boundaries(
    spark, keep, ranges
):
    prefix = "The same first bytes in every text "
    rows = [(100 + n, prefix + ("HOT", "hot", f"n{n % 40}")[n % 3]) for n in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (None, prefix + "hot"),
        (20, "É"),
        (21, "é"),
        (22, "é\0"),
        (23, "Kelvin K"),
        (24, "kelvin k"),
    ]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lowercase_bytes(text)].append(doc_id)
    expected = []
    for content, ids in groups.items():
        ids.sort(
            key=lambda doc_id: (
                doc_id is None,
                (doc_id or 0) * (1 if keep == "smallest" else -1),
            )
        )
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    assert_rows(
        exact.find_exact_duplicates(documents(spark, rows), keep=keep, ranges=ranges),
        expected,
    )


def test_hot_key_is_sorted_across_ranges_in_one_shuffle_without_python_udfs(
    spark, monkeypatch
):
    sorted_dfs = []
    monkeypatch.setattr(exact, "materialize", lambda df, _: sorted_dfs.append(df) or df)
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    exact.find_exact_duplicates(docs, ranges=12)
    assert initial_plan(sorted_dfs[0]).count(
        "Exchange"
    ) == 1 and "Python" not in initial_plan(sorted_dfs[0])
    assert (
        max(count for _, count in sorted_dfs[0].groupBy("range").count().collect())
        < 900
    )


def test_exact_dedup_keeps_one_full_row_per_group(spark):
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] not in (2, 2**63 - 1)
    ]
    assert_rows(
        exact.drop_exact_copies(documents(spark, EDGE_CASE_ROWS)),
        documents(spark, expected),
    )


@pytest.mark.parametrize(
    ("keep", "ranges"), [("smallest", 7), ("largest", 7), ("largest", 60)]
)
def test_exact_dedup_keeps_one_row_when_group_spans_ranges(spark, keep, ranges):
    ids = [None, -(2**63), 2**63 - 1, *range(-20, 20)]
    groups = {
        "hot": ids,
        "inner": ids[3:],
        "twice": [5, 5, 6, 6],
        "nameless": [None] * 9,
        "alone": [1],
    }
    rows = [(doc_id, text) for text, members in groups.items() for doc_id in members]
    select_id = min if keep == "smallest" else max
    expected = [
        (select_id(set(members) - {None}, default=None), text)
        for text, members in groups.items()
    ]
    deduplicated = exact.drop_exact_copies(
        documents(spark, rows), keep=keep, ranges=ranges
    )
    assert_rows(deduplicated.select("doc_id", "text"), expected)


def test_exact_dedup_uses_one_shuffle_without_joins_or_python_udfs(spark):
    deduplicated = exact.drop_exact_copies(
        spark.range(600).selectExpr("id AS doc_id", "string(id % 7) AS text"), ranges=12
    )
    plan = initial_plan(deduplicated)
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Python" not in plan
    assert_rows(deduplicated, [(n, str(n)) for n in range(7)])


def test_document_key_distinguishes_null_id_rows_by_text(spark):
    # Use enough texts that a 32-bit checksum would produce several collisions.
    docs = spark.range(300_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert docs.select(document_key()).distinct().count() == 300_000


def fingerprint(text):
    words = split_words(ascii_lowercase_bytes(text).decode())
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def signed(number):
    return number - (number >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "crowded_from"),
    [(0, 100), (1, 4), (2, 1000), (2, 4), (3, 1000), (4, 1000)],
)
def test_simhash_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, crowded_from
):
    rng = random.Random(distance)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    bit_positions = [0, 1, 17, 30, 31, 32, 33, 50, 62, 63]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(bit_positions, n % 4))
        for center in centers
        for n in range(30)
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= distance
    ]
    expected = {frozenset(map(signed, pair)) for pair in similar_pairs}
    df = make_df(
        spark, [(signed(value),) for value in fingerprints] * 2, "fingerprint bigint"
    )
    assert (
        set(
            map(
                frozenset,
                simhash.find_similar_pairs(
                    df, distance, crowded_from=crowded_from
                ).collect(),
            )
        )
        == expected
    )


def test_near_duplicates_are_grouped_into_connected_components(spark):
    original = random_text(0, 600).split()
    rows = [(100 + n, " ".join(original[: 600 - 2 * n]).upper()) for n in range(40)] + [
        (20, "two words"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [fingerprint(row[1]) for row in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            merged = components[i] | components[j]
            components = [
                merged if index in merged else component
                for index, component in enumerate(components)
            ]
    assert any(
        (fingerprints[i] ^ fingerprints[j]).bit_count() > 2
        for component in components
        for i in component
        for j in component
    )
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    docs = documents(spark, rows)
    assert_rows(
        simhash.find_near_duplicates(docs, 3, 2),
        zip((row[0] for row in rows), map(signed, fingerprints), component_ids),
    )
    deduplicated = simhash.drop_near_duplicates(docs, 3, 2)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        dict(zip(map(frozenset, components), component_ids)).values()
    )


@pytest.mark.parametrize(
    "drop",
    [exact.drop_exact_copies, lambda docs: simhash.drop_near_duplicates(docs, 3, 2)],
)
def test_dedup_breaks_id_and_text_ties_deterministically(spark, drop):
    rows = [(1, random_text(1, 30), "en", f"source {n}") for n in range(9)] + [
        (2, random_text(1, 30), "en", "a")
    ]
    [forward_row], [reversed_row] = (
        drop(documents(spark, rows, 1)).collect(),
        drop(documents(spark, rows[::-1], 4)).collect(),
    )
    assert forward_row == reversed_row and forward_row.doc_id == 1


def test_near_dedup_avoids_shuffling_texts_when_duplicates_are_few(spark):
    deduplicated = simhash.drop_near_duplicates(
        spark.range(50).selectExpr("id AS doc_id", "md5(string(id % 45)) AS text"), 3, 2
    )
    assert "Exchange hashpartitioning" not in initial_plan(deduplicated)
    assert_rows(deduplicated.select("doc_id"), [(n,) for n in range(45)])
