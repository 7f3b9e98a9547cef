"""Tests for the generic operators, compared with plain Python implementations on random data with one hot key."""

import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies

from cupel.operators import (
    changes,
    data_tests,
    expectations,
    graph,
    medians,
    ordered,
    skew,
)
from cupel.operators.expectations import Action, Rule, RuleViolation
from cupel.operators.joins import lookup, semi_join, anti_join
from tests.support import assert_rows, make_df, minute

CHANGE_SCHEMA = "key string, at timestamp_ntz, colour string, size int"
RULES = (
    Rule("keyed", "key IS NOT NULL", Action.FAIL),
    Rule("positive", "size > 0", Action.DROP),
    Rule("coloured", "colour <> ''", Action.WARN),
)


def random_changes(seed, count=400):
    """Generate change records with duplicates, timestamp ties and nulls. The hot key has several in most minutes."""
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [f"k{i}" for i in range(40)]
    return [
        (
            rng.choice(keys),
            minute(rng.randrange(120) / 8),
            rng.choice([None, "red", "Red"]),
            rng.choice([None, 1]),
        )
        for _ in range(count)
    ]


def nulls_lowest(row):
    return [(value is not None, value) for value in row]


def versions_by_key(rows):
    deduplicated = {row[:2]: row for row in sorted(rows, key=nulls_lowest)}
    by_key = defaultdict(list)
    for row in deduplicated.values():
        by_key[row[0]].append(row)
    return by_key


def with_end_times(versions):
    return zip(versions, [*(row[1] for row in versions[1:]), None])


def build_expected_history(rows):
    return [
        (*row, row[1], end)
        for versions in versions_by_key(rows).values()
        for row, end in with_end_times(versions)
    ]


def test_find_hot_keys_flags_only_skewed_keys(spark):
    uniform_df = spark.range(30_000).selectExpr("id DIV 3 AS key")
    assert skew.find_hot_keys(uniform_df, ["key"]) is None
    skewed_df = uniform_df.union(spark.range(15_000).selectExpr("-1 AS key"))
    hot_df = skewed_df.filter(skew.find_hot_keys(skewed_df, ["key"]))
    assert hot_df.filter("key = -1").count() == 15_000
    assert hot_df.count() < 15_500


def test_latest_rows(spark):
    rows = random_changes(1)
    latest_df = changes.latest_rows(make_df(spark, rows, CHANGE_SCHEMA), ["key"], "at")
    assert_rows(
        latest_df, [versions[-1] for versions in versions_by_key(rows).values()]
    )


def test_version_history(spark, either_route):
    rows = random_changes(2)
    capture = changes.ChangeCapture(("key",), "at", keep_history=True)
    changes_df = make_df(spark, rows, CHANGE_SCHEMA)
    assert_rows(capture.apply(changes_df), build_expected_history(rows))
    assert (
        capture.schema(changes_df.schema).simpleString()
        == capture.apply(changes_df).schema.simpleString()
    )


SMALL_CHANGE_FEEDS = strategies.lists(
    strategies.tuples(
        strategies.sampled_from("ab"),
        strategies.integers(0, 4).map(minute),
        strategies.none() | strategies.text(max_size=1),
        strategies.none(),
    ),
    max_size=12,
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(first=SMALL_CHANGE_FEEDS, second=SMALL_CHANGE_FEEDS)
def test_incremental_merge_matches_full_history(spark, first, second):
    capture = changes.ChangeCapture(("key",), "at", keep_history=True)
    target_df = make_df(
        spark,
        build_expected_history(first),
        f"{CHANGE_SCHEMA}, start_at timestamp_ntz, end_at timestamp_ntz",
    )
    assert_rows(
        capture.merge(target_df, make_df(spark, second, CHANGE_SCHEMA)),
        build_expected_history(first + second),
    )


def test_merge_preserves_end_at_when_next_version_is_missing(spark, either_route):
    capture = changes.ChangeCapture(("key",), "at", keep_history=True)
    existing_rows = [
        ("a", 1, "x", 1, 2),
        ("a", 5, "x", 5, 9),
        ("a", 9, "x", 9, None),
        ("b", 1, "x", 1, 4),
    ]
    merged_df = capture.merge(
        make_df(
            spark,
            existing_rows,
            "key string, at int, colour string, start_at int, end_at int",
        ),
        make_df(
            spark, [("a", 7, "x"), ("a", 9, "y")], "key string, at int, colour string"
        ),
    )
    changed_rows = [("a", 5, "x", 5, 7), ("a", 7, "x", 7, 9), ("a", 9, "y", 9, None)]
    assert_rows(merged_df, [existing_rows[0], existing_rows[3], *changed_rows])


def test_tracked_history_adds_versions_only_when_tracked_columns_change(
    spark, either_route
):
    rows, expected = random_changes(3), []
    for key, versions in versions_by_key(rows).items():
        changed = [
            row
            for prev, row in zip([None, *versions], versions)
            if prev is None or prev[2] != row[2]
        ]
        expected += [
            (key, version, row[2], row[1], end)
            for version, (row, end) in enumerate(with_end_times(changed), 1)
        ]
    assert_rows(
        changes.tracked_history(
            make_df(spark, rows, CHANGE_SCHEMA), ["key"], "at", ["colour"]
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("data_type", "positions"),
    [
        (
            "bigint",
            [-(2**63), -65_537, -1, 0, 1, 2, 65_535, 65_536, 2**63 - 2, 2**63 - 1],
        ),
        (
            "string",
            [
                "",
                "2026",
                "2026-01-01T00:00:01",
                "2026-01-01T00:00:02",
                "2026-01-01T00:00:03",
                "z",
            ],
        ),
        ("double", [-math.inf, -1.5, 0.0, 1e-300, 1e300, math.inf]),
        ("decimal(38,0)", [Decimal(10**27 + step) for step in range(4)]),
        ("array<int>", [[], [1], [1, 2], [2]]),
        ("date", [minute(days * 1440).date() for days in range(4)]),
    ],
)
def test_version_history_supports_non_timestamp_sequence_columns(
    spark, either_route, data_type, positions
):
    changes_df = make_df(
        spark,
        [("k", position) for position in positions],
        f"key string, at {data_type}",
    )
    history_df = changes.version_history(changes_df, ["key"], "at").select(
        "start_at", "end_at"
    )
    assert_rows(history_df, zip(positions, [*positions[1:], None]))


def test_version_history_supports_composite_keys_special_column_names_and_maps(
    spark, either_route
):
    schema = "`shop.id` int, `item id` int, `seen at` int, `a.b` map<string,int>"
    df = make_df(
        spark,
        [
            (1, 1, 1, {"x": 9}),
            (1, 1, 2, {"x": 1}),
            (1, 1, 2, {"x": 2}),
            (1, 2, 1, None),
        ],
        schema,
    )
    history_df = changes.version_history(df, ["shop.id", "item id"], "seen at")
    assert_rows(
        history_df,
        [
            (1, 1, 1, {"x": 9}, 1, 2),
            (1, 1, 2, {"x": 2}, 2, None),
            (1, 2, 1, None, 1, None),
        ],
    )


def test_diff_snapshots(spark):
    old_df = make_df(
        spark, [(1, "same"), (2, None), (3, "gone"), (5, None)], "key int, value string"
    )
    new_df = make_df(
        spark,
        [(1, "same"), (2, "filled"), (4, None), (5, None)],
        "key int, value string",
    )
    expected = [
        ("update_before", 2, None),
        ("update_after", 2, "filled"),
        ("delete", 3, "gone"),
        ("insert", 4, None),
    ]
    assert_rows(changes.diff_snapshots(old_df, new_df, ["key"]), expected)


def test_as_of_join(spark, either_route):
    versions = random_changes(4)
    events = [row[:2] for row in random_changes(5)] + [
        (None, minute(9)),
        ("unknown", minute(9)),
    ]
    by_key = versions_by_key(versions)

    def get_version_as_of(key, at):
        return (
            [(None, None, None)] + [row[1:] for row in by_key[key] if row[1] <= at]
        )[-1]

    history_df = make_df(
        spark, [*versions, (None, minute(0), "blue", 1)], CHANGE_SCHEMA
    ).withColumnRenamed("at", "since")
    events_df = make_df(spark, events, "key string, at timestamp_ntz")
    joined_df = ordered.as_of_join(events_df, history_df, ["key"], "at", "since")
    assert_rows(joined_df, [(*event, *get_version_as_of(*event)) for event in events])


def test_medians_are_exact(spark):
    rng = random.Random(6)
    groups = {
        size: [rng.choice([7, rng.randrange(-40, 400)]) for _ in range(size)]
        for size in range(1, 40)
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value bigint",
    )
    summary_df = medians.summarize(df, ["key"], "value").select(
        "key", "count", "mean", "median", "max"
    )
    expected = [
        (
            key,
            len(values),
            statistics.fmean(values),
            float(statistics.median(values)),
            max(values),
        )
        for key, values in groups.items()
    ]
    assert_rows(summary_df, expected)


def test_null_keys_match_in_semi_and_anti_joins_but_not_in_lookups(spark):
    left_df = make_df(spark, [(1,), (2,), (None,)], "key int")
    right_df = make_df(
        spark, [(1, "one"), (None, "none"), (2**40, "wide")], "key bigint, name string"
    )
    assert_rows(
        lookup(left_df, right_df, ["key"]), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows(semi_join(left_df, right_df, ["key"]), [(1,), (None,)])
    assert_rows(anti_join(left_df, right_df, ["key"]), [(2,)])


def compute_hop_counts(origin, edges):
    hops, frontier = {}, {origin}
    for depth in range(len(edges) + 1):
        hops.update(dict.fromkeys(frontier, depth))
        frontier = {target for source, target in edges if source in frontier} - set(
            hops
        )
    return hops


def test_reachability_handles_long_chains_cycles_and_shortcuts(spark):
    edges = [(node, node + 1) for node in range(16)] + [
        (16, 0),
        (2, 5),
        (2, 5),
        (7, 7),
        (30, 31),
    ]
    origins_df = make_df(spark, [(0,), (9,), (9,), (50,)], "origin int")
    reachable_df = graph.reachable(
        make_df(spark, [*edges, (3, None)], "source int, target int"), origins_df
    )
    assert_rows(
        reachable_df,
        [
            (origin, *item)
            for origin in (0, 9, 50)
            for item in compute_hop_counts(origin, edges).items()
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    chain = rng.sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 140)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *((rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)),
    ]
    undirected = edges + [(target, source) for source, target in edges]
    component_ids = {
        node: min(compute_hop_counts(node, undirected))
        for node in {source for source, _ in undirected}
    }
    components_df = graph.connected_components(
        make_df(spark, edges, "source int, target int")
    )
    assert_rows(
        components_df,
        [
            (node, component)
            for node, component in component_ids.items()
            if node != component
        ],
    )


@pytest.fixture
def checked_rows(spark):
    rows = [
        ("a", 1, "red"),
        ("a", 1, "red"),
        ("b", 1, None),
        ("c", None, "red"),
        (None, -1, ""),
    ]
    return make_df(spark, rows, "key string, size int, colour string")


def test_rules_evaluate_all_rows_and_treat_null_as_failure(checked_rows):
    result = expectations.check(checked_rows, RULES)
    assert (result.checked, result.accepted, list(result.failures.values())) == (
        5,
        3,
        [1, 2, 2],
    )
    with pytest.raises(RuleViolation, match="1 rows break rule keyed"):
        result.raise_if_fatal()


def test_rejected_rows_skip_rule_evaluation(checked_rows):
    result = expectations.check(checked_rows, RULES, required=["key"])
    assert (result.rejected, result.checked, list(result.failures.values())) == (
        1,
        4,
        [0, 1, 1],
    )
    result.raise_if_fatal()


def test_input_splits_into_accepted_and_quarantined_rows(checked_rows):
    assert_rows(
        expectations.accepted(checked_rows, RULES),
        [("a", 1, "red"), ("a", 1, "red"), ("b", 1, None)],
    )
    expected = [
        ("c", None, "red", "positive", "DROP"),
        (None, -1, "", "coloured,keyed,positive", "FAIL"),
    ]
    assert_rows(expectations.get_quarantined_rows(checked_rows, RULES), expected)


def test_data_tests_report_failure_counts(spark):
    tables = {
        "child": make_df(
            spark,
            [("a",), ("a",), ("A",), ("A",), ("A",), (None,), (None,)],
            "ref string",
        ),
        "parent": make_df(spark, [("a",), (None,)], "id string"),
    }
    tests = [
        data_tests.Unique("child", "ref"),
        data_tests.NotNull("child", "ref"),
        data_tests.Relationship("child", "ref", to="parent", field="id"),
        data_tests.Unique("parent", "id"),
    ]
    expected = [
        ("child", "unique", "ref", 2, False),
        ("child", "not_null", "ref", 2, False),
        ("child", "relationships", "ref", 3, False),
        ("parent", "unique", "id", 0, True),
    ]
    assert_rows(data_tests.run_data_tests(tests, tables), expected)


def test_data_tests_on_same_table_share_one_scan(spark, tmp_path):
    rows = [
        (1, 7, "a", None),
        (1, 8, "A", {"k": 1}),
        (None, 8, None, None),
        (2, None, "a", {}),
        (2, 9, "b", None),
    ]
    spark.createDataFrame(
        rows, "id int, shop int, `item.id` string, notes map<string, int>"
    ).write.parquet(str(tmp_path / "sales"))
    tables = {
        "sales": spark.read.parquet(str(tmp_path / "sales")),
        "shops": spark.sql("VALUES (7.0), (7.0), (8.5), (NULL) AS shops(id)"),
        "items": spark.sql("VALUES ('a'), ('a'), ('c') AS items(id)"),
    }
    failures = {
        data_tests.Unique("sales", "id"): 2,
        data_tests.NotNull("sales", "id"): 1,
        data_tests.NotNull("sales", "notes"): 3,
        data_tests.Relationship("sales", "shop", to="shops", field="id"): 3,
        data_tests.Relationship("sales", "item.id", to="items", field="id"): 2,
    }
    results_df = data_tests.run_data_tests(list(failures), tables)
    assert (
        results_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 1
    )
    assert_rows(
        results_df,
        [
            ("sales", test.name, test.column, count, False)
            for test, count in failures.items()
        ],
    )
