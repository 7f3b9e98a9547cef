"""Tests for validating and merging streams into silver, including restarts, batch replays and late-arriving data."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cupel.audit.event_log import FLOW_ABORTED, EventLog, extract_rule_results
from cupel.operators.changes import ChangeCapture
from cupel.operators.expectations import RuleViolation
from cupel.operators.flow import Flow
from cupel.plans import shop
from cupel.storage.table import StagedWrite
from cupel.streaming.silver import REJECTS, stream_to_silver
from tests.support import (
    ORDER_SCHEMA,
    MicroBatchSource,
    assert_rows,
    at,
    list_data_files,
    final_plan,
    uncommit_last_batch,
    make_df,
    minute,
    order,
    stopped_before_commit,
    unreadable,
)

RULES = shop.ORDER_FLOW.rules
HISTORY_FLOW = Flow(
    "history", RULES, ChangeCapture(("order_id",), "updated_at", keep_history=True)
)
LATEST_FLOW = Flow(
    "latest",
    RULES,
    ChangeCapture(("order_id",), "updated_at", except_columns=("product_id",)),
)


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "feed", ORDER_SCHEMA)


@pytest.fixture
def silver(warehouse):
    return warehouse.table("silver.orders")


@pytest.fixture
def log(warehouse):
    return EventLog.of(warehouse)


def test_late_changes_and_timestamp_ties_merge_into_existing_history(feed, silver, log):
    feed.deliver(
        order("A", minute(10)),
        order("A", minute(30), "COMPLETED"),
        order("A", minute(40), "REFUNDED"),
    )
    feed.deliver(
        order("A", minute(20), "SHIPPED"),
        order("A", minute(30), "RIVAL"),
        order("A", minute(50), amount=0.0),
    )
    stream_to_silver(feed.stream(), HISTORY_FLOW, silver, log)
    expected = [
        ("PENDING", minute(10), minute(20)),
        ("SHIPPED", minute(20), minute(30)),
        ("RIVAL", minute(30), minute(40)),
        ("REFUNDED", minute(40), None),
    ]
    assert_rows(silver.read().select("order_status", "start_at", "end_at"), expected)


@pytest.mark.parametrize(
    "flow", [HISTORY_FLOW, LATEST_FLOW], ids=lambda flow: flow.name
)
def test_streaming_result_matches_batch_result(
    spark, feed, silver, log, either_route, flow
):
    rng = random.Random(1)
    keys = [None, *"AAAAAAABCDEFGHIJKLMN"]
    times = [None, *(minute(step / 4) for step in range(24))]
    rows = [
        order(
            rng.choice(keys),
            rng.choice(times),
            rng.choice([None, "x", "y"]),
            rng.choice([None, -1.0, 1.0, 2.0]),
        )
        for _ in range(300)
    ]
    for batch in (rows[:120], rows[100:200], rows[200:]):
        feed.deliver(*batch)
    stream_to_silver(feed.stream(), flow, silver, log)
    assert_rows(silver.read(), flow.result(make_df(spark, rows, ORDER_SCHEMA)))


def test_recent_batch_skips_old_closed_partitions_and_does_not_rewrite_old_open_partitions(
    feed, silver, log
):
    times = [
        at("2026-01-05"),
        at("2026-01-06"),
        at("2026-02-05"),
        at("2026-03-05"),
        at("2026-03-06"),
    ]
    feed.deliver(*(order("busy", ts) for ts in times[:4]), order("resting", times[0]))
    stream_to_silver(feed.stream(), HISTORY_FLOW, silver, log)
    old_files = list_data_files(silver, "2026-01-01", "2026-02-01", "open-2026-01-01")
    feed.deliver(order("busy", times[4]))
    with unreadable(list_data_files(silver, "2026-01-01", "2026-02-01")):
        stream_to_silver(feed.stream(), HISTORY_FLOW, silver, log)
    assert old_files < list_data_files(silver)
    expected = [*zip(times, [*times[1:], None]), (times[0], None)]
    assert_rows(silver.read().select("start_at", "end_at"), expected)


@pytest.mark.parametrize(
    "flow", [HISTORY_FLOW, LATEST_FLOW], ids=lambda flow: flow.name
)
def test_merge_recomputes_only_changed_keys(feed, silver, log, monkeypatch, flow):
    feed.deliver(*(order(f"O{i}", minute(i)) for i in range(50)))
    stream_to_silver(feed.stream(), flow, silver, log)
    seen_keys = set()
    plans = []
    original_apply = ChangeCapture.apply
    original_add = StagedWrite.add_unshuffled

    def spy_apply(capture, df):
        seen_keys.update(row["order_id"] for row in df.collect())
        return original_apply(capture, df)

    def spy_add(staged_write, df):
        if staged_write.table.path == silver.path:
            plans.append(final_plan(df))
        return original_add(staged_write, df)

    monkeypatch.setattr(ChangeCapture, "apply", spy_apply)
    monkeypatch.setattr(StagedWrite, "add_unshuffled", spy_add)
    feed.deliver(order("O7", minute(100)), order("new", minute(100)))
    stream_to_silver(feed.stream(), flow, silver, log)
    assert seen_keys == {"O7", "new"}
    plan_above_scan = plans[-1].partition("FileScan")[0]
    assert "LeftAnti" in plan_above_scan and "Exchange" not in plan_above_scan
    assert silver.read().select("order_id").distinct().count() == 51


def test_rows_rejects_and_counts_are_written_exactly_once_across_restarts(
    feed, silver, log
):
    flow = Flow("checked", RULES, required=("order_id",))
    accepted_rows = [
        order("A", minute(1)),
        order("A", minute(1)),
        order("B", None, country="US\n"),
    ]
    feed.deliver(
        *accepted_rows,
        order("C", minute(1), amount=None, country=None),
        order(None, minute(1)),
    )
    for table in (silver, log.table):
        with stopped_before_commit(table):
            stream_to_silver(feed.stream(), flow, silver, log)
    stream_to_silver(feed.stream(), flow, silver, log)
    uncommit_last_batch(silver)
    stream_to_silver(feed.stream(), flow, silver, log)
    assert_rows(silver.read(), accepted_rows)
    assert_rows(silver.side(REJECTS).read(), [order(None, minute(1))])
    counts_df = extract_rule_results(log.events()).select(
        "rule_name", "passed_records", "failed_records"
    )
    assert_rows(
        counts_df,
        [("pk_not_null", 4, 0), ("positive_amount", 3, 1), ("valid_country", 2, 2)],
    )


def test_task_retries_do_not_duplicate_rows_or_counts(feed, silver, log):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This stands for the loss of an executor")

    feed.deliver(
        order("A", minute(1)),
        order("A", minute(2)),
        order("B", minute(1), amount=0.0),
        order(None, None),
    )
    stream_to_silver(
        feed.stream().mapInArrow(fail_first_attempt, ORDER_SCHEMA),
        HISTORY_FLOW,
        silver,
        log,
    )
    assert_rows(
        silver.read().select("start_at", "end_at"),
        [(minute(1), minute(2)), (minute(2), None)],
    )
    assert silver.side(REJECTS).read().count() == 1
    assert_rows(
        extract_rule_results(log.events()).select("passed_records", "failed_records"),
        [(3, 0), (2, 1), (3, 0)],
    )


def test_fail_rule_violation_aborts_entire_batch(feed, silver, log):
    feed.deliver(order("A", minute(1)))
    feed.deliver(order("B", minute(2)), order(None, minute(2), amount=-1.0))
    for _ in range(2):
        with pytest.raises(RuleViolation, match="pk_not_null"):
            stream_to_silver(feed.stream(), Flow("strict", RULES), silver, log)
    assert_rows(silver.read(), [order("A", minute(1))])
    assert (
        "pk_not_null"
        in log.events().filter(F.col("event_type") == FLOW_ABORTED).first()["message"]
    )
