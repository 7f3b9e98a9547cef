"""Tests for the per-load data quality gate and for rule counts in the event log."""

from cupel.audit.event_log import EventLog, extract_rule_results
from cupel.functions.columns import union_with_label
from cupel.operators.expectations import rule_counts
from cupel.plans import shop
from cupel.quality.gates import append_valid_loads
from cupel.sources.datasets import SCHEMAS
from tests.support import ORDER_SCHEMA, assert_rows, make_df, minute, order

BRONZE = f"{ORDER_SCHEMA}, ingestion_ts timestamp_ntz"
RULES = shop.ORDER_FLOW.rules
CLEAN_LOAD = [
    (*order("A", None), minute(1)),
    (*order("B", None, amount=None), minute(1)),
]
DIRTY_LOAD = [
    (*order("C", None), minute(2)),
    (*order(None, None, amount=-1.0), minute(2)),
]


def test_aborted_load_commits_nothing_and_does_not_block_other_loads(spark, warehouse):
    target = warehouse.table("silver.orders")
    later_load = [(*order("D", None), minute(3))]
    append_valid_loads(make_df(spark, CLEAN_LOAD + DIRTY_LOAD, BRONZE), RULES, target)
    report_df = append_valid_loads(
        make_df(spark, CLEAN_LOAD + later_load, BRONZE), RULES, target
    )
    assert_rows(target.read().select("order_id"), [("A",), ("D",)])
    assert_rows(
        report_df.select("ingestion_ts", "outcome", "broken_rules", "rows_committed"),
        [
            (minute(1), "committed", "", 1),
            (minute(2), "aborted", "pk_not_null", 0),
            (minute(3), "committed", "", 1),
        ],
    )


def test_rule_counts_round_trip_through_event_log(spark, warehouse):
    per_load_df = rule_counts(
        make_df(spark, CLEAN_LOAD + DIRTY_LOAD, BRONZE), RULES, ["ingestion_ts"]
    )
    counts_df = union_with_label("flow_name", {"orders": per_load_df})
    log = EventLog.of(warehouse)
    log.log_rule_counts(counts_df, at="ingestion_ts")
    assert log.events().dtypes == make_df(spark, [], SCHEMAS["flow_event_log"]).dtypes
    expected_df = counts_df.select(
        "ingestion_ts", "flow_name", "rule_name", "passed_records", "failed_records"
    )
    assert_rows(extract_rule_results(log.events()), expected_df)
