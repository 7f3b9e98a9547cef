"""Tests that compare each job and report with its reference SQL on sample, edge-case and empty datasets."""

from importlib import import_module

import pytest

from cupel.cli import get_query_registry
from cupel.operators import skew
from tests.support import assert_matches_sql, run_sql, settings

QUERIES = get_query_registry()
# These approximate and model-based queries have no SQL equivalent. The estimate tests validate them separately.
QUERIES_WITHOUT_SQL = [
    "approx_active_customers",
    "approx_column_profile",
    "approx_hot_keys",
    "approx_query_latency",
    "query_duration_model",
    "refund_risk_model",
    "spend_forecast",
]


def get_reference_sql(name):
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(import_module(f"{package}.sql"), name.upper())


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(on_every_export, name):
    on_every_export(
        lambda spark, folder: assert_matches_sql(
            QUERIES[name](spark, folder), get_reference_sql(name), folder
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "fct_order_versions",
        "order_status_transitions",
        "customers_snapshot_history",
        "orders_with_customer_as_of",
    ],
)
def test_history_query_matches_reference_sql_with_skew_handling(
    spark, odd_data_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    assert_matches_sql(
        QUERIES[name](spark, odd_data_dir), get_reference_sql(name), odd_data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_datasets(
    spark, odd_data_dir, empty_data_dir, name
):
    edge_case_df = QUERIES[name](spark, odd_data_dir)
    empty_input_df = QUERIES[name](spark, empty_data_dir)
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert len(edge_case_df.collect()) >= max(len(empty_input_df.collect()), 1)


@pytest.mark.parametrize("name", ["expectation_audit", "egress_audit"])
def test_audit_is_sorted_by_event_time_descending(spark, data_dir, name):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        event_times = [
            row["event_time"] for row in QUERIES[name](spark, data_dir).collect()
        ]
    assert event_times == sorted(event_times, reverse=True)


def test_all_reference_queries_return_rows_on_edge_case_datasets(odd_data_dir):
    assert [
        name
        for name in QUERIES
        if name not in QUERIES_WITHOUT_SQL
        and not run_sql(get_reference_sql(name), odd_data_dir)
    ] == []
