"""Audit reports over a directory of exported system tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.audit import runs, spend, statements
from cupel.audit.duration_model import flag_slow_statements
from cupel.audit.egress import get_sharing_requests
from cupel.sources.datasets import EXPORTED_AT, read_dataset


def spend_report(
    spark: SparkSession, data_dir: str, as_of: date = EXPORTED_AT.date()
) -> DataFrame:
    """Return the top 50 (day, SKU, cluster) combinations by cost over the last 30 days."""
    return spend.get_top_spend(read_dataset(spark, data_dir, "billing_usage"), as_of)


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a cluster's spend on a SKU exceeded twice its daily average over the previous two weeks."""
    return spend.detect_spend_spikes(read_dataset(spark, data_dir, "billing_usage"))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each SKU's daily cost for the next 14 days from its trend and weekend effect."""
    return spend.forecast_daily_cost(read_dataset(spark, data_dir, "billing_usage"))


def query_cost_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each cluster's daily cost to the users who ran statements on it, for chargeback."""
    usage = read_dataset(spark, data_dir, "billing_usage")
    history = read_dataset(spark, data_dir, "query_history")
    return spend.allocate_cost_per_user(usage, history)


def slow_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Return the 100 slowest statements of the last seven days, with their engine and cache metrics."""
    return statements.get_slowest_statements(
        read_dataset(spark, data_dir, "query_history"), as_of
    )


def cache_efficiency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cache hit ratio and compilation overhead per cluster and day."""
    return statements.compute_cache_efficiency(
        read_dataset(spark, data_dir, "query_history")
    )


def costly_statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 query patterns by total duration, normalizing literals, case and whitespace."""
    return statements.get_costliest_query_patterns(
        read_dataset(spark, data_dir, "query_history")
    )


def table_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reads, distinct readers and write time per table to identify tables that are loaded but unused."""
    return statements.summarize_table_usage(
        read_dataset(spark, data_dir, "query_history")
    )


def approx_query_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per workspace and day to help tune the slow query threshold."""
    return statements.estimate_latency_quantiles(
        read_dataset(spark, data_dir, "query_history")
    )


def query_duration_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = EXPORTED_AT - timedelta(days=7),
) -> DataFrame:
    """Predict durations for the last week's statements and flag those that far exceeded the prediction."""
    return flag_slow_statements(
        read_dataset(spark, data_dir, "query_history"), train_before
    )


def expectation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule result in the event log with its failure percentage, newest first."""
    # A global sort scans its input twice, so sort first to avoid parsing the JSON details twice.
    return runs.rule_audit(
        read_dataset(spark, data_dir, "flow_event_log").orderBy(
            F.desc("event_time"), "event_id"
        )
    )


def rule_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day failure percentages for each rule."""
    return runs.compute_daily_rule_trend(
        read_dataset(spark, data_dir, "flow_event_log")
    )


def run_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pipeline run's duration, final state, output row count and whether it met the one-hour SLA."""
    return runs.summarize_runs(read_dataset(spark, data_dir, "flow_event_log"))


def egress_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data sharing requests from external recipients, newest first."""
    return get_sharing_requests(read_dataset(spark, data_dir, "access_audit")).orderBy(
        F.desc("event_time"), "audit_id"
    )
