"""Reports on data quality rules and pipeline runs, built from the event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.audit.event_log import (
    extract_rule_results_with_counts,
    extract_rule_results,
    with_run_progress,
)
from cupel.functions.numbers import percentage_of_total
from cupel.functions.times import day_of, seconds_between


def rule_audit(events: DataFrame) -> DataFrame:
    """Return every logged rule result with its failure percentage."""
    failure_pct = percentage_of_total(F.col("failed_records"), F.col("passed_records"))
    return extract_rule_results(events).withColumn(
        "expectation_failure_percentage", failure_pct
    )


def compute_daily_rule_trend(events: DataFrame) -> DataFrame:
    """Compute each rule's failure percentage per day and over a rolling seven calendar days ending on that day."""
    passed = F.col("passed_records")
    failed = F.col("failed_records")
    week_window = (
        Window.partitionBy("flow_name", "rule_name")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    week_failed, week_passed = (
        F.sum(count.cast("double")).over(week_window) for count in (failed, passed)
    )
    return (
        extract_rule_results_with_counts(events)
        .groupBy(
            day_of(F.col("event_time")).alias("event_date"), "flow_name", "rule_name"
        )
        .agg(
            F.sum(passed).alias("passed_records"), F.sum(failed).alias("failed_records")
        )
        .withColumn("failure_percentage", percentage_of_total(failed, passed))
        .withColumn(
            "week_failure_percentage", percentage_of_total(week_failed, week_passed)
        )
    )


def summarize_runs(events: DataFrame, sla: timedelta = timedelta(hours=1)) -> DataFrame:
    """Return each run's duration, final state and output rows. ``met_sla`` is true if it completed within ``sla``."""
    state_update = F.when(
        F.col("state").isNotNull(), F.struct("event_time", "event_id", "state")
    )
    runs = (
        with_run_progress(events.filter(F.col("run_id").isNotNull()))
        .groupBy("run_id")
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("last_event_at"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "duration_seconds"
            ),
            F.max(state_update)["state"].alias("final_state"),
            F.zeroifnull(F.sum("output_rows")).alias("output_rows"),
        )
    )
    is_within_sla = F.col("duration_seconds") <= sla.total_seconds()
    return runs.withColumn(
        "met_sla", F.col("final_state").eqNullSafe("COMPLETED") & is_within_sla
    )
