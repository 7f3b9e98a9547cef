"""Streaming alerts for rules whose failure rate exceeds a threshold, computed from the event log."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.audit.event_log import extract_rule_results_with_counts
from cupel.functions.numbers import percentage_of_total
from cupel.functions.times import to_interval_string
from cupel.session import measured
from cupel.storage import merge
from cupel.storage.partitions import Partitioning
from cupel.storage.table import Batch, Table
from cupel.streaming.runner import process_available_batches

WINDOW_COUNTS = "window_counts"

_KEY = ["window_start", "flow_name", "rule_name"]
_BY_DAY = Partitioning("window_start", "day")
_COUNTS = ["passed_records", "failed_records"]


@dataclass(frozen=True)
class AlertPolicy:
    """Alert if more than ``max_failure_percent`` of at least ``min_records`` fail a rule in a sliding window."""

    window: timedelta = timedelta(hours=1)
    slide: timedelta = timedelta(minutes=15)
    min_records: int = 100
    max_failure_percent: int = 10

    def alerts(self, counts_df: DataFrame) -> DataFrame:
        """Return the rows of ``counts_df`` that exceed the threshold, with their ``failure_percentage``."""
        passed = F.col("passed_records")
        failed = F.col("failed_records").cast("decimal(20,0)")
        total = failed + passed
        exceeds_threshold = (total >= self.min_records) & (
            failed * 100 > total * self.max_failure_percent
        )
        return counts_df.filter(exceeds_threshold).withColumn(
            "failure_percentage", percentage_of_total(failed, passed)
        )


def maintain_rule_alerts(
    events: DataFrame, alerts: Table, policy: AlertPolicy = AlertPolicy()
) -> None:
    """Maintain a table of the windows in which a rule exceeds the threshold, deleting those that no longer do.

    Late results are always counted, so windows can never be evicted. Their totals are therefore stored in the
    ``window_counts`` side table rather than in streaming state, which would grow unbounded in executor memory.
    Both tables are partitioned by day, and each batch reads only the partitions for its own windows.
    """
    window = F.window(
        "event_time",
        to_interval_string(policy.window),
        to_interval_string(policy.slide),
    )
    results = (
        extract_rule_results_with_counts(events)
        .withColumn("window_start", window["start"])
        .select(*_KEY, *_COUNTS)
    )
    counts = alerts.side(WINDOW_COUNTS).define(results.schema, partition_by=_BY_DAY)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with measured(_sum_window_counts(batch_df)) as batch_counts_df:
            merge.merge_by_key(counts, batch_counts_df, _KEY, _sum_window_counts, batch)
            keys_df = batch_counts_df.select(_KEY)
            merge.match(alerts, keys_df, _KEY).replace(
                policy.alerts(merge.match(counts, keys_df, _KEY).rows), batch
            )

    process_available_batches(
        results,
        alerts.define(policy.alerts(counts.read([])).schema, partition_by=_BY_DAY),
        process_batch,
    )


def _sum_window_counts(results: DataFrame) -> DataFrame:
    return results.groupBy(_KEY).agg(*(F.sum(name).alias(name) for name in _COUNTS))
