"""Incremental sessionization of external recipients' requests, with support for arbitrarily late data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.audit.egress import SUCCESS_STATUS_CODE, get_sharing_requests
from cupel.functions.times import epoch_micros, micros, to_interval_literal
from cupel.operators.joins import lookup
from cupel.session import cached, measured
from cupel.storage import merge
from cupel.storage.partitions import Partitioning
from cupel.storage.table import Batch, Table
from cupel.streaming.runner import process_available_batches

PER_TABLE = "per_table"

_SESSION = ("recipient", "session_start", "session_end")
_BY_DAY = Partitioning("session_end", "day")
_COUNTS = ("request_count", "failed_requests")


def maintain_egress_sessions(
    audit_stream: DataFrame, sessions: Table, gap: timedelta = timedelta(minutes=30)
) -> None:
    """Maintain one row per session of sharing requests in an audit stream. Inactivity beyond ``gap`` ends a session.

    Spark's session windows must either drop late rows or keep unbounded state. Here the stored sessions serve as the
    state: each batch re-merges the sessions within ``gap`` of its requests. The side table ``per_table`` holds each
    session's counts by shared table, which gives an exact distinct table count. Both tables are partitioned by session
    end date, and partitions before a batch's merge bounds are pruned.
    """
    requests = get_sharing_requests(audit_stream).filter(
        F.col("sharing_recipient").isNotNull()
    )
    partial_sessions = requests.select(
        F.col("sharing_recipient").alias("recipient"),
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        "shared_table",
        F.lit(1).cast("bigint").alias("request_count"),
        F.when(F.col("request_status") != SUCCESS_STATUS_CODE, 1)
        .otherwise(0)
        .cast("bigint")
        .alias("failed_requests"),
    )
    per_table_counts = sessions.side(PER_TABLE).define(
        partial_sessions.schema, partition_by=_BY_DAY
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            _aggregate_per_period(batch_df, gap).drop("period")
        ) as incoming_df, measured(
            _session_merge_bounds(incoming_df, gap)
        ) as merge_bounds:
            if not per_table_counts.has_taken(batch):
                matched = _match_overlapping_sessions(per_table_counts, merge_bounds)
                matched.replace(
                    _merge_partial_sessions(matched.rows.unionByName(incoming_df), gap),
                    batch,
                )
            _match_overlapping_sessions(sessions, merge_bounds).replace(
                _summarize_sessions(
                    _match_overlapping_sessions(per_table_counts, merge_bounds).rows
                ),
                batch,
            )

    process_available_batches(
        partial_sessions,
        sessions.define(
            _summarize_sessions(per_table_counts.read([])).schema, partition_by=_BY_DAY
        ),
        process_batch,
    )


def _session_merge_bounds(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Return the time range per recipient in which a stored session could merge with one of the partial sessions."""
    return partial_sessions.groupBy("recipient").agg(
        (F.min("session_start") - to_interval_literal(gap)).alias("_from"),
        (F.max("session_end") + to_interval_literal(gap)).alias("_until"),
    )


def _match_overlapping_sessions(table: Table, merge_bounds: DataFrame) -> merge.Match:
    overlaps = (F.col("session_end") >= F.col("_from")) & (
        F.col("session_start") <= F.col("_until")
    )
    return merge.match(
        table,
        merge_bounds,
        ["recipient"],
        overlaps,
        table.partitions_since(merge_bounds, "_from"),
    )


def _aggregate_per_period(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate partial sessions by recipient, table and ``period``, a start-time bucket of length ``gap``."""
    period = F.floor(epoch_micros(F.col("session_start")) / micros(gap))
    return partial_sessions.groupBy(
        "recipient", "shared_table", period.alias("period")
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in _COUNTS),
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial sessions that are within ``gap`` of each other.

    Those starting in the same period always belong to one session, so they are pre-aggregated before the shuffle. The
    window then runs over one row per period, so its size is bounded by the time range, regardless of request volume.
    """
    bucketed_df = _aggregate_per_period(partial_sessions, gap)
    period_bounds = bucketed_df.groupBy("recipient", "period").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    recipient_window = Window.partitionBy("recipient").orderBy("period")
    previous_end = F.max("last").over(
        recipient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        F.col("first") > previous_end + to_interval_literal(gap)
    )
    session_bounds = (
        period_bounds.withColumn("opened_at", F.when(is_new_session, F.col("first")))
        .withColumn("session_start", F.max("opened_at").over(recipient_window))
        .withColumn(
            "session_end",
            F.max("last").over(Window.partitionBy("recipient", "session_start")),
        )
        .select(*_SESSION, "period")
    )
    return (
        lookup(
            bucketed_df.drop("session_start", "session_end"),
            session_bounds,
            ["recipient", "period"],
            "inner",
        )
        .groupBy(*_SESSION, "shared_table")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )


def _summarize_sessions(per_table_counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _COUNTS]
    return per_table_counts.groupBy(*_SESSION).agg(
        *sum_exprs, F.count("shared_table").alias("table_count")
    )
