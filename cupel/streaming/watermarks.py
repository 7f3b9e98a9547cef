"""Event-time streaming jobs that use watermarks to bound their state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column, create_empty_df, quoted
from cupel.functions.times import (
    epoch_micros,
    from_instant,
    to_interval_string,
    micros,
    to_interval_literal,
    to_instant,
)
from cupel.session import cached, run_concurrently
from cupel.storage.table import Batch, Table
from cupel.streaming.runner import process_available_batches, append_available_batches

UNTIMED = "untimed"
RECENT_CHANGES = "recent_changes"

# Spark's watermark starts in 1970, so it would drop a placeholder date as late data even in the first batch. Event
# times are shifted forward by at least this offset during processing.
_EVENT_TIME_OFFSET = datetime(1970, 1, 2) - datetime.min


def append_closed_windows(
    stream: DataFrame,
    target: Table,
    *,
    event_time: str,
    delay: timedelta,
    length: timedelta,
    by: Sequence[str],
    measures: Sequence[Column],
) -> None:
    """Aggregate a stream in tumbling windows, and append each window once the watermark has passed its end.

    Open windows are kept in checkpointed state. Rows with a null event time, or for a closed window, are dropped.
    """
    offset = (_EVENT_TIME_OFFSET // length + 1) * length
    windowed_df = (
        _with_watermark(stream, event_time, delay, offset)
        .groupBy(F.window("_event_time", to_interval_string(length)), *by)
        .agg(F.struct(*measures).alias("_measures"))
    )
    start, end = (
        from_instant(F.col(bound)) - to_interval_literal(offset)
        for bound in ("window.start", "window.end")
    )
    append_available_batches(
        windowed_df.select(
            start.alias("window_start"), end.alias("window_end"), *by, "_measures.*"
        ),
        target,
    )


def append_deduplicated(
    stream: DataFrame,
    target: Table,
    *,
    event_time: str,
    delay: timedelta,
    ignore: Sequence[str] = (),
) -> None:
    """Deduplicate a stream and append it to a table. Columns in ``ignore`` are neither compared nor written.

    A row stays in state until the watermark passes it, and rows arriving behind the watermark are dropped. Rows with a
    null event time could never be evicted from state, so they go to the side table ``untimed``.

    ``dropDuplicates`` would send every copy of a row to the same task. An aggregate merges copies before the shuffle;
    a row is new if all its occurrences are in one micro-batch, which ``current_timestamp`` identifies.
    """
    dedup_columns = [name for name in stream.columns if name not in ignore]
    deduplicated_df = (
        _with_watermark(stream, event_time, delay, _EVENT_TIME_OFFSET)
        .withColumn("_seen", F.current_timestamp())
        .groupBy("_event_time", *map(quoted, dedup_columns))
        .agg(F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
        .filter(F.col("_first_seen") == F.col("_last_seen"))
        .select(*map(quoted, dedup_columns))
    )
    run_concurrently(
        target.spark,
        lambda: append_available_batches(deduplicated_df, target, mode="update"),
        lambda: append_available_batches(
            stream.filter(column(event_time).isNull()), target.side(UNTIMED)
        ),
    )


def append_timeout_alerts(
    stream: DataFrame,
    alerts: Table,
    *,
    key: str,
    event_time: str,
    starts_wait: Column,
    patience: timedelta,
    delay: timedelta,
) -> None:
    """Append an alert when a row matches ``starts_wait`` and its key has no later row within the ``patience`` timeout.

    Each alert contains the key, ``pending_at`` and ``deadline_at``, and is emitted once, when the watermark passes the
    deadline. Changes are bucketed into periods of length ``patience`` and reduced to the first and last per key, since
    only a period's last change can time out. Unexpired periods are stored in the side table ``recent_changes``, so a
    backlog is processed as an aggregation and only its last few days are retained as state.
    """
    event_ts = column(event_time)
    last_event_ts = F.col("last.at")
    periods = stream.filter(column(key).isNotNull() & event_ts.isNotNull()).select(
        column(key),
        F.floor(epoch_micros(event_ts) / micros(patience)).alias("period"),
        event_ts.alias("first_at"),
        F.struct(
            event_ts.alias("at"), F.coalesce(starts_wait, F.lit(False)).alias("waits")
        ).alias("last"),
    )
    deadline = last_event_ts + to_interval_literal(patience)
    next_event_ts = F.lead("first_at").over(
        Window.partitionBy(column(key)).orderBy("period")
    )
    alert_columns = [
        column(key),
        last_event_ts.alias("pending_at"),
        deadline.alias("deadline_at"),
    ]
    state_table = alerts.side(RECENT_CHANGES).define(periods.schema)

    def watermark_passed_deadline(periods_df: DataFrame) -> Column:
        watermark = periods_df.agg(F.max(last_event_ts)).scalar() - to_interval_literal(
            delay
        )
        return F.coalesce(deadline < watermark, F.lit(False))

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        state_df = state_table.read()
        merged_df = (
            state_df.unionByName(batch_df.filter(~watermark_passed_deadline(state_df)))
            .groupBy(column(key), "period")
            .agg(F.min("first_at").alias("first_at"), F.max("last").alias("last"))
        )
        with cached(merged_df):
            is_expired = watermark_passed_deadline(merged_df)
            changed_by_deadline = F.coalesce(next_event_ts <= deadline, F.lit(False))
            timed_out_df = merged_df.withColumn("answered", changed_by_deadline).filter(
                F.col("last.waits") & is_expired & ~F.col("answered")
            )
            alerts.append(timed_out_df.select(alert_columns), batch)
            state_table.replace(merged_df.filter(~is_expired), batch)

    process_available_batches(
        periods,
        alerts.define(
            create_empty_df(alerts.spark, periods.schema).select(alert_columns).schema
        ),
        process_batch,
    )


def _with_watermark(
    stream: DataFrame, event_time: str, delay: timedelta, offset: timedelta
) -> DataFrame:
    event_ts = column(event_time)
    shifted_df = stream.filter(event_ts.isNotNull()).withColumn(
        "_event_time", to_instant(event_ts + to_interval_literal(offset))
    )
    return shifted_df.withWatermark("_event_time", to_interval_string(delay))
