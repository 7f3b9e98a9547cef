"""Validate a bronze stream against data quality rules and append or merge it into a silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.audit.event_log import EventLog
from cupel.functions.columns import column, quoted
from cupel.functions.times import TIME_TYPES
from cupel.operators.changes import ChangeCapture
from cupel.operators.expectations import RuleViolation
from cupel.operators.flow import Flow
from cupel.session import cached, run_concurrently
from cupel.storage import merge
from cupel.storage.partitions import Partitioning
from cupel.storage.table import Batch, Table
from cupel.streaming.runner import process_available_batches

REJECTS = "rejects"


def stream_to_silver(
    stream: DataFrame, flow: Flow, target: Table, event_log: EventLog
) -> None:
    """Incrementally update a silver table from a bronze stream.

    Each micro-batch is validated before any write, so one that violates a FAIL rule raises ``RuleViolation`` and
    writes no rows. Validation counts go to the event log. Rejected rows go to the side table ``rejects``, which
    inherits the target's tags and masks. Each step re-reads the batch, since scanning Parquet is cheaper than caching.
    """
    define_target(target, flow.capture, stream.schema)
    rejects_table = target.side(REJECTS).define(
        stream.schema, properties=target.state().properties
    )

    def write_accepted(batch_df: DataFrame, batch: Batch) -> None:
        if flow.capture:
            merge_changes(target, flow.accepted(batch_df), flow.capture, batch)
        else:
            target.append(flow.accepted(batch_df), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        validation_result = flow.check(batch_df)
        try:
            validation_result.raise_if_fatal()
        except RuleViolation as violation:
            event_log.log_abort(flow.name, validation_result, str(violation))
            raise
        writes = []
        if validation_result.accepted:
            writes.append(lambda: write_accepted(batch_df, batch))
        if validation_result.rejected:
            writes.append(lambda: rejects_table.append(flow.rejected(batch_df), batch))
        run_concurrently(target.spark, *writes)
        event_log.log_progress(flow.name, validation_result, batch)

    process_available_batches(stream, target, process_batch)


def merge_changes(
    target: Table,
    changes: DataFrame,
    capture: ChangeCapture,
    batch: Batch | None = None,
) -> None:
    """Merge changes into a table so that it equals ``capture.apply`` over all changes merged so far.

    For SCD Type 2 tables, only the versions of a changed key that had not ended by its earliest change are recomputed.
    Monthly partitions of versions that ended before all of the changes are pruned.
    """
    if not capture.keep_history or not target.is_loaded():
        merge.merge_by_key(target, changes, capture.keys, capture.apply, batch)
    elif not target.has_taken(batch):
        valid_to = column(capture.validity[1])
        earliest_change = F.min(quoted(capture.sequence_by)).alias("_earliest")
        with cached(
            changes.groupBy(*map(quoted, capture.keys)).agg(earliest_change)
        ) as changed_keys_df:
            candidate_partitions = target.partitions_since(changed_keys_df, "_earliest")
            matched = merge.match(
                target,
                changed_keys_df,
                capture.keys,
                valid_to.isNull() | (valid_to > F.col("_earliest")),
                candidate_partitions,
            )
            with cached(matched.rows) as versions:
                matched.replace(capture.merge(versions, changes), batch)


def define_target(
    target: Table, capture: ChangeCapture | None, source_schema: StructType
) -> Table:
    """Define a silver table. Time-sequenced SCD Type 2 versions are partitioned by end month (start month if open)."""
    if capture is None:
        return target.define(source_schema)
    has_temporal_history = capture.keep_history and isinstance(
        source_schema[capture.sequence_by].dataType, TIME_TYPES
    )
    partitioning = (
        Partitioning(capture.validity[1], open_by=capture.sequence_by)
        if has_temporal_history
        else None
    )
    return target.define(capture.schema(source_schema), partition_by=partitioning)
