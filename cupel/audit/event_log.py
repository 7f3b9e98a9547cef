"""Event log for pipeline runs: write events and parse their JSON details."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.json_text import parse_object
from cupel.functions.times import timestamp, utc_now
from cupel.operators.expectations import ValidationResult
from cupel.storage.table import Batch, Table
from cupel.storage.warehouse import Warehouse

EVENT_LOG_TABLE = "audit.flow_event_log"
FLOW_PROGRESS = "flow_progress"
FLOW_ABORTED = "flow_aborted"
UPDATE_PROGRESS = "update_progress"

_RULE_DETAILS_SCHEMA = """
    flow_definition struct<flow_name: string>,
    flow_progress struct<metrics: struct<
        expectations: array<struct<name: string, passed_records: bigint, failed_records: bigint>>>>"""
_RULE_RESULTS_PATH = "details.flow_progress.metrics.expectations"
_RUN_DETAILS_SCHEMA = "update_progress struct<state: string>, flow_progress struct<metrics: struct<num_output_rows: bigint>>"


@dataclass(frozen=True)
class EventLog:
    """Appends the events of one run to a log table."""

    table: Table
    run_id: str = field(default_factory=lambda: f"run-{uuid.uuid4().hex}")

    @classmethod
    def of(cls, warehouse: Warehouse) -> EventLog:
        """Create an event log for a new run, backed by the warehouse's log table."""
        return cls(warehouse.table(EVENT_LOG_TABLE))

    def events(self) -> DataFrame:
        """Return the events for this run."""
        return self.table.read().filter(F.col("run_id") == self.run_id)

    def file_report(self, report_df: DataFrame, report_table: Table) -> None:
        """Write a report to a table under this ``run_id``, replacing any rows from an earlier attempt of the run."""
        output_df = report_df.withColumn("run_id", F.lit(self.run_id))
        if report_table.exists():
            output_df = (
                report_table.read()
                .filter(F.col("run_id") != self.run_id)
                .unionByName(output_df, allowMissingColumns=True)
            )
        report_table.replace(output_df)

    def log_state(self, state: str, message: str) -> None:
        """Log a run state transition."""
        self._log(UPDATE_PROGRESS, message, {UPDATE_PROGRESS: {"state": state}})

    def log_progress(
        self, flow_name: str, result: ValidationResult, batch: Batch
    ) -> None:
        """Log validation metrics for a committed micro-batch. Idempotent across replays of the batch."""
        self._log(
            FLOW_PROGRESS,
            f"Flow {flow_name} finished a batch",
            _build_flow_details(flow_name, result),
            batch,
        )

    def log_abort(self, flow_name: str, result: ValidationResult, reason: str) -> None:
        """Log validation metrics for an update aborted by a FAIL rule."""
        self._log(
            FLOW_ABORTED,
            f"Flow {flow_name} aborted: {reason}",
            _build_flow_details(flow_name, result),
        )

    def log_rule_counts(self, counts: DataFrame, at: str) -> None:
        """Log a DataFrame of rule counts as one progress event per ``flow_name`` and timestamp in column ``at``."""
        result = F.struct(
            F.col("rule_name").alias("name"), "passed_records", "failed_records"
        )
        per_event = counts.groupBy("flow_name", at).agg(
            F.sort_array(F.collect_list(result)).alias("expectations")
        )
        details = F.struct(
            F.struct("flow_name").alias("flow_definition"),
            F.struct(F.struct("expectations").alias("metrics")).alias("flow_progress"),
        )
        event_id = F.md5(
            F.to_json(
                F.struct(F.lit(self.run_id), "flow_name", F.col(at).cast("string"))
            )
        )
        message = F.format_string("Flow %s checked a load", "flow_name")
        event_cols = self._event(
            event_id, F.col(at), FLOW_PROGRESS, message, F.to_json(details)
        )
        self.table.append(per_event.select(event_cols))

    def _log(
        self, event_type: str, message: str, details: dict, batch: Batch | None = None
    ) -> None:
        event_id = F.lit(uuid.uuid4().hex)
        details_json = F.lit(json.dumps(details))
        event_cols = self._event(
            event_id, timestamp(utc_now()), event_type, F.lit(message), details_json
        )
        self.table.append(
            self.table.spark.range(1, numPartitions=1).select(event_cols), batch
        )

    def _event(
        self,
        event_id: Column,
        time: Column,
        event_type: str,
        message: Column,
        details: Column,
    ) -> list[Column]:
        return [
            event_id.alias("event_id"),
            time.alias("event_time"),
            F.lit(self.run_id).alias("run_id"),
            F.lit(event_type).alias("event_type"),
            message.alias("message"),
            details.alias("details"),
        ]


@contextmanager
def logged_run(warehouse: Warehouse, job: str) -> Iterator[EventLog]:
    """Log the start of a run on entry, and its completion or failure on exit.

    If the job's previous run did not complete, this run is a retry and reuses its ``run_id``. The run's events then
    also include the batches committed before the failure.
    """
    log = EventLog.of(warehouse)
    unfinished_run_key = f"unfinished_run.{job}"
    if run_id := log.table.state().properties.get(unfinished_run_key):
        log = EventLog(log.table, run_id)
    log.log_state("RUNNING", f"The {job} run started")
    log.table.set_properties({unfinished_run_key: log.run_id})
    try:
        yield log
    except Exception as error:
        # Error messages may contain PII, so log only the exception type.
        log.log_state("FAILED", f"The {job} run failed with {type(error).__name__}")
        raise
    log.log_state("COMPLETED", f"The {job} run completed")
    log.table.set_properties({unfinished_run_key: ""})


def extract_rule_results(events: DataFrame) -> DataFrame:
    """Return one row per rule result from batch or streaming progress events, skipping events with invalid details."""
    details = parse_object(F.col("details"), StructType.fromDDL(_RULE_DETAILS_SCHEMA))
    return (
        events.filter(F.col("event_type") == FLOW_PROGRESS)
        .select("event_time", details.alias("details"))
        .select(
            "event_time",
            "details.flow_definition.flow_name",
            F.inline(_RULE_RESULTS_PATH),
        )
        .withColumnRenamed("name", "rule_name")
    )


def extract_rule_results_with_counts(events: DataFrame) -> DataFrame:
    """Return the rows of ``extract_rule_results`` with non-null passed and failed counts, for aggregation."""
    return extract_rule_results(events).dropna(
        subset=["passed_records", "failed_records"]
    )


def with_run_progress(events: DataFrame) -> DataFrame:
    """Add a ``state`` column for update events and an ``output_rows`` column for flow progress events."""
    parsed_df = events.withColumn(
        "_details",
        parse_object(F.col("details"), StructType.fromDDL(_RUN_DETAILS_SCHEMA)),
    )
    event_type = F.col("event_type")
    return parsed_df.select(
        *events.columns,
        F.when(
            event_type == UPDATE_PROGRESS, F.col("_details.update_progress.state")
        ).alias("state"),
        F.when(
            event_type == FLOW_PROGRESS,
            F.col("_details.flow_progress.metrics.num_output_rows"),
        ).alias("output_rows"),
    )


def _build_flow_details(flow_name: str, result: ValidationResult) -> dict:
    expectations = [
        {
            "name": rule.name,
            "passed_records": result.checked - failed_count,
            "failed_records": failed_count,
        }
        for rule, failed_count in result.failures.items()
    ]
    metrics = {
        "num_output_rows": result.accepted,
        "num_rejected_rows": result.rejected,
        "expectations": expectations,
    }
    return {
        "flow_definition": {"flow_name": flow_name},
        FLOW_PROGRESS: {"metrics": metrics},
    }
