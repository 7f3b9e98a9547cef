"""Exactly-once ingestion of landing files and topics into append-only bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cupel.functions.columns import source_field
from cupel.functions.times import timestamp, utc_now
from cupel.governance import tags
from cupel.session import cached, run_concurrently
from cupel.sources.formats import RecordFormat
from cupel.sources.landing import SchemaEvolutionMode, LandingSource
from cupel.sources.records import RESCUED_DATA, conform_to_schema, infer_schema_changes
from cupel.sources.topic import MESSAGE_SCHEMA, TopicSource, parse_messages
from cupel.storage.table import Batch, Table
from cupel.streaming.runner import process_available_batches

INGESTION_TS = "ingestion_ts"
UNREADABLE = "unreadable"

_INGESTION_METADATA_SCHEMA = StructType(
    [
        StructField(RESCUED_DATA, StringType()),
        StructField("file_path", StringType()),
        StructField(INGESTION_TS, TimestampNTZType()),
    ]
)


class SchemaDriftError(RuntimeError):
    """Raised when files contain new fields and the source's schema evolution mode is FAIL."""


def initial_schema(source: LandingSource | TopicSource) -> StructType:
    """Return the initial schema of a source's bronze table."""
    declared_schema = (
        StructType.fromDDL(source.schema) if source.schema else StructType()
    )
    if isinstance(source, TopicSource):
        message_schema = StructType.fromDDL(f"{MESSAGE_SCHEMA}, outcome string")
        return StructType(
            [
                *message_schema,
                *declared_schema,
                _INGESTION_METADATA_SCHEMA[INGESTION_TS],
            ]
        )
    return StructType([*declared_schema, *_INGESTION_METADATA_SCHEMA])


def data_columns(table: Table) -> StructType:
    """Return a bronze table's schema without the ingestion metadata columns."""
    return StructType(
        [
            field
            for field in table.state().schema
            if field.name not in _INGESTION_METADATA_SCHEMA.names
        ]
    )


def ingest_files(source: LandingSource, target: Table) -> None:
    """Append the files that landed since the last run, with each row's ``file_path`` and ``ingestion_ts``.

    Depending on the source's schema evolution mode, a new field is added as a column, is rescued, fails the load or is
    ignored; no restart is needed. Values of the wrong type are rescued in every mode except IGNORE. Malformed lines are
    rescued in RESCUE mode, and otherwise go to the side table ``unreadable``.
    """
    target.define(initial_schema(source))
    if source.has_files(target.spark):
        process_available_batches(
            source.stream(target.spark),
            target,
            lambda batch_df, batch: _load_files(batch_df, batch, source, target),
        )


def ingest_topic(source: TopicSource, target: Table) -> None:
    """Append new messages with their partition, offset, raw payload, parse outcome and ingestion timestamp."""
    messages = parse_messages(
        source.stream(target.spark), StructType.fromDDL(source.schema)
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.append(batch_df.withColumn(INGESTION_TS, timestamp(utc_now())), batch)

    process_available_batches(
        messages, target.define(initial_schema(source)), append_batch
    )


def _load_files(
    batch_df: DataFrame, batch: Batch, source: LandingSource, target: Table
) -> None:
    record_format = source.record_format(data_columns(target))
    ingestion_ts = timestamp(utc_now())

    def append_records(records: DataFrame) -> None:
        conformed_df = conform_to_schema(
            records, record_format, data_columns(target)
        ).withColumn(INGESTION_TS, ingestion_ts)
        if source.evolution == SchemaEvolutionMode.IGNORE:
            conformed_df = conformed_df.withColumn(
                RESCUED_DATA, F.lit(None).cast("string")
            )
        target.append(conformed_df, batch)

    def quarantine_records(records: DataFrame) -> None:
        lines = records.select("line", "file_path", ingestion_ts.alias(INGESTION_TS))
        governance_properties = tags.get_raw_line_properties(target.state().properties)
        target.side(UNREADABLE).define(
            lines.schema, properties=governance_properties
        ).append(lines, batch)

    if source.schema and (
        source.evolution == SchemaEvolutionMode.RESCUE or source.file_format == "text"
    ):
        append_records(record_format.records(batch_df))
        return

    with cached(record_format.records(batch_df)) as records:
        if not source.schema or source.evolution != SchemaEvolutionMode.IGNORE:
            _evolve_schema(records, record_format, source, target)
        if source.evolution == SchemaEvolutionMode.RESCUE:
            append_records(records)
        else:
            is_parsed = F.col("fields").isNotNull()
            run_concurrently(
                target.spark,
                lambda: append_records(records.filter(is_parsed)),
                lambda: quarantine_records(records.filter(~is_parsed)),
            )


def _evolve_schema(
    records: DataFrame,
    record_format: RecordFormat,
    source: LandingSource,
    target: Table,
) -> None:
    """Evolve the target schema to fit the records. A table with no data columns accepts new ones in every mode."""
    data_schema = data_columns(target)
    existing_names = [*data_schema.names, *_INGESTION_METADATA_SCHEMA.names]
    new_fields, widened_columns = infer_schema_changes(
        records,
        record_format,
        data_schema,
        existing_names,
        infer_types=source.schema is None,
    )
    if new_fields and data_schema and source.evolution == SchemaEvolutionMode.FAIL:
        raise SchemaDriftError(
            f"New fields in {source.path}: {[source_field(field) for field in new_fields]}"
        )
    if new_fields and (
        not data_schema or source.evolution == SchemaEvolutionMode.ADD_COLUMNS
    ):
        target.define(StructType([*new_fields, *_INGESTION_METADATA_SCHEMA]))
    if widened_columns:
        target.define(
            StructType([StructField(name, DoubleType()) for name in widened_columns])
        )
