"""Spec execution: ingest landing files and topics into bronze, then update silver tables and SQL models."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.audit.event_log import EventLog, logged_run
from cupel.functions.columns import column, create_empty_df, union_all
from cupel.operators.changes import ChangeCapture
from cupel.plans.models import update_models
from cupel.plans.spec import Spec, SpecError, TableSpec
from cupel.session import run_concurrently
from cupel.sources.landing import LandingSource
from cupel.storage.table import Table
from cupel.storage.warehouse import Warehouse
from cupel.streaming.bronze import ingest_files, ingest_topic, initial_schema
from cupel.streaming.silver import define_target, stream_to_silver

# Silver output doesn't depend on batch boundaries, so a large backlog is split into separately committed micro-batches.
_FILES_PER_SILVER_BATCH = 10_000


def run_spec(
    spark: SparkSession, spec: Spec, landing_dir: str, output_dir: str
) -> Warehouse:
    """Update a spec's bronze tables, silver tables and SQL models, and return the warehouse in ``output_dir``.

    Each stream resumes from its own checkpoint, so this is safe to rerun after a failure or on a schedule.
    """
    warehouse = Warehouse(spark, output_dir)
    check_columns(spec, warehouse)
    with logged_run(warehouse, "spec") as log:
        update_bronze(spec, landing_dir, warehouse)
        update_silver(spec, warehouse, log)
        update_models(spec, warehouse)
    return warehouse


def check_columns(spec: Spec, warehouse: Warehouse) -> None:
    """Refuse rules, keys and clustering keys that name unknown columns, before any table is loaded.

    Where a bronze table's columns are yet to be inferred, the tables that read it are checked before their own load.
    """
    schemas: dict[str, StructType] = {}
    for table in spec.in_layer("bronze", "silver"):
        if table.source and table.source.schema:
            declared, stored = (
                initial_schema(table.source),
                warehouse.table(table.full_name).state().schema,
            )
            source_schema = StructType(
                [
                    *declared,
                    *(field for field in stored if field.name not in declared.names),
                ]
            )
        elif table.upstream in schemas:
            source_schema = schemas[table.upstream]
        else:
            continue
        schemas[table.name] = _resolve_schema(warehouse.spark, table, source_schema)


def update_bronze(spec: Spec, landing_dir: str, warehouse: Warehouse) -> None:
    """Load all bronze tables concurrently."""
    tasks = [
        partial(load_bronze, table, landing_dir, warehouse)
        for table in spec.in_layer("bronze")
    ]
    run_concurrently(warehouse.spark, *tasks)


def update_silver(spec: Spec, warehouse: Warehouse, log: EventLog) -> None:
    """Update all silver tables in dependency order, skipping those whose schema is not yet known."""

    def update_table(table: TableSpec) -> None:
        source = warehouse.table(spec.tables[table.upstream].full_name)
        load_silver(table, source.read_stream(_FILES_PER_SILVER_BATCH), warehouse, log)

    current_level = spec.in_layer("bronze")
    while current_level := [
        downstream
        for table in current_level
        for downstream in spec.streamed_from(table.name)
    ]:
        ready_tables = [
            table for table in current_level if _has_columns(spec, table, warehouse)
        ]
        run_concurrently(
            warehouse.spark, *(partial(update_table, table) for table in ready_tables)
        )


def load_bronze(table: TableSpec, landing_dir: str, warehouse: Warehouse) -> Table:
    """Append new source data to a bronze table. If its schema is inferred, clustering starts with the second load."""
    stored_table = warehouse.table(table.full_name)
    if stored_table.is_loaded():
        target = define(table, stored_table.state().schema, warehouse)
    else:
        initial_spec = table if table.source.schema else replace(table, cluster_by=())
        target = define(initial_spec, initial_schema(table.source), warehouse)
    if isinstance(table.source, LandingSource):
        ingest_files(resolve_source_path(table.source, landing_dir), target)
    else:
        ingest_topic(table.source, target)
    return target


def load_silver(
    table: TableSpec, stream: DataFrame, warehouse: Warehouse, log: EventLog
) -> Table:
    """Update a silver table from a stream of its upstream table."""
    target = define(table, stream.schema, warehouse)
    stream_to_silver(stream, table.flow, target, log)
    return target


def define(table: TableSpec, source: StructType, warehouse: Warehouse) -> Table:
    """Create or update a declared table, including its comment and tags, given the input schema ``source``."""
    schema = _resolve_schema(warehouse.spark, table, source)
    return warehouse.table(table.full_name).define(
        schema, cluster_by=table.cluster_by, properties=table.properties
    )


def import_rows(table: TableSpec, df: DataFrame, warehouse: Warehouse) -> Table:
    """Bootstrap a declared table from existing bronze rows in one batch, e.g. when migrating from another platform."""
    target = define(table, df.schema, warehouse)
    if target.is_loaded():
        raise ValueError(f"{table.full_name} already holds rows")
    if table.flow and table.flow.capture:
        define_target(target, table.flow.capture, df.schema).replace(
            table.flow.result(df)
        )
    else:
        target.append(table.flow.result(df) if table.flow else df)
    return target


def resolve_source_path(source: LandingSource, landing_dir: str) -> LandingSource:
    """Resolve a relative source path against the landing directory. Absolute paths and URIs are left unchanged."""
    if source.path.startswith("/") or urlparse(source.path).scheme:
        return source
    return replace(source, path=f"{landing_dir.rstrip('/')}/{source.path}")


def describe_tables(spec: Spec, warehouse: Warehouse) -> DataFrame:
    """Return one row per bronze and silver table with its row count, distinct key count and latest change time.

    The key and sequence columns come from the table's own CDC config, falling back to that of a downstream table.
    """
    return union_all(
        _describe_table(spec, table, warehouse)
        for table in spec.in_layer("bronze", "silver")
    )


def _has_columns(spec: Spec, table: TableSpec, warehouse: Warehouse) -> bool:
    """Return whether a table's schema is known, either declared or inferred from ingested files."""
    if table.upstream:
        return _has_columns(spec, spec.tables[table.upstream], warehouse)
    return bool(table.source.schema or warehouse.table(table.full_name).is_loaded())


def _describe_table(spec: Spec, table: TableSpec, warehouse: Warehouse) -> DataFrame:
    has_columns = _has_columns(spec, table, warehouse)
    df = (
        warehouse.table(table.full_name).read()
        if has_columns
        else warehouse.spark.range(0)
    )
    key_count = F.lit(None)
    latest_updated_at = F.lit(None)
    if has_columns and (cdc := _find_change_capture(spec, table)):
        key_count = F.count_distinct(*map(column, cdc.keys))
        latest_updated_at = F.max(column(cdc.sequence_by)).cast("string")
    return df.agg(
        F.lit(table.full_name).alias("table_name"),
        F.lit(table.layer).alias("layer"),
        F.count("*").alias("row_count"),
        key_count.cast("bigint").alias("key_count"),
        latest_updated_at.try_cast("timestamp_ntz").alias("latest_updated_at"),
    )


def _find_change_capture(spec: Spec, table: TableSpec) -> ChangeCapture | None:
    if table.flow and table.flow.capture:
        return table.flow.capture
    return next(
        filter(
            None,
            (
                _find_change_capture(spec, downstream)
                for downstream in spec.streamed_from(table.name)
            ),
        ),
        None,
    )


def _resolve_schema(
    spark: SparkSession, table: TableSpec, source: StructType
) -> StructType:
    """Validate every column that a table spec references and return the table's output schema."""
    schema = source
    if flow := table.flow:
        table.require_columns("columns", flow.never_null, source)
        try:
            create_empty_df(spark, source).select(
                *(rule.broken() for rule in flow.rules)
            )
        except AnalysisException as error:
            raise SpecError(f"Table {table.name}: {error.getMessage()}") from None
        if flow.capture:
            table.require_columns("columns", flow.capture.except_columns, source)
            schema = flow.capture.schema(source)
            if len(set(schema.names)) < len(schema):
                raise SpecError(
                    f"Table {table.name}: Its input already has one of the columns {flow.capture.validity}; "
                    "choose other validity_columns, or add it to except_columns"
                )
    table.require_columns("clustering keys", table.cluster_by, schema)
    return schema
