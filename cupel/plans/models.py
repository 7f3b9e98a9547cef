"""Batch stages of a spec: building its gold SQL models and running the data tests for all its tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import column, create_empty_df
from cupel.functions.times import TIME_TYPES
from cupel.governance import tags
from cupel.operators.changes import latest_rows
from cupel.operators.data_tests import run_data_tests
from cupel.operators.sql_model import THIS
from cupel.plans.spec import Spec, SpecError, TableSpec
from cupel.storage import merge
from cupel.storage.partitions import Partitioning
from cupel.storage.warehouse import Warehouse

TEST_RESULTS_TABLE = "audit.data_test_results"


def update_models(
    spec: Spec,
    warehouse: Warehouse,
    builders: Mapping[str, Callable[[], object]] | None = None,
) -> None:
    """Build all SQL models in dependency order. A model is skipped until all its input tables exist.

    ``builders`` maps declared non-SQL gold tables to the jobs that build them, which run in the same dependency order.
    """
    for table in spec.in_layer("gold"):
        input_tables = [
            warehouse.table(spec.tables[name].full_name)
            for name in table.inputs
            if name in spec.tables
        ]
        if table.model and all(source.exists() for source in input_tables):
            _update_model(table, spec, warehouse)
        elif not table.model and builders and table.name in builders:
            builders[table.name]()


def run_declared_tests(
    tables: Collection[TableSpec], warehouse: Warehouse
) -> DataFrame:
    """Run the data tests declared on ``tables`` against the warehouse and return the result of each."""
    tests = list(dict.fromkeys(test for table in tables for test in table.tests))
    tested_names = {name for test in tests for name in test.models}
    table_dfs = {
        table.name: warehouse.table(table.full_name).read()
        for table in tables
        if table.name in tested_names
    }
    return run_data_tests(tests, table_dfs)


def _update_model(table: TableSpec, spec: Spec, warehouse: Warehouse) -> None:
    spark = warehouse.spark
    target = warehouse.table(table.full_name)
    incremental = table.model.increment
    high_water_mark = (
        merge.high_water_mark_sql(target, incremental.sequence_by, incremental.lookback)
        if incremental
        else None
    )
    try:
        inputs = {
            name: _read_model_input(name, table, spec, warehouse, high_water_mark)
            for name in table.inputs
        }
        if THIS in table.model.names:
            empty_df = create_empty_df(spark, StructType.fromDDL(table.model.schema))
            inputs[THIS] = target.read() if target.is_loaded() else empty_df
        df = table.model.rows(spark, inputs, high_water_mark)
    except AnalysisException as error:
        raise SpecError(f"Table {table.name}: {error.getMessage()}") from None
    _check_columns(table, df.schema)
    settings = {"cluster_by": table.cluster_by, "properties": table.properties}
    if incremental:
        target.define(
            df.schema, partition_by=Partitioning(incremental.sequence_by), **settings
        )
        updates_df = (
            df.filter(column(incremental.sequence_by) > F.expr(high_water_mark))
            if high_water_mark
            else df
        )
        merge.upsert(
            target,
            latest_rows(updates_df, incremental.keys, incremental.sequence_by),
            incremental.keys,
        )
    else:
        # A full refresh may change a column's type, so only new columns are declared beforehand.
        existing_columns = target.state().schema.names
        target.define(
            StructType(
                [field for field in df.schema if field.name not in existing_columns]
            ),
            **settings,
        ).replace(df)


def _read_model_input(
    name: str,
    table: TableSpec,
    spec: Spec,
    warehouse: Warehouse,
    high_water_mark: str | None,
) -> DataFrame:
    """Read one model input, applying incremental filtering and access policy checks to warehouse tables."""
    if name in spec.sources:
        return spec.sources[name].read(warehouse.spark)
    source = warehouse.table(spec.tables[name].full_name)
    time_col = high_water_mark and table.model.increment.new_rows_of.get(name)
    df = (
        source.read_after(time_col, F.expr(high_water_mark))
        if time_col
        else source.read()
    )
    return _check_access_policies(
        df, {**spec.tables[name].properties, **source.state().properties}, name, table
    )


def _check_access_policies(
    df: DataFrame, properties: Mapping[str, str], name: str, table: TableSpec
) -> DataFrame:
    """Require a model that reads a protected table to declare its own access policies.

    Models bypass column masks and row filters. If a model declares that it needs no masks, the masked columns are
    dropped from its input.
    """
    masked_columns = tags.get_column_masks(properties, df.columns)
    required = properties.keys() & {tags.READERS, tags.ROW_FILTERS} | (
        {"masks"} if masked_columns else set()
    )
    if missing := sorted(required - table.protections):
        raise SpecError(
            f"Table {table.name}: It reads the protected table {name}, so it must declare {missing}"
        )
    return (
        df if tags.get_column_masks(table.properties, ()) else df.drop(*masked_columns)
    )


def _check_columns(table: TableSpec, schema: StructType) -> None:
    table.require_columns("clustering keys", table.cluster_by, schema)
    table.require_columns(
        "masked columns", tags.get_column_masks(table.properties, ()), schema
    )
    if incremental := table.model.increment:
        table.require_columns(
            "columns", (*incremental.keys, incremental.sequence_by), schema
        )
        if not isinstance(schema[incremental.sequence_by].dataType, TIME_TYPES):
            raise SpecError(
                f"Table {table.name}: {incremental.sequence_by} must be a date or timestamp"
            )
