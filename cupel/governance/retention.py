"""Retention tag enforcement for bronze tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import month_of, timestamp
from cupel.governance.tags import get_retention_period
from cupel.storage.merge import delete_rows
from cupel.storage.table import Table
from cupel.storage.warehouse import Warehouse


def get_tables_with_retention(warehouse: Warehouse) -> dict[str, Table]:
    """Return the tables that have a finite retention period and an ``ingestion_ts`` column."""
    return {
        name: table
        for name, table in warehouse.tables().items()
        if get_retention_period(table.state().properties) is not None
        and "ingestion_ts" in table.state().schema.names
    }


def enforce_retention(table: Table, as_of: datetime) -> DataFrame:
    """Remove rows ingested before the table's retention cutoff and report rows removed and kept per month.

    The change is atomic. Partitions containing expired rows are dropped or rewritten without them. Rewriting an
    append-only table would break its streaming readers, so its expired rows are hidden from all readers instead.
    In both cases, maintenance later lists the unreferenced files for deletion.
    """
    before_df = table.read()
    retention = get_retention_period(table.state().properties)
    if retention is not None and table.is_append_only():
        table.expire("ingestion_ts", as_of - retention)
    elif retention is not None:
        delete_rows(table, F.col("ingestion_ts") < timestamp(as_of - retention))
    return (
        _count_rows_per_month(before_df, "rows_before")
        .join(_count_rows_per_month(table.read(), "rows_kept"), "load_month", "left")
        .fillna(0, subset="rows_kept")
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_kept"))
    )


def _count_rows_per_month(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(month_of(F.col("ingestion_ts")).alias("load_month")).agg(
        F.count("*").alias(count_col)
    )
