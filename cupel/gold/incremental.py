"""Incremental fact table loads, and reconciliation of the changes they miss."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.times import (
    epoch_micros,
    from_epoch_micros,
    is_after,
    seconds_between,
)
from cupel.gold.models import with_customer_email
from cupel.gold.tables import DIM_CUSTOMERS, FCT_ORDERS, build_fact_rows
from cupel.operators.changes import latest_rows
from cupel.operators.joins import lookup
from cupel.quality.loads import prior_high_water_marks
from cupel.session import materialize
from cupel.storage import merge
from cupel.storage.table import Table
from cupel.storage.warehouse import Warehouse


def load_increment(
    warehouse: Warehouse, orders_df: DataFrame, lookback: timedelta = timedelta(0)
) -> Table:
    """Merge the orders updated after the fact table's high-water mark minus ``lookback``.

    ``orders_df`` holds one or more valid rows per order. If the table has no high-water mark, all orders are merged.
    """
    return merge_facts(
        warehouse,
        orders_df.filter(
            is_after(F.col("updated_at"), get_incremental_cutoff(warehouse, lookback))
        ),
    )


def get_incremental_cutoff(warehouse: Warehouse, lookback: timedelta) -> Column | None:
    """Return the fact table's high-water mark minus ``lookback``, or None if the table is missing or empty."""
    return merge.high_water_mark(FCT_ORDERS.table(warehouse), "order_date", lookback)


def merge_facts(warehouse: Warehouse, orders_df: DataFrame) -> Table:
    """Upsert a fact row for the latest version of each order in ``orders_df``.

    Only monthly partitions that gain or lose a row are rewritten.
    """
    increment_df = build_fact_rows(
        warehouse, latest_rows(orders_df, ["order_id"], "updated_at")
    )
    fact_table = FCT_ORDERS.define(warehouse, increment_df.schema)
    merge.upsert(fact_table, increment_df, [FCT_ORDERS.key])
    return fact_table


def find_high_water_mark_misses(changes_df: DataFrame) -> DataFrame:
    """Find orders that would be missing or stale if an incremental load with no lookback followed each bronze load.

    ``changes_df`` holds valid order changes with their ``ingestion_ts``. An order is missed if its latest change was at
    or behind ``mark_at`` when first ingested; any lookback longer than ``behind_seconds`` would have included it.
    """
    sort_key = F.struct(
        "updated_at", (-epoch_micros(F.col("ingestion_ts"))).alias("earliness")
    )
    latest_df = (
        changes_df.groupBy("order_id")
        .agg(F.max(sort_key).alias("latest"))
        .select(
            "order_id",
            "latest.updated_at",
            from_epoch_micros(-F.col("latest.earliness")).alias("ingestion_ts"),
        )
    )
    return (
        lookup(latest_df, prior_high_water_marks(changes_df), ["ingestion_ts"], "inner")
        .filter(F.col("updated_at") <= F.col("mark_at"))
        .select(
            "order_id",
            F.col("updated_at").alias("latest_updated_at"),
            F.col("ingestion_ts").alias("first_loaded_at"),
            "mark_at",
            seconds_between(F.col("updated_at"), F.col("mark_at")).alias(
                "behind_seconds"
            ),
        )
    )


def compute_lookback_coverage(misses_df: DataFrame) -> DataFrame:
    """Count the orders recovered and still missed at each ``lookback_days`` value that recovers additional orders.

    ``misses_df`` is the output of ``find_high_water_mark_misses``.
    """
    required_days = (
        F.floor(F.col("behind_seconds") / timedelta(days=1).total_seconds()) + 1
    )
    longer_lookbacks_window = Window.orderBy(F.desc("lookback_days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        misses_df.groupBy(required_days.alias("lookback_days"))
        .agg(F.count("*").alias("orders_gained"))
        .withColumn(
            "orders_still_missed",
            F.zeroifnull(F.sum("orders_gained").over(longer_lookbacks_window)),
        )
    )


def repair_customer_emails(warehouse: Warehouse) -> DataFrame:
    """Update stale emails in the fact table from the customer dimension, and return the applied repairs.

    The ``reason`` is ``late_customer`` if the customer was unknown when the order was loaded, else ``email_changed``.
    """
    fact_table = FCT_ORDERS.table(warehouse)
    existing_df = fact_table.read().select(
        "order_id", "customer_id", F.col("customer_email").alias("old_email")
    )
    stale_df = (
        with_customer_email(existing_df, DIM_CUSTOMERS.table(warehouse).read())
        .withColumnRenamed("customer_email", "new_email")
        .filter(~F.col("old_email").eqNullSafe(F.col("new_email")))
        .withColumn(
            "reason",
            F.when(F.col("old_email").isNull(), "late_customer").otherwise(
                "email_changed"
            ),
        )
    )
    repairs_df = materialize(stale_df, "repairs")
    if not repairs_df.isEmpty():
        match = merge.match(fact_table, repairs_df.select("order_id"), ["order_id"])
        repaired_df = lookup(
            match.rows, repairs_df.select("order_id", "new_email"), ["order_id"]
        )
        match.replace(
            repaired_df.withColumn("customer_email", F.col("new_email")).drop(
                "new_email"
            )
        )
    return repairs_df
