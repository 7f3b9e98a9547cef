"""Data quality checks and ingestion reports over a directory of exported datasets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.audit.event_log import EventLog
from cupel.functions.columns import union_with_label
from cupel.functions.times import month_of
from cupel.operators.data_tests import (
    null_counts,
    find_orphaned_keys,
    find_duplicate_keys,
)
from cupel.operators.expectations import Action, rule_counts
from cupel.plans import shop
from cupel.quality import drift, gates, loads, profiling
from cupel.quality.impact import impact_of_dropping
from cupel.quality.reconciliation import find_ledger_mismatches
from cupel.session import materialize
from cupel.sources.datasets import dataset_path, read_dataset
from cupel.sources.external import ExternalSource
from cupel.storage.warehouse import Warehouse

SOURCE_KEYS = {
    "raw_customers": "customer_id",
    "products": "product_id",
    "warehouse_bookings": "booking_id",
}
REQUIRED_COLUMNS = {
    "raw_orders": ("order_id", "customer_id", "product_id", "updated_at"),
    "raw_customers": ("customer_id", "updated_at"),
}


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed rows per rule and load, and write the counts to the event log."""
    counts_by_flow = {
        table.name: rule_counts(
            read_dataset(spark, data_dir, table.upstream),
            table.flow.rules,
            by=["ingestion_ts"],
        )
        for table in shop.SPEC.in_layer("silver")
    }
    counts = materialize(union_with_label("flow_name", counts_by_flow), "rule-counts")
    EventLog.of(Warehouse.scratch(spark)).log_rule_counts(counts, at="ingestion_ts")
    return counts


def expect_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit order loads with no null primary keys, abort the others, and return the outcome of each load."""
    target = Warehouse.scratch(spark).table("silver.gated_orders")
    report = gates.append_valid_loads(
        read_dataset(spark, data_dir, "raw_orders"), shop.ORDER_FLOW.rules, target
    )
    return report.select(
        "ingestion_ts", "row_count", "violations", "outcome", "rows_committed"
    )


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze orders into accepted and quarantine tables; return quarantined rows with their failed rules."""
    warehouse = Warehouse.scratch(spark)
    accepted = warehouse.table("silver.accepted_orders")
    quarantined = warehouse.table("silver.quarantined_orders")
    gates.quarantine(
        read_dataset(spark, data_dir, "raw_orders"),
        shop.ORDER_FLOW.rules,
        accepted,
        quarantined,
    )
    return quarantined.read()


def warn_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that would be removed or revert to an older version if a WARN rule were changed to DROP."""
    orders = read_dataset(spark, data_dir, "raw_orders")
    flow = shop.ORDER_FLOW
    warn_rules = [rule for rule in flow.rules if rule.action == Action.WARN]
    return union_with_label(
        "rule_name",
        {rule.name: impact_of_dropping(orders, flow, rule) for rule in warn_rules},
    )


def repeated_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's duplicate keys, with total and distinct row counts to identify exact duplicates."""

    def find_duplicates(name: str, key: str) -> DataFrame:
        return find_duplicate_keys(read_dataset(spark, data_dir, name), key).select(
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )

    return union_with_label(
        "table_name",
        {name: find_duplicates(name, key) for name, key in SOURCE_KEYS.items()},
    )


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in required bronze columns per source file."""

    def count_nulls(name: str) -> DataFrame:
        counts = null_counts(
            read_dataset(spark, data_dir, name), REQUIRED_COLUMNS[name], by="file_path"
        )
        return counts.select(
            "column_name",
            "file_path",
            "null_rows",
            F.col("row_count").alias("file_rows"),
        )

    return union_with_label(
        "table_name", {name: count_nulls(name) for name in REQUIRED_COLUMNS}
    )


def orphaned_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product keys in current orders with no dimension match, and summarize the affected orders."""
    orders = shop.current_orders(
        read_dataset(spark, data_dir, "raw_orders"), up_to="amount"
    )
    dimensions = {
        "customer_id": shop.customer_changes(
            read_dataset(spark, data_dir, "raw_customers")
        ),
        "product_id": read_dataset(spark, data_dir, "products"),
    }
    impact_metrics = (
        F.sum("amount").alias("gross_amount"),
        F.min("updated_at").alias("first_order_date"),
        F.max("updated_at").alias("last_order_date"),
    )

    def find_orphans(key: str) -> DataFrame:
        orphans = find_orphaned_keys(orders, key, dimensions[key], key, *impact_metrics)
        return orphans.withColumnsRenamed(
            {key: "missing_key", "row_count": "order_count"}
        )

    return union_with_label(
        "column_name", {key: find_orphans(key) for key in dimensions}
    )


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, ledger: ExternalSource | None = None
) -> DataFrame:
    """Return mismatches between current orders and an external finance ledger (by default, its exported dataset)."""
    ledger = ledger or ExternalSource.file(dataset_path(data_dir, "warehouse_bookings"))
    return find_ledger_mismatches(
        shop.current_orders(read_dataset(spark, data_dir, "raw_orders")),
        ledger.read(spark),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared fields in each landing feed, with record counts, file counts and first and last seen times."""
    order_drift = drift.json_drift(
        read_dataset(spark, data_dir, "order_file_lines"), shop.ORDER_COLUMNS
    )
    customer_drift = drift.csv_drift(
        read_dataset(spark, data_dir, "customer_file_lines"), shop.CUSTOMER_COLUMNS
    )
    return union_with_label(
        "feed", {"orders": order_drift, "customers": customer_drift}
    )


def file_provenance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace bronze rows back to their source files, and show which files were loaded more than once."""
    return _report_per_bronze_table(spark, data_dir, loads.file_ledger)


def resent_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file under a new name and would load the same data twice."""
    feeds = {"orders": "order_file_lines", "customers": "customer_file_lines"}
    duplicates = {
        feed: loads.find_duplicate_files(read_dataset(spark, data_dir, name))
        for feed, name in feeds.items()
    }
    return union_with_label("feed", duplicates)


def bronze_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's bronze order rows by outcome: rejected, dropped, new version or redundant."""
    return loads.row_accounting(
        read_dataset(spark, data_dir, "raw_orders"), shop.ORDER_FLOW
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily load status and high-water mark of each bronze table."""
    timestamps = _report_per_bronze_table(
        spark, data_dir, lambda df: df.select("ingestion_ts", "updated_at")
    )
    return loads.daily_freshness(timestamps, by="table_name")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order changes in each load that are older than the declared watermark or arrive out of order."""
    return loads.late_arrivals(
        read_dataset(spark, data_dir, "raw_orders"),
        "order_id",
        shop.RAW_ORDERS.watermark,
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each partition of the order topic."""
    return loads.offset_gaps(read_dataset(spark, data_dir, "order_messages"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of active customers and use them to estimate daily and trailing 30-day distinct counts."""
    sketches = Warehouse.scratch(spark).table("gold.daily_customer_sketches")
    sketches.replace(
        profiling.daily_sketches(
            read_dataset(spark, data_dir, "raw_orders"), "customer_id", "updated_at"
        )
    )
    estimates = profiling.trailing_distinct(sketches.read(), days=30)
    return estimates.withColumnsRenamed(
        {"daily": "daily_customers", "trailing": "customers_30d"}
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and cardinality of every bronze column by load month to detect drift."""
    month = month_of(F.col("ingestion_ts"))
    return _report_per_bronze_table(
        spark, data_dir, lambda df: profiling.column_profile(df, month, "load_month")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed merge and join keys that account for a large share of the order feed."""
    return profiling.hot_keys(
        read_dataset(spark, data_dir, "raw_orders"),
        ["order_id", "customer_id", "product_id"],
    )


def _report_per_bronze_table(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    table_names = [table.name for table in shop.SPEC.in_layer("bronze")]
    return union_with_label(
        "table_name",
        {name: report(read_dataset(spark, data_dir, name)) for name in table_names},
    )
