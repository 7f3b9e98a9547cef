"""Gold tables and marts, built from a directory of exported datasets.

Jobs that persist tables write them to a scratch warehouse and return the data read back from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.audit.event_log import EventLog
from cupel.functions.times import timestamp
from cupel.gold import customers, history, incremental, marts, tables
from cupel.gold.models import (
    build_customer_dimension,
    build_order_facts,
    build_product_dimension,
)
from cupel.gold.refund_risk import score_refund_risk
from cupel.governance.sharing import apply_change_feed, publish_change_feed
from cupel.operators.changes import END_AT, tracked_history
from cupel.operators.ordered import as_of_join
from cupel.plans import shop
from cupel.plans.models import TEST_RESULTS_TABLE, run_declared_tests, update_models
from cupel.plans.run import import_rows
from cupel.plans.spec import packaged_spec
from cupel.session import run_concurrently, materialize
from cupel.sources.datasets import dataset_path, read_dataset
from cupel.sources.external import ExternalSource
from cupel.storage.table import Table
from cupel.storage.warehouse import Warehouse


def build_gold(
    warehouse: Warehouse, data_dir: str, loaded_before: datetime | None = None
) -> Table:
    """Build the gold tables from bronze rows ingested before an optional cutoff, and return the fact table."""
    spark = warehouse.spark
    return tables.rebuild_from_bronze(
        warehouse,
        _read_bronze(spark, data_dir, "raw_orders", loaded_before),
        _read_bronze(spark, data_dir, "raw_customers", loaded_before),
        read_dataset(spark, data_dir, "products"),
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension: the latest valid record per customer, with upper-case names for matching."""
    return tables.DIM_CUSTOMERS.refresh(
        Warehouse.scratch(spark), _load_customer_dimension(spark, data_dir)
    ).read()


def dim_products(
    spark: SparkSession, data_dir: str, source: ExternalSource | None = None
) -> DataFrame:
    """Rebuild the product dimension from an external source, defaulting to the exported products dataset."""
    source = source or ExternalSource.file(dataset_path(data_dir, "products"))
    return tables.DIM_PRODUCTS.refresh(
        Warehouse.scratch(spark), build_product_dimension(source.read(spark))
    ).read()


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both dimensions, then the fact table: current orders with tax, net revenue, email and list price."""
    return (
        build_gold(Warehouse.scratch(spark), data_dir).read().drop(tables.PROCESSED_AT)
    )


def fct_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fact row for every version of each order, including the version's end timestamp."""
    versions = shop.order_history(read_dataset(spark, data_dir, "raw_orders"))
    return build_order_facts(
        versions,
        _load_customer_dimension(spark, data_dir),
        _load_product_dimension(spark, data_dir),
        extra=[END_AT],
    )


def fct_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = (datetime(2025, 10, 1), datetime(2026, 1, 1)),
) -> DataFrame:
    """Return the fact table after strict high-water-mark loads at each of ``earlier_runs`` and one final load."""
    return _replay_loads(Warehouse.scratch(spark), data_dir, earlier_runs, timedelta(0))


def fct_orders_lookback_merge(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = (datetime(2026, 1, 15), datetime(2026, 2, 15)),
    lookback: timedelta = timedelta(days=3),
) -> DataFrame:
    """Create an empty fact table and load it incrementally, using a lookback window for late-arriving changes."""
    warehouse = Warehouse.scratch(spark)
    orders = read_dataset(spark, data_dir, "raw_orders")
    facts = build_order_facts(
        orders,
        _load_customer_dimension(spark, data_dir),
        _load_product_dimension(spark, data_dir),
    )
    tables.FCT_ORDERS.define(warehouse, facts.schema)
    return _replay_loads(warehouse, data_dir, earlier_runs, lookback)


def high_water_mark_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that strict high-water-mark loads would miss, with their lag, to help size the lookback."""
    return incremental.find_high_water_mark_misses(
        shop.ORDER_FLOW.accepted(read_dataset(spark, data_dir, "raw_orders"))
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missed orders recovered by each additional day of lookback, to help tune the fact load."""
    return incremental.compute_lookback_coverage(
        high_water_mark_misses(spark, data_dir)
    )


def late_dimension_repair(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Update stale customer emails in a fact table built at ``built_at``, and return the repairs."""
    warehouse = Warehouse.scratch(spark)
    build_gold(warehouse, data_dir, built_at)
    tables.DIM_CUSTOMERS.refresh(warehouse, _load_customer_dimension(spark, data_dir))
    return incremental.repair_customer_emails(warehouse)


def fct_orders_change_feed(
    spark: SparkSession, data_dir: str, synced_at: datetime = datetime(2026, 2, 1)
) -> DataFrame:
    """Publish the fact table's change feed since a replica's last sync, apply it to the replica, and return it."""
    source_warehouse = Warehouse.scratch(spark)
    replica_warehouse = Warehouse.scratch(spark)
    facts, replica = run_concurrently(
        spark,
        lambda: build_gold(source_warehouse, data_dir),
        lambda: build_gold(replica_warehouse, data_dir, synced_at),
    )
    feed = replica_warehouse.table("inbox.fct_orders")
    keys = [tables.FCT_ORDERS.key]
    publish_change_feed(
        replica.read().drop(tables.PROCESSED_AT),
        facts.read().drop(tables.PROCESSED_AT),
        keys,
        feed,
    )
    apply_change_feed(feed.read(), keys, replica)
    return feed.read()


def gold_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables and return the result of each declared key and relationship test."""
    warehouse = Warehouse.scratch(spark)
    build_gold(warehouse, data_dir)
    return run_declared_tests(tables.STAR_SCHEMA_SPEC.tables.values(), warehouse)


def supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, refunds and sales below list price by supplier and month, from the mart in ``marts.toml``."""
    warehouse = Warehouse.scratch(spark)
    build_gold(warehouse, data_dir)
    update_models(packaged_spec(__package__, "marts.toml"), warehouse)
    return warehouse.table("gold.supplier_revenue").read()


def sql_models_run(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = (datetime(2025, 10, 1), datetime(2026, 1, 1)),
) -> DataFrame:
    """Run the ``fulfilment.toml`` models after each load, and return order completion times by supplier and month."""
    warehouse = Warehouse.scratch(spark)
    spec = packaged_spec(__package__, "fulfilment.toml")
    orders = read_dataset(spark, data_dir, "raw_orders")
    loaded_at = F.col("ingestion_ts")
    builtin_models = {
        tables.DIM_PRODUCTS.name: lambda: tables.DIM_PRODUCTS.refresh(
            warehouse, _load_product_dimension(spark, data_dir)
        )
    }
    cutoff_filters = [
        F.lit(False),
        *(loaded_at < timestamp(run_at) for run_at in earlier_runs),
        F.lit(True),
    ]
    for previous_filter, current_filter in pairwise(cutoff_filters):
        warehouse.table(shop.RAW_ORDERS.full_name).append(
            orders.filter(current_filter & ~previous_filter)
        )
        update_models(spec, warehouse, builtin_models)
    test_results = run_declared_tests(spec.tables.values(), warehouse)
    EventLog.of(warehouse).file_report(
        test_results, warehouse.table(TEST_RESULTS_TABLE)
    )
    return warehouse.table("gold.supplier_fulfilment").read()


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue by status, month and product category, with subtotals."""
    orders = shop.current_orders(read_dataset(spark, data_dir, "raw_orders"))
    return marts.build_revenue_rollup(orders, _load_product_dimension(spark, data_dir))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, spend, distinct products and first and last order dates for every known customer."""
    orders = shop.current_orders(read_dataset(spark, data_dir, "raw_orders"))
    return marts.compute_customer_metrics(
        orders, shop.customer_changes(read_dataset(spark, data_dir, "raw_customers"))
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products in each category by net revenue from completed orders."""
    orders = shop.current_orders(read_dataset(spark, data_dir, "raw_orders"))
    return marts.get_top_products(orders, _load_product_dimension(spark, data_dir))


def orders_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of orders, flagging versions that were ingested only after ``as_of``."""
    return history.get_state_as_of(
        shop.ORDER_FLOW.accepted(read_dataset(spark, data_dir, "raw_orders")), as_of
    )


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current order to its customer's name and email as of the order date."""
    orders = shop.current_orders(
        read_dataset(spark, data_dir, "raw_orders"), up_to="customer_id"
    )
    versions = shop.customer_changes(read_dataset(spark, data_dir, "raw_customers"))
    return as_of_join(
        materialize(
            orders.withColumnRenamed("updated_at", "order_date"), "current-orders"
        ),
        versions.withColumnRenamed("updated_at", "customer_start_at"),
        keys=["customer_id"],
        at="order_date",
        since="customer_start_at",
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order status transitions with the mean, median and maximum time spent in the previous status."""
    return history.compute_status_transitions(
        shop.order_changes(read_dataset(spark, data_dir, "raw_orders"))
    )


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and gross amount per status at the end of each day."""
    return history.compute_status_backlog(
        shop.order_changes(read_dataset(spark, data_dir, "raw_orders"))
    )


def customers_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer history that adds a version only when the name or email changes."""
    changes = shop.customer_changes(read_dataset(spark, data_dir, "raw_customers"))
    return tracked_history(
        changes, ["customer_id"], "updated_at", ["first_name", "last_name", "email"]
    )


def rescued_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the rescued phone and loyalty tier to columns of the silver customer table, and return them."""
    raw_customers = read_dataset(spark, data_dir, "raw_customers")
    silver = import_rows(shop.CLEAN_CUSTOMERS, raw_customers, Warehouse.scratch(spark))
    fields = {"phone": "phone_updated_at", "loyalty_tier": "tier_updated_at"}
    customers.promote_rescued_fields(
        silver, shop.CUSTOMER_FLOW.accepted(raw_customers), fields
    )
    return silver.read().select(
        "customer_id", "phone", "phone_updated_at", "loyalty_tier", "tier_updated_at"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts linked by a shared email or phone number to find duplicates."""
    return customers.build_identity_clusters(
        shop.CUSTOMER_FLOW.accepted(read_dataset(spark, data_dir, "raw_customers"))
    )


def refund_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Train a refund risk model on orders first seen before ``train_before``, and score the newer orders."""
    changes = shop.ORDER_FLOW.accepted(read_dataset(spark, data_dir, "raw_orders"))
    return score_refund_risk(
        changes, _load_product_dimension(spark, data_dir), train_before
    )


def _load_customer_dimension(
    spark: SparkSession, data_dir: str, loaded_before: datetime | None = None
) -> DataFrame:
    return build_customer_dimension(
        shop.customer_changes(
            _read_bronze(spark, data_dir, "raw_customers", loaded_before)
        )
    )


def _load_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_product_dimension(read_dataset(spark, data_dir, "products"))


def _read_bronze(
    spark: SparkSession, data_dir: str, name: str, loaded_before: datetime | None
) -> DataFrame:
    df = read_dataset(spark, data_dir, name)
    return (
        df.filter(F.col("ingestion_ts") < timestamp(loaded_before))
        if loaded_before
        else df
    )


def _replay_loads(
    warehouse: Warehouse,
    data_dir: str,
    earlier_runs: Sequence[datetime],
    lookback: timedelta,
) -> DataFrame:
    spark = warehouse.spark
    tables.DIM_PRODUCTS.refresh(warehouse, _load_product_dimension(spark, data_dir))
    for run_at in (*earlier_runs, None):
        tables.DIM_CUSTOMERS.refresh(
            warehouse, _load_customer_dimension(spark, data_dir, run_at)
        )
        ingested_orders = shop.order_changes(
            _read_bronze(spark, data_dir, "raw_orders", run_at)
        )
        incremental.load_increment(warehouse, ingested_orders, lookback)
    return tables.FCT_ORDERS.table(warehouse).read().drop(tables.PROCESSED_AT)
