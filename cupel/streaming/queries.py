"""Streaming jobs that process a directory of exported datasets as a single backlog.

Each job writes its result to a temporary warehouse and returns the stored table as a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.audit.event_log import EventLog
from cupel.gold import tables as gold
from cupel.governance import tags
from cupel.plans import shop
from cupel.sources.datasets import dataset_pattern, read_dataset, stream_dataset
from cupel.sources.topic import TopicSource
from cupel.storage.warehouse import Warehouse
from cupel.streaming import live_orders, watermarks
from cupel.streaming.alerts import maintain_rule_alerts
from cupel.streaming.bronze import ingest_topic
from cupel.streaming.sessions import maintain_egress_sessions
from cupel.streaming.silver import stream_to_silver


def bronze_topic_ingest(
    spark: SparkSession, data_dir: str, source: TopicSource | None = None
) -> DataFrame:
    """Ingest the order topic (its export by default) into bronze, with partition, offset and parse outcome."""
    default_source = TopicSource(
        shop.ORDER_FILES.schema,
        "parquet",
        {"path": dataset_pattern(data_dir, "order_messages")},
    )
    target = Warehouse.scratch(spark).table("bronze.order_messages")
    ingest_topic(source or default_source, target)
    return target.read().select(
        "partition_no", "message_offset", "appended_at", "outcome", *shop.ORDER_COLUMNS
    )


def silver_orders_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze orders against the order rules and stream them into an append-only silver table, without CDC."""
    warehouse = Warehouse.scratch(spark)
    orders = stream_dataset(spark, data_dir, "raw_orders")
    flow = replace(
        shop.ORDER_FLOW, name="checked_orders", capture=None, required=("order_id",)
    )
    target = warehouse.table("silver.checked_orders").define(
        orders.schema, properties={tags.QUALITY: "silver"}
    )
    stream_to_silver(orders, flow, target, EventLog.of(warehouse))
    return target.read()


def watermark_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order change count and total amount per hour and status, for windows closed by the watermark."""
    target = Warehouse.scratch(spark).table("silver.hourly_order_changes")
    live_orders.count_hourly_changes(
        stream_dataset(spark, data_dir, "raw_orders"), target, shop.RAW_ORDERS.watermark
    )
    return target.read()


def watermark_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order changes across redeliveries and source files."""
    target = Warehouse.scratch(spark).table("silver.distinct_order_changes")
    watermarks.append_deduplicated(
        stream_dataset(spark, data_dir, "raw_orders"),
        target,
        event_time="updated_at",
        delay=shop.RAW_ORDERS.watermark,
        ignore=["file_path", "ingestion_ts"],
    )
    return target.read()


def stream_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    timeout: timedelta = live_orders.PENDING_ORDER_TIMEOUT,
) -> DataFrame:
    """Return an alert for each pending order with no further change within ``timeout``."""
    alerts = Warehouse.scratch(spark).table("silver.stalled_orders")
    orders = stream_dataset(spark, data_dir, "raw_orders")
    live_orders.flag_stalled_orders(orders, alerts, shop.RAW_ORDERS.watermark, timeout)
    return alerts.read()


def stream_multi_source_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest state, merged from the landing files and the message topic."""
    target = Warehouse.scratch(spark).table("silver.live_orders")
    sources = {
        "files": (
            stream_dataset(spark, data_dir, "order_file_lines"),
            F.col("line_text"),
        ),
        "topic": (stream_dataset(spark, data_dir, "order_messages"), F.col("payload")),
    }
    live_orders.merge_order_sources(sources, target)
    return target.read()


def stream_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid order messages with customer email, product category and list price from the dimension tables."""
    warehouse = Warehouse.scratch(spark)
    customers = shop.customer_changes(read_dataset(spark, data_dir, "raw_customers"))
    gold.refresh_dimensions(
        warehouse, customers, read_dataset(spark, data_dir, "products")
    )
    target = warehouse.table("silver.enriched_order_messages")
    live_orders.enrich_order_messages(
        stream_dataset(spark, data_dir, "order_messages"),
        gold.DIM_CUSTOMERS.table(warehouse),
        gold.DIM_PRODUCTS.table(warehouse),
        target,
    )
    return target.read()


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a rule checked at least 100 rows and more than 10% failed."""
    alerts = Warehouse.scratch(spark).table("audit.rule_alerts")
    maintain_rule_alerts(stream_dataset(spark, data_dir, "flow_event_log"), alerts)
    return alerts.read()


def stream_egress_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each external recipient's requests for shared data."""
    sessions = Warehouse.scratch(spark).table("audit.egress_sessions")
    maintain_egress_sessions(stream_dataset(spark, data_dir, "access_audit"), sessions)
    return sessions.read()
