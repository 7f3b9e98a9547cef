"""The shop's live tables and alerts, streamed from bronze and the event log between nightly runs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from cupel.audit.event_log import EVENT_LOG_TABLE
from cupel.governance.tags import get_watermark_delay
from cupel.plans import shop
from cupel.session import run_concurrently
from cupel.storage.table import Table
from cupel.storage.warehouse import Warehouse
from cupel.streaming.alerts import maintain_rule_alerts
from cupel.streaming.live_orders import (
    count_hourly_changes,
    flag_stalled_orders,
    maintain_revenue,
)


def update_live_tables(warehouse: Warehouse) -> None:
    """Update each live table from its own checkpoint, using the watermark delay stored on the bronze orders table."""
    orders = warehouse.table(shop.RAW_ORDERS.full_name)
    events = warehouse.table(EVENT_LOG_TABLE)
    delay = get_watermark_delay(orders.state().properties)

    def build_task(
        source: Table, job: Callable[[DataFrame, Table], None], target_name: str
    ) -> Callable[[], None]:
        target = warehouse.table(target_name)
        return lambda: job(source.read_stream(), target)

    run_concurrently(
        warehouse.spark,
        build_task(
            orders,
            partial(count_hourly_changes, delay=delay),
            "silver.hourly_order_changes",
        ),
        build_task(
            orders, partial(flag_stalled_orders, delay=delay), "silver.stalled_orders"
        ),
        build_task(orders, maintain_revenue, "gold.live_revenue"),
        build_task(events, maintain_rule_alerts, "audit.rule_alerts"),
    )
