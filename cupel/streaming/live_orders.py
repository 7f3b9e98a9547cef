"""Live views of the order stream, for consumers that can't wait for the nightly run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import create_empty_df, union_all
from cupel.functions.numbers import to_balance
from cupel.gold.models import with_customer_email, with_product
from cupel.governance import tags
from cupel.operators.changes import ChangeCapture
from cupel.plans import shop
from cupel.session import cached, run_concurrently
from cupel.sources.formats import JsonLines
from cupel.sources.topic import parse_messages
from cupel.storage.partitions import Partitioning
from cupel.storage.table import Batch, Table
from cupel.streaming.runner import process_available_batches
from cupel.streaming.silver import merge_changes
from cupel.streaming.totals import maintain_totals
from cupel.streaming.watermarks import append_closed_windows, append_timeout_alerts

UNUSABLE = "unusable"
# How long an order may stay pending without any further change.
PENDING_ORDER_TIMEOUT = timedelta(hours=72)

_LATEST_PER_ORDER = ChangeCapture(keys=("order_id",), sequence_by="updated_at")
_ENRICHED = [
    "partition_no",
    "message_offset",
    "order_id",
    "customer_id",
    "product_id",
    "amount",
    "updated_at",
]


def merge_order_sources(
    sources: Mapping[str, tuple[DataFrame, Column]], target: Table
) -> None:
    """Upsert order changes from multiple streams into one table holding each order's latest state.

    ``sources`` maps a ``source_name`` to a stream and its column of JSON text or bytes. The streams run as one query,
    so the table has a single writer and one checkpoint tracks all source offsets. Invalid records are quarantined in
    the side table ``unusable``.
    """
    records = union_all(
        stream.select(
            record_col.cast("binary").alias("record"), F.lit(name).alias("source_name")
        )
        for name, (stream, record_col) in sources.items()
    )
    order_format = JsonLines(StructType.fromDDL(shop.ORDER_FILES.schema))
    records = order_format.with_fields(
        records.withColumn("line", F.try_validate_utf8(F.col("record").cast("string")))
    )
    changes = records.select(
        *order_format.values(records, order_format.columns), "source_name", "record"
    )

    def upsert(valid_df: DataFrame, batch: Batch) -> None:
        merge_changes(target, valid_df.drop("record"), _LATEST_PER_ORDER, batch)

    target.define(
        changes.drop("record").schema,
        cluster_by=["order_id"],
        partition_by=Partitioning("updated_at"),
    )
    _process_valid_changes(
        changes, target, upsert, kept_if_unusable=["source_name", "record"]
    )


def enrich_order_messages(
    messages: DataFrame, customers: Table, products: Table, target: Table
) -> None:
    """Append each valid order message, enriched with customer email, product category and list price.

    The gold dimensions are re-read for every micro-batch, so refreshes are picked up immediately. The email column
    keeps its mask. Invalid messages are quarantined in the side table ``unusable``.
    """
    changes = parse_messages(messages, StructType.fromDDL(shop.ORDER_FILES.schema))

    def enrich(valid_df: DataFrame) -> DataFrame:
        return with_product(
            with_customer_email(valid_df.select(_ENRICHED), customers.read()),
            products.read(),
        )

    schema = enrich(create_empty_df(target.spark, changes.schema)).schema
    target.define(schema, properties={f"{tags.MASK_PREFIX}customer_email": "email"})
    _process_valid_changes(
        changes,
        target,
        lambda valid_df, batch: target.append(enrich(valid_df), batch),
        kept_if_unusable=[*messages.columns, "outcome"],
    )


def maintain_revenue(raw_orders: DataFrame, totals: Table) -> None:
    """Maintain the count and gross amount of current orders per country and status from a bronze order stream."""
    maintain_totals(
        shop.order_changes(raw_orders),
        totals,
        keys=["order_id"],
        sequence_by="updated_at",
        by=["country_code", "order_status"],
        count="order_count",
        sums={"gross_amount": to_balance(F.col("amount"))},
    )


def count_hourly_changes(
    raw_orders: DataFrame, counts: Table, delay: timedelta
) -> None:
    """Append each hour's change count and total amount per status, once a watermark of ``delay`` closes the window."""
    append_closed_windows(
        raw_orders,
        counts,
        event_time="updated_at",
        delay=delay,
        length=timedelta(hours=1),
        by=["order_status"],
        measures=[
            F.count("*").alias("change_count"),
            F.sum("amount").alias("total_amount"),
        ],
    )


def flag_stalled_orders(
    raw_orders: DataFrame,
    alerts: Table,
    delay: timedelta,
    patience: timedelta = PENDING_ORDER_TIMEOUT,
) -> None:
    """Append an alert for each pending order with no further change within the ``patience`` timeout."""
    append_timeout_alerts(
        shop.order_changes(raw_orders),
        alerts,
        key="order_id",
        event_time="updated_at",
        starts_wait=F.col("order_status") == "PENDING",
        patience=patience,
        delay=delay,
    )


def _process_valid_changes(
    changes: DataFrame,
    target: Table,
    write_valid: Callable[[DataFrame, Batch], None],
    kept_if_unusable: list[str],
) -> None:
    quarantine_table = target.side(UNUSABLE).define(
        changes.select(kept_if_unusable).schema
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            run_concurrently(
                target.spark,
                lambda: write_valid(shop.ORDER_FLOW.accepted(batch_df), batch),
                lambda: quarantine_table.append(
                    shop.ORDER_FLOW.refused(batch_df).select(kept_if_unusable), batch
                ),
            )

    process_available_batches(changes, target, process_batch)
