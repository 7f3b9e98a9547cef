"""Tests for event-time streaming jobs and live tables, covering restarts, batch replays and late data."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel.gold.tables import DIM_CUSTOMERS, DIM_PRODUCTS
from cupel.sources.datasets import SCHEMAS
from cupel.streaming import live_orders, sql, watermarks
from cupel.streaming.alerts import WINDOW_COUNTS, maintain_rule_alerts
from cupel.streaming.sessions import PER_TABLE, maintain_egress_sessions
from cupel.streaming.totals import LATEST_ROWS
from tests.support import (
    ORDER_SCHEMA,
    MicroBatchSource,
    assert_matches_sql,
    assert_rows,
    at,
    export,
    list_data_files,
    uncommit_last_batch,
    make_df,
    minute,
    order,
    stopped_before_commit,
    unreadable,
)

WATERMARK_DELAY = timedelta(minutes=10)
HOUR = timedelta(hours=1)
PLACEHOLDER_DATE = at("1900-01-01")


@pytest.fixture
def orders(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "orders", ORDER_SCHEMA)


@pytest.fixture
def topic(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "topic", SCHEMAS["order_messages"])


@pytest.fixture
def target(warehouse):
    return warehouse.table("silver.target")


def order_json(order_id, updated_at, **fields):
    return json.dumps(
        {
            "order_id": order_id,
            "amount": 1,
            "updated_at": updated_at.isoformat(),
            **fields,
        }
    )


def message(offset, payload):
    return 0, offset, minute(offset), None, payload and payload.encode()


def test_windows_are_appended_once_when_watermark_closes_them(orders, target):
    def run_window_aggregation():
        watermarks.append_closed_windows(
            orders.stream(),
            target,
            event_time="updated_at",
            delay=WATERMARK_DELAY,
            length=HOUR,
            by=[],
            measures=[F.count("*")],
        )
        return target.read()

    placeholder_window = (PLACEHOLDER_DATE, PLACEHOLDER_DATE + HOUR, 1)
    orders.deliver(
        *(
            order("A", event_time)
            for event_time in (PLACEHOLDER_DATE, None, minute(0), minute(69))
        )
    )
    assert_rows(run_window_aggregation(), [placeholder_window])
    orders.deliver(order("A", minute(59)), order("A", minute(70)))
    assert_rows(
        run_window_aggregation(), [placeholder_window, (minute(0), minute(60), 2)]
    )
    uncommit_last_batch(target)
    orders.deliver(order("too late", minute(30)), order("A", minute(130)))
    assert_rows(
        run_window_aggregation(),
        [placeholder_window, (minute(0), minute(60), 2), (minute(60), minute(120), 2)],
    )


def test_deduplicates_within_watermark_and_evicts_expired_state(spark, orders, target):
    def run_deduplication():
        watermarks.append_deduplicated(
            orders.stream(),
            target,
            event_time="updated_at",
            delay=WATERMARK_DELAY,
            ignore=["product_id"],
        )
        return target.read().select("order_status", "updated_at")

    initial_orders = [
        order(None, PLACEHOLDER_DATE),
        order("A", minute(5), None),
        order("A", minute(5), None, product="other"),
    ]
    orders.deliver(*initial_orders, order("A", None))
    assert_rows(run_deduplication(), [("PENDING", PLACEHOLDER_DATE), (None, minute(5))])
    orders.deliver(
        *initial_orders, order("A", minute(5), "RIVAL"), order("A", minute(60))
    )
    with stopped_before_commit(target):
        run_deduplication()
    expected = [
        ("PENDING", PLACEHOLDER_DATE),
        (None, minute(5)),
        ("RIVAL", minute(5)),
        ("PENDING", minute(60)),
    ]
    assert_rows(run_deduplication(), expected)
    assert_rows(target.side(watermarks.UNTIMED).read(), [order("A", None)])
    assert spark.read.format("statestore").load(target.checkpoint_path).count() == 1


def test_emits_one_alert_per_timed_out_order(orders, target):
    def run_timeout_alerts():
        is_pending = F.col("order_status") == "PENDING"
        watermarks.append_timeout_alerts(
            orders.stream(),
            target,
            key="order_id",
            event_time="updated_at",
            starts_wait=is_pending,
            patience=HOUR,
            delay=WATERMARK_DELAY,
        )
        return target.read()

    pending_orders = [
        order(order_id, minute(0))
        for order_id in ("on time", "too late", "never", "never", "rival")
    ]
    orders.deliver(
        *pending_orders,
        order("rival", minute(0), "SHIPPED"),
        order("young", minute(70)),
    )
    assert_rows(run_timeout_alerts(), [])
    status_updates = [
        order("on time", minute(60), None),
        order("too late", minute(60.1), "SHIPPED"),
    ]
    orders.deliver(*status_updates, order("young", minute(71)))
    recent_changes = target.side(watermarks.RECENT_CHANGES)
    with stopped_before_commit(recent_changes):
        run_timeout_alerts()
    orders.deliver(*pending_orders)
    assert_rows(
        run_timeout_alerts(),
        [
            (order_id, minute(0), minute(60))
            for order_id in ("too late", "never", "rival")
        ],
    )
    assert "never" not in {row["order_id"] for row in recent_changes.read().collect()}


def test_totals_retract_previous_values_of_updated_orders(orders, target):
    def run_revenue_aggregation():
        live_orders.maintain_revenue(orders.stream(), target)
        return target.read()

    orders.deliver(
        order("A", minute(1), amount=1.005),
        order("B", minute(5), None, 2.0, None),
        order(None, minute(1)),
    )
    assert_rows(
        run_revenue_aggregation(),
        [("US", "PENDING", 1, Decimal("1.01")), (None, None, 1, Decimal("2.00"))],
    )
    shipped_order = order("A", minute(2), "SHIPPED", 3.0)
    orders.deliver(
        shipped_order,
        shipped_order,
        order("B", minute(4)),
        order("C", minute(1), "SHIPPED"),
    )
    with stopped_before_commit(target.side(LATEST_ROWS)):
        run_revenue_aggregation()
    assert_rows(
        run_revenue_aggregation(),
        [("US", "SHIPPED", 2, Decimal("13.00")), (None, None, 1, Decimal("2.00"))],
    )


def make_flow_progress_event(event_time, rule_name, passed_records, failed_records):
    expectations = [
        {
            "name": rule_name,
            "passed_records": passed_records,
            "failed_records": failed_records,
        }
    ]
    details = json.dumps({"flow_progress": {"metrics": {"expectations": expectations}}})
    return {"event_time": event_time, "event_type": "flow_progress", "details": details}


def test_later_batches_raise_and_retract_rule_alerts(spark, tmp_path, target):
    event_log = MicroBatchSource(spark, tmp_path / "log", SCHEMAS["flow_event_log"])

    def run_rule_alerts():
        maintain_rule_alerts(event_log.stream(), target)
        return target.read().select("window_start", "rule_name", "failed_records")

    event_log.deliver(
        make_flow_progress_event(minute(50), None, 80, 20),
        make_flow_progress_event(minute(50), "a tenth", 90, 10),
        make_flow_progress_event(minute(50), "few", 0, 99),
    )
    assert_rows(
        run_rule_alerts(), [(minute(start), None, 20) for start in (0, 15, 30, 45)]
    )
    event_log.deliver(
        make_flow_progress_event(minute(29), None, 100, 0),
        make_flow_progress_event(minute(0), "few", 0, 1),
        make_flow_progress_event(minute(50), "few", None, 5),
    )
    with stopped_before_commit(target):
        run_rule_alerts()
    assert_rows(
        run_rule_alerts(),
        [(minute(30), None, 20), (minute(45), None, 20), (minute(0), "few", 100)],
    )


def make_audit_event(event_time, recipient="west", table="t1", status="200"):
    return {
        "event_time": event_time,
        "service_name": "catalog",
        "action_name": "getShare",
        "request_params": {"recipient": recipient, "table_name": table},
        "response": {"status": status},
    }


def test_late_request_merges_adjacent_sessions(spark, tmp_path, target):
    audit_log = MicroBatchSource(spark, tmp_path / "audit", SCHEMAS["access_audit"])
    audit_log.deliver(
        make_audit_event(minute(0)),
        make_audit_event(minute(60), status="403"),
        make_audit_event(minute(90.1), status=None),
    )
    maintain_egress_sessions(audit_log.stream(), target)
    assert target.read().count() == 3
    audit_log.deliver(
        make_audit_event(minute(30), table=None),
        make_audit_event(minute(30), recipient=None),
    )
    with stopped_before_commit(target):
        maintain_egress_sessions(audit_log.stream(), target)
    maintain_egress_sessions(audit_log.stream(), target)
    expected = [
        ("west", minute(0), minute(60), 3, 1, 1),
        ("west", minute(90.1), minute(90.1), 1, 0, 1),
    ]
    assert_rows(target.read(), expected)


def test_sessions_do_not_depend_on_arrival_order(spark, tmp_path, target):
    rng = random.Random(1)
    audit_log = MicroBatchSource(spark, tmp_path / "audit", SCHEMAS["access_audit"])
    batches = [
        [
            make_audit_event(
                minute(5 * rng.randrange(*period)), rng.choice("aab"), rng.choice("xyz")
            )
            for _ in range(50)
        ]
        for period in ((0, 400), (300, 500), (100, 200))
    ]
    for batch in batches:
        audit_log.deliver(*batch)
    maintain_egress_sessions(audit_log.stream(), target)
    full_export = export(
        tmp_path / "export", access_audit=[row for batch in batches for row in batch]
    )
    assert_matches_sql(target.read(), sql.STREAM_EGRESS_SESSIONS, full_export)


def test_session_updates_do_not_scan_old_partitions(spark, tmp_path, target):
    audit_log = MicroBatchSource(spark, tmp_path / "audit", SCHEMAS["access_audit"])
    audit_log.deliver(
        make_audit_event(at("2026-03-01T10:00")),
        make_audit_event(at("2026-03-04T23:50")),
    )
    maintain_egress_sessions(audit_log.stream(), target)
    audit_log.deliver(make_audit_event(at("2026-03-05T00:10")))
    with unreadable(
        list_data_files(target, "2026-03-01")
        | list_data_files(target.side(PER_TABLE), "2026-03-01")
    ):
        maintain_egress_sessions(audit_log.stream(), target)
    expected = [(at("2026-03-01T10:00"), 1), (at("2026-03-04T23:50"), 2)]
    assert_rows(target.read().select("session_start", "request_count"), expected)


def test_alert_updates_do_not_scan_old_partitions(spark, tmp_path, target):
    event_log = MicroBatchSource(spark, tmp_path / "log", SCHEMAS["flow_event_log"])
    event_log.deliver(make_flow_progress_event(at("2026-03-01T10:00"), "rule", 0, 100))
    maintain_rule_alerts(event_log.stream(), target)
    event_log.deliver(make_flow_progress_event(at("2026-03-05T10:00"), "rule", 0, 100))
    with unreadable(
        list_data_files(target) | list_data_files(target.side(WINDOW_COUNTS))
    ):
        maintain_rule_alerts(event_log.stream(), target)
    assert target.read().count() == 8


def test_event_time_jobs_process_multi_file_backlog_without_data_loss(
    spark, warehouse, target
):
    bronze_orders = warehouse.table("bronze.orders")
    stalled_orders = warehouse.table("silver.stalled")
    for hours in (100, 2, 1, 0):
        bronze_orders.append(
            make_df(spark, [order(f"O{hours}", minute(60 * hours))], ORDER_SCHEMA)
        )
    live_orders.count_hourly_changes(
        bronze_orders.read_stream(), target, WATERMARK_DELAY
    )
    live_orders.flag_stalled_orders(
        bronze_orders.read_stream(), stalled_orders, WATERMARK_DELAY
    )
    assert_rows(
        target.read().select("window_start"),
        [(minute(60 * hours),) for hours in range(3)],
    )
    assert_rows(stalled_orders.read().select("order_id"), [("O0",), ("O1",), ("O2",)])


def test_merging_sources_keeps_latest_record_regardless_of_arrival_order(
    spark, tmp_path, topic, target
):
    file_source = MicroBatchSource(spark, tmp_path / "files", "line string")

    def run_merge():
        sources = {
            "files": (file_source.stream(), F.col("line")),
            "topic": (topic.stream(), F.col("payload")),
        }
        live_orders.merge_order_sources(sources, target)
        return target.read().select("order_id", "updated_at", "source_name")

    topic.deliver(
        *(
            message(offset, order_json(order_id, minute(5)))
            for offset, order_id in enumerate("ABC")
        ),
        message(3, None),
    )
    run_merge()
    uncommit_last_batch(target)
    file_source.deliver(
        *((order_json(order_id, minute(4 + i)),) for i, order_id in enumerate("ABC")),
        ("made-up junk",),
    )
    assert_rows(
        run_merge(),
        [
            ("A", minute(5), "topic"),
            ("B", minute(5), "topic"),
            ("C", minute(6), "files"),
        ],
    )
    assert_rows(
        target.side(live_orders.UNUSABLE).read(),
        [("topic", None), ("files", b"made-up junk")],
    )


def test_messages_are_enriched_with_dimensions_as_of_processing_time(
    spark, warehouse, topic, target
):
    customers = DIM_CUSTOMERS.table(warehouse)
    products = DIM_PRODUCTS.table(warehouse)
    products.replace(
        make_df(
            spark,
            [("P1", "TOYS", 2.5)],
            "product_id string, category string, list_price double",
        )
    )
    messages_by_email = {
        "old@shop.example": [
            message(0, order_json("A", minute(0), customer_id="C1")),
            message(1, "{}"),
        ],
        "new@shop.example": [
            message(2, order_json("A", minute(0), customer_id="C1", product_id="P1"))
        ],
    }
    for email, messages in messages_by_email.items():
        customers.replace(
            make_df(spark, [("C1", email)], "customer_id string, email_address string")
        )
        topic.deliver(*messages)
        live_orders.enrich_order_messages(topic.stream(), customers, products, target)
        uncommit_last_batch(target)
    enriched_df = target.read().select("message_offset", "customer_email", "category")
    assert_rows(
        enriched_df, [(0, "old@shop.example", None), (2, "new@shop.example", "TOYS")]
    )
    assert_rows(
        target.side(live_orders.UNUSABLE).read().select("message_offset"), [(1,)]
    )
    assert target.state().properties == {"mask.customer_email": "email"}
