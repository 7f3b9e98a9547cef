"""Tests for the star schema and its incremental loads, using synthetic customers and orders."""

from datetime import timedelta
from decimal import Decimal

import pytest

from cupel.gold import incremental, tables
from cupel.gold.models import build_customer_dimension, build_product_dimension
from cupel.plans import shop
from cupel.sources.datasets import SCHEMAS
from tests.support import (
    ORDER_SCHEMA,
    assert_rows,
    at,
    list_data_files,
    make_df,
    minute,
    order,
    stopped_before_commit,
)


def customers(spark, **emails):
    rows = [
        (customer_id, "Ada", "Reed", email, minute(0))
        for customer_id, email in emails.items()
    ]
    return make_df(spark, rows, shop.CUSTOMER_FILES.schema)


@pytest.fixture
def gold(spark, warehouse):
    products_df = make_df(
        spark,
        [{"product_id": "P1", "list_price": Decimal("2.005")}],
        SCHEMAS["products"],
    )
    tables.refresh_dimensions(
        warehouse,
        customers(spark, C1="one@shop.example", C2="two@shop.example"),
        products_df,
    )
    return warehouse


def test_customer_dimension_trims_only_spaces_and_uppercases_unicode_names(spark):
    versions = [
        ("C1", "old", "old", "a@b", minute(0)),
        ("C1", "  straße\t", " øля ", "A@b", minute(1)),
    ]
    dimension_df = build_customer_dimension(
        make_df(spark, versions, shop.CUSTOMER_FILES.schema)
    )
    assert_rows(
        dimension_df,
        [("C1", "  straße\t", " øля ", "STRASSE\t", "ØЛЯ", "A@b", minute(1))],
    )


def test_product_dimension_cleans_values_without_dropping_rows(spark):
    rows = [
        ("P1", "   ", None, Decimal("-0.005"), None, None),
        ("P2", None, "", Decimal("99999999.995"), "S", None),
    ]
    expected = [
        ("P1", "", "GENERAL", Decimal("-0.01"), None, None),
        ("P2", None, "", None, "S", None),
    ]
    assert_rows(
        build_product_dimension(make_df(spark, rows, SCHEMAS["products"])), expected
    )


def test_refresh_facts_writes_sorted_rows_with_processing_time(spark, gold):
    orders = [
        order("A", minute(2), amount=19.99),
        order("B", minute(1), amount=2e8, customer=None, product="p1"),
    ]
    facts_df = tables.refresh_facts(gold, make_df(spark, orders, ORDER_SCHEMA)).read()
    assert facts_df.select(
        "order_id", "estimated_tax", "net_revenue", "customer_email", "baseline_price"
    ).collect() == [
        ("B", Decimal("16000000.00"), None, None, None),
        ("A", Decimal("1.60"), Decimal("18.39"), "one@shop.example", Decimal("2.01")),
    ]
    assert facts_df.dropna(subset=[tables.PROCESSED_AT]).count() == 2


def test_watermark_is_exclusive_and_lookback_loads_late_rows(spark, gold):
    def load_orders(rows, lookback=timedelta(0)):
        fact_table = incremental.load_increment(
            gold, make_df(spark, rows, ORDER_SCHEMA), lookback
        )
        return fact_table.read().select("order_id", "order_status")

    assert_rows(load_orders([]), [])
    first_batch = [order("A", minute(10))]
    assert_rows(load_orders(first_batch), [("A", "PENDING")])
    second_batch = [
        *first_batch,
        order("A", minute(11), "SHIPPED"),
        order("tied", minute(10)),
        order("late", minute(6)),
    ]
    with stopped_before_commit(tables.FCT_ORDERS.table(gold)):
        load_orders(second_batch)
    assert_rows(load_orders(second_batch), [("A", "SHIPPED")])
    assert_rows(
        load_orders(second_batch, timedelta(minutes=5)),
        [("A", "SHIPPED"), ("tied", "PENDING")],
    )


def test_repair_updates_only_stale_emails_and_is_idempotent(spark, gold):
    orders = [
        order(f"of {customer_id}", minute(0), customer=customer_id)
        for customer_id in ("C1", "C2", "C3", None)
    ]
    fact_table = tables.refresh_facts(gold, make_df(spark, orders, ORDER_SCHEMA))
    before_df = fact_table.read()
    emails = {
        "C1": "one@shop.example",
        "C2": "TWO@shop.example",
        "C3": "three@shop.example",
    }
    tables.DIM_CUSTOMERS.refresh(
        gold, build_customer_dimension(customers(spark, **emails))
    )

    repairs_df = incremental.repair_customer_emails(gold)
    assert_rows(
        repairs_df.select("customer_id", "reason"),
        [("C2", "email_changed"), ("C3", "late_customer")],
    )
    assert_rows(
        fact_table.read().select("customer_id", "customer_email"),
        [*emails.items(), (None, None)],
    )
    assert_rows(
        fact_table.read().drop("customer_email"), before_df.drop("customer_email")
    )
    repaired_state = fact_table.state()
    assert incremental.repair_customer_emails(gold).isEmpty()
    assert fact_table.state() == repaired_state


def test_incremental_load_rewrites_only_affected_partitions(spark, gold):
    first_batch = [
        order(order_id, at(f"2026-0{month}-01"))
        for month, order_id in enumerate("ABC", start=1)
    ]
    fact_table = incremental.load_increment(
        gold, make_df(spark, first_batch, ORDER_SCHEMA)
    )
    unaffected_files = list_data_files(fact_table, "2026-01-01", "2026-03-01")
    incremental.load_increment(
        gold, make_df(spark, [*first_batch, order("B", at("2026-04-01"))], ORDER_SCHEMA)
    )
    assert sorted(fact_table.state().partitions) == [
        "2026-01-01",
        "2026-03-01",
        "2026-04-01",
    ]
    assert unaffected_files < list_data_files(fact_table)
    assert fact_table.read().count() == 3
