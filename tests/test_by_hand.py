"""Edge-case tests for reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from cupel.cli import get_query_registry
from tests.support import assert_rows, at, export

JAN_1, JAN_2, JAN_3 = (date(2026, 1, day) for day in (1, 2, 3))
LOAD_1, LOAD_2, LOAD_3 = (at(f"2026-01-0{day}T04:00") for day in (1, 2, 3))
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **datasets: get_query_registry()[query_name](
        spark, export(tmp_path, **datasets)
    )


def change(
    order_id, updated_at, ingestion_ts=LOAD_1, status="PENDING", amount=1.0, **overrides
):
    updated_ts = at(updated_at) if isinstance(updated_at, str) else updated_at
    row = {
        "order_id": order_id,
        "updated_at": updated_ts,
        "order_status": status,
        "amount": amount,
        "country_code": "US",
    }
    return {
        **row,
        "file_path": "made-up.json",
        "ingestion_ts": ingestion_ts,
        **overrides,
    }


def make_usage_row(usage_date, cost, cluster_id="c1", origin="PLATFORM"):
    row = {
        "usage_date": usage_date,
        "sku_name": "jobs",
        "usage_quantity": cost / 2,
        "billing_origin_product": origin,
    }
    return {
        **row,
        "usage_metadata": cluster_id and {"cluster_id": cluster_id},
        "pricing": {"default_list_price": 2.0},
    }


def statement(user, start_time="2026-01-01T12:00", **overrides):
    return {
        "query_id": "q",
        "user_name": user,
        "start_time": at(start_time),
        **overrides,
    }


def test_backlog_counts_orders_from_change_date_and_forward_fills_gaps(run):
    orders = [
        change("A", at("2026-01-02") - MICROSECOND, amount=1.005),
        change("A", "2026-01-03", status=None, amount=2.0),
        *[change("B", "2026-01-03T10:00", amount=3.0)] * 2,
        change("B", "2026-01-04", status="DROPPED", amount=0.0),
    ]
    expected = [
        (JAN_1, "PENDING", 1, Decimal("1.01")),
        (JAN_2, "PENDING", 1, Decimal("1.01")),
        (JAN_3, None, 1, Decimal("2.00")),
        (JAN_3, "PENDING", 1, Decimal("3.00")),
    ]
    assert_rows(run("daily_status_backlog", raw_orders=orders), expected)


WATERMARK = at("2025-12-31T12:00")
WATERMARK_BOUNDARY_CHANGES = [
    change("sets the mark", WATERMARK),
    change("sets the mark", WATERMARK, LOAD_2),
    change("first load", "2025-01-01"),
    change("invalid", "2026-06-01", amount=0.0),
    change("just after", WATERMARK + MICROSECOND, LOAD_2),
    change("tied", WATERMARK, LOAD_2),
    change("a day behind", WATERMARK - timedelta(days=1), LOAD_2),
]


def test_new_orders_at_or_before_high_water_mark_are_missed(run):
    expected = [
        ("tied", WATERMARK, LOAD_2, WATERMARK, 0.0),
        ("a day behind", WATERMARK - timedelta(days=1), LOAD_2, WATERMARK, 86400.0),
    ]
    assert_rows(
        run("high_water_mark_misses", raw_orders=WATERMARK_BOUNDARY_CHANGES), expected
    )


def test_lookback_window_must_exceed_order_lag(run):
    assert_rows(
        run("lookback_coverage", raw_orders=WATERMARK_BOUNDARY_CHANGES),
        [(1, 1, 1), (2, 1, 0)],
    )


def test_rows_are_late_only_strictly_before_the_watermark(run):
    watermark = WATERMARK - timedelta(minutes=10)
    orders = [
        change("A", WATERMARK, amount=-1.0),
        change("A", "2025-01-01"),
        change("A", WATERMARK, LOAD_2),
        change("A", watermark, LOAD_2),
        change(None, watermark - timedelta(seconds=1.5), LOAD_2),
        change("A", None, LOAD_2),
    ]
    expected = [(LOAD_1, 2, None, 0, None, 0), (LOAD_2, 4, watermark, 1, 1.5, 1)]
    assert_rows(run("late_arrival_report", raw_orders=orders), expected)


def test_as_of_includes_version_start_and_flags_late_loads_as_restated(run):
    as_of = at("2026-01-01")
    orders = [
        change("starts", as_of - MICROSECOND, as_of, "OLD"),
        change("starts", as_of, as_of, "NEW"),
        change("restated", "2025-12-01", as_of + MICROSECOND),
        change("restated", as_of + MICROSECOND, status="SHIPPED"),
        change("rival known", "2025-12-01", as_of, "A"),
        change("rival known", "2025-12-01", LOAD_3, "B"),
        change("begins later", as_of + MICROSECOND),
    ]
    expected = [
        ("starts", "NEW", as_of, None, False),
        ("restated", "PENDING", at("2025-12-01"), as_of + MICROSECOND, True),
        ("rival known", "B", at("2025-12-01"), None, False),
    ]
    snapshot_df = run("orders_as_of", raw_orders=orders)
    assert_rows(
        snapshot_df.select(
            "order_id", "order_status", "start_at", "end_at", "restated"
        ),
        expected,
    )


def test_allocates_cost_by_execution_time_and_leaves_remainder_unattributed(run):
    usage_rows = [
        make_usage_row(JAN_1, 10),
        make_usage_row(JAN_1, -2),
        make_usage_row(JAN_1, 5, None),
        make_usage_row(JAN_1, 1, "idle"),
    ]
    usage_rows.append(make_usage_row(JAN_2, 9, origin="OTHER"))
    statements = [
        statement("ada", cluster_id="c1", execution_duration_ms=100),
        statement(
            "ada", "2026-01-01T23:59:59", cluster_id="c1", execution_duration_ms=200
        ),
        statement(None, cluster_id="c1", execution_duration_ms=100),
        statement("instant", cluster_id="idle", execution_duration_ms=0),
        statement("no cluster", execution_duration_ms=50),
        statement("unbilled", "2026-01-02", cluster_id="c1", execution_duration_ms=50),
    ]
    expected = [
        (JAN_1, True, "ada", 2, 6.0),
        (JAN_1, True, None, 1, 2.0),
        (JAN_1, False, None, 0, 6.0),
    ]
    assert_rows(
        run(
            "query_cost_attribution", billing_usage=usage_rows, query_history=statements
        ),
        expected,
    )


def test_spike_requires_five_baseline_days_in_fourteen_and_cost_above_twice_mean(run):
    def make_usage_series(cluster_id, days_before, cost):
        return [
            make_usage_row(today, cost, cluster_id),
            *(
                make_usage_row(today - timedelta(days), 4, cluster_id)
                for days in days_before
            ),
        ]

    today = date(2026, 1, 20)
    usage_rows = [
        *make_usage_series(None, (1, 2, 3, 4, 14), 9),
        *make_usage_series("twice", range(1, 6), 8),
    ]
    usage_rows += make_usage_series("few", (1, 2, 3, 4, 15), 99)
    assert_rows(
        run("spend_spikes", billing_usage=usage_rows),
        [(today, "jobs", None, 9.0, 5, 4.0, 2.25)],
    )


def test_freshness_lists_missed_days_and_high_water_mark_never_decreases(run):
    high_water_mark = at("2026-01-01T05:30")
    orders = [
        change("A", high_water_mark),
        change("A", None),
        change("B", "2025-01-01", LOAD_3),
    ]
    expected = [
        ("raw_orders", JAN_1, 2, False, high_water_mark, -1.5),
        ("raw_orders", JAN_2, 0, True, high_water_mark, 22.5),
        ("raw_orders", JAN_3, 1, False, high_water_mark, 46.5),
        ("raw_customers", JAN_2, 1, False, None, None),
    ]
    assert_rows(
        run(
            "source_freshness",
            raw_orders=orders,
            raw_customers=[{"ingestion_ts": LOAD_2}],
        ),
        expected,
    )


def test_reconciles_warehouse_bookings_to_the_cent(run):
    def make_booking(booking_id, order_id, amount):
        return {
            "booking_id": booking_id,
            "order_id": order_id,
            "booked_amount": amount and Decimal(amount),
        }

    orders = [
        *(
            change(order_id, WATERMARK, status="COMPLETED", amount=2.005)
            for order_id in ("agrees", "unbooked", "short")
        ),
        *(
            change(order_id, WATERMARK, status="completed")
            for order_id in ("open", "booked early")
        ),
    ]
    bookings = [
        *[make_booking(1, "agrees", "1.01")] * 2,
        make_booking(1, "agrees", "1.00"),
        make_booking(2, "short", None),
        make_booking(3, "booked early", "1.00"),
        make_booking(4, "unknown", "0.00"),
        make_booking(5, None, "7.00"),
    ]
    expected = [
        ("unbooked", "not_booked", Decimal("2.01"), None),
        ("short", "amount_differs", Decimal("2.01"), Decimal("0.00")),
        ("booked early", "amount_differs", Decimal("0.00"), Decimal("1.00")),
        ("unknown", "only_in_warehouse", None, Decimal("0.00")),
    ]
    assert_rows(
        run("warehouse_reconciliation", raw_orders=orders, warehouse_bookings=bookings),
        expected,
    )


def test_every_bronze_row_is_accounted_for_once(run):
    first_batch = [
        change("A", WATERMARK),
        change("A", WATERMARK),
        change(None, WATERMARK, amount=-1.0),
        change("B", WATERMARK, amount=None),
    ]
    second_batch = [
        change("A", WATERMARK, LOAD_2, "RIVAL"),
        change("B", WATERMARK, LOAD_2),
        change("C", None, LOAD_2),
    ]
    expected = [(LOAD_1, 4, 1, 1, 1, 1), (LOAD_2, 3, 1, 0, 1, 1)]
    assert_rows(
        run("bronze_row_accounting", raw_orders=first_batch + second_batch), expected
    )


def make_file_rows(file_name, landed_at, *lines):
    return [
        (file_name, line_no, landed_at, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_resent_file_requires_same_feed_content_and_line_order(run):
    order_lines = [
        *make_file_rows("z", LOAD_1, "a", "b"),
        *make_file_rows("again", LOAD_2, "a", "b"),
        *make_file_rows("turned", LOAD_2, "b", "a"),
    ]
    report_df = run(
        "resent_landing_files",
        order_file_lines=order_lines,
        customer_file_lines=make_file_rows("c", LOAD_3, "a", "b"),
    )
    assert_rows(report_df, [("orders", "again", LOAD_2, 2, "z")])


def test_schema_drift_counts_duplicate_field_once_per_record(run):
    order_lines = make_file_rows(
        "f", LOAD_1, '{"x": 1, "x": 2}', '{"x": null, "X": 0}', '{"order_id": "A"}'
    )
    expected = [
        ("orders", "x", 1, 1, LOAD_1, LOAD_1),
        ("orders", "X", 1, 1, LOAD_1, LOAD_1),
    ]
    assert_rows(run("schema_drift_report", order_file_lines=order_lines), expected)


def test_enforcing_warn_rule_drops_orders_or_reverts_to_earlier_version(run):
    orders = [
        change("vanishes", WATERMARK, country_code="us"),
        change("falls back", "2025-12-01"),
        change("falls back", WATERMARK, country_code=None),
        change("mended", "2025-12-01", country_code="USA"),
        change("mended", WATERMARK),
    ]
    expected = [
        ("valid_country", "vanishes", WATERMARK, None, "vanishes"),
        ("valid_country", "falls back", WATERMARK, at("2025-12-01"), "falls_back"),
    ]
    assert_rows(run("warn_rule_impact", raw_orders=orders), expected)


def test_table_usage_excludes_self_referencing_reads(run):
    noon = at("2026-01-01T12:00")
    next_day = at("2026-01-02")
    statements = [
        statement(
            "loader",
            read_tables=["idle", "used", "used"],
            written_table="idle",
            total_duration_ms=30,
        ),
        statement(None, "2026-01-02", read_tables=["used", None]),
    ]
    expected = [
        ("used", 2, 1, next_day, 0, 0, None, False),
        ("idle", 0, 0, None, 1, 30, noon, True),
    ]
    assert_rows(run("table_usage_report", query_history=statements), expected)


PRODUCTS = [
    {"product_id": "P1", "list_price": Decimal(100), "supplier_id": "S1"},
    {"product_id": "P2"},
]


def test_supplier_revenue_counts_only_positive_discounts_and_completed_orders(run):
    orders = [
        change(
            "cheap",
            "2026-01-31T23:59",
            status="COMPLETED",
            amount=75.0,
            product_id="P1",
        ),
        change("dear", "2026-01-01", status="COMPLETED", amount=125.0, product_id="P1"),
        change(
            "refunded", "2026-01-01", status="COMPLETED", amount=50.0, product_id="P1"
        ),
        change(
            "refunded", "2026-02-01", status="REFUNDED", amount=50.0, product_id="P1"
        ),
        change("pending", "2026-01-01", product_id="P1"),
        change("unknown product", "2026-01-01", status="COMPLETED", product_id="P9"),
    ]
    expected = [
        (JAN_1, "S1", 2, 0, Decimal("184.00"), Decimal("25.00")),
        (date(2026, 2, 1), "S1", 0, 1, None, None),
    ]
    assert_rows(run("supplier_revenue", raw_orders=orders, products=PRODUCTS), expected)


def test_sql_models_accumulate_order_changes_across_runs(run):
    orders = [
        *[change("A", "2025-09-02", at("2025-09-30"), product_id="P0")] * 2,
        change("A", "2025-09-03", at("2025-10-01"), "COMPLETED", product_id="P1"),
        change("A", "2025-08-31T23:30", at("2026-01-01")),
        change("A", "2025-01-01", at("2026-01-01"), amount=0.0),
        change("B", "2025-08-01", at("2025-08-02"), product_id="P1"),
        change("C", "2025-08-01", at("2025-08-02"), "completed", product_id="P2"),
        change("D", "2025-08-01", at("2025-08-02")),
    ]
    expected = [
        ("S1", date(2025, 8, 1), 2, 5, 1, 48.5),
        (None, date(2025, 8, 1), 2, 2, 0, None),
    ]
    assert_rows(run("sql_models_run", raw_orders=orders, products=PRODUCTS), expected)


def test_reports_access_without_inherited_group_privilege(run):
    members = [
        ("ada", "team", "user"),
        ("team", "bi_analysts", "group"),
        ("bi_analysts", "team", "group"),
        ("eve", "data_engineers", "user"),
    ]
    statements = [
        *(
            statement(user, read_tables=["t"], written_table="w")
            for user in ("ada", "eve")
        ),
        statement(None, read_tables=["t", "t", None]),
        statement(None, "2026-01-02", read_tables=["t"]),
        statement("team", read_tables=["t"]),
        statement("Eve"),
    ]
    noon = at("2026-01-01T12:00")
    expected = [
        ("ada", "w", "MODIFY", 1, noon, noon),
        (None, "t", "SELECT", 2, noon, at("2026-01-02")),
        ("team", "t", "SELECT", 1, noon, noon),
    ]
    assert_rows(
        run("grant_compliance_audit", query_history=statements, group_members=members),
        expected,
    )
