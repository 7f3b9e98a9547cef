"""Validate sketches against exact counts, and models against holdout data or an independent fit."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy
import pytest

from cupel.audit import queries as audit
from cupel.gold import queries as gold
from cupel.quality import profiling
from cupel.quality import queries as quality
from tests.support import assert_rows, at, export, make_df, minute, run_sql


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_active_customers_is_within_tolerance(spark, large_data_dir):
    customers_by_day = defaultdict(list)
    not_null = "customer_id IS NOT NULL AND updated_at IS NOT NULL"
    for day, customer in run_sql(
        f"SELECT updated_at::DATE, customer_id FROM raw_orders WHERE {not_null}",
        large_data_dir,
    ):
        customers_by_day[day].append(customer)

    def get_expected_counts(day):
        active_30d = {
            customer
            for offset in range(30)
            for customer in customers_by_day.get(day - timedelta(days=offset), ())
        }
        return (
            len(customers_by_day[day]),
            about(len(set(customers_by_day[day]))),
            about(len(active_30d)),
        )

    estimates = quality.approx_active_customers(spark, large_data_dir).collect()
    assert {row[0]: row[1:] for row in estimates} == {
        day: get_expected_counts(day) for day in customers_by_day
    }


def test_daily_sketches_estimate_distinct_count_over_date_range(spark):
    names_per_day = [["a", ""], ["a", "A", None], ["z"]]
    rows = [
        (name, minute(1440 * day))
        for day, names in enumerate(names_per_day)
        for name in names
    ]
    sketches_df = profiling.daily_sketches(
        make_df(spark, rows, "name string, at timestamp_ntz"), "name", "at"
    )
    assert (
        profiling.estimate_distinct_between(
            sketches_df, minute(0).date(), minute(1440).date()
        )
        == 3
    )
    assert (
        profiling.estimate_distinct_between(
            sketches_df, date(2000, 1, 1), date(2000, 1, 2)
        )
        == 0
    )


def test_approx_column_profile_matches_reference_sql(spark, large_data_dir):
    expected = {}
    for table in ("raw_orders", "raw_customers"):
        for column, data_type, *_ in run_sql(f"DESCRIBE {table}", large_data_dir):
            max_length_expr = (
                f"max(length({column}))" if data_type == "VARCHAR" else "NULL"
            )
            agg_exprs = f"count(*), count(*) - count({column}), {max_length_expr}, count(DISTINCT {column})"
            sql = f"SELECT date_trunc('month', ingestion_ts)::DATE, {agg_exprs} FROM {table} GROUP BY 1"
            for month, *exact_stats, distinct_count in run_sql(sql, large_data_dir):
                expected[table, month, column] = (*exact_stats, about(distinct_count))
    assert {
        row[:3]: row[3:]
        for row in quality.approx_column_profile(spark, large_data_dir).collect()
    } == expected


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(1)
    values = (
        ["a third"] * 20_000
        + [""] * 600
        + ["below half a percent"] * 299
        + [f"v{n}" for n in range(39_101)]
    )
    rng.shuffle(values)
    df = make_df(
        spark,
        [(value, None) for value in [*values, *[None] * 5000]],
        "key string, unused int",
    )
    hot_keys = {
        row["key_value"]: row
        for row in profiling.hot_keys(df, ["key", "unused"]).collect()
    }
    assert set(hot_keys) == {"a third", ""}
    for value, row in hot_keys.items():
        assert (row["estimated_rows"], row["total_rows"]) == (
            pytest.approx(Counter(values)[value], abs=60),
            60_000,
        )


def test_detects_guest_account_as_hot_key(spark, data_dir):
    assert ("customer_id", "CUST_10000") in {
        row[:2] for row in quality.approx_hot_keys(spark, data_dir).collect()
    }


def test_latency_quantiles_are_within_rank_error_bounds(spark, tmp_path):
    rng = random.Random(2)
    durations = {
        1: sorted(int(rng.lognormvariate(7, 2)) for _ in range(60_000)),
        2: [5],
        None: [1, 1, 9],
    }
    rows = [
        {
            "workspace_id": workspace,
            "start_time": minute(0),
            "total_duration_ms": duration,
        }
        for workspace, values in durations.items()
        for duration in [None, *rng.sample(values, len(values))]
    ]
    result = audit.approx_query_latency(
        spark, export(tmp_path, query_history=rows)
    ).collect()
    assert len(result) == len(durations)
    for _, workspace, count, *estimates, max_duration in result:
        values = durations[workspace]
        assert (count, max_duration) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert estimate in values[min_rank - 1 : max_rank]


def make_usage_row(sku, day, cost):
    cost_fields = {"usage_quantity": cost, "pricing": {"default_list_price": 1.0}}
    return {
        "sku_name": sku,
        "usage_date": day,
        "billing_origin_product": "PLATFORM",
        **cost_fields,
    }


def test_spend_forecast_matches_least_squares_fit(spark, tmp_path):
    rng = random.Random(3)
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(30 + 14)]
    costs = {
        "daily": {day: rng.uniform(-5, 50) for day in days[:30]},
        "once": {days[3]: 7.0},
        None: {day: rng.uniform(0, 9) for day in days[5:25:3]},
    }
    features = numpy.array(
        [[1, offset, day.weekday() >= 5] for offset, day in enumerate(days)], float
    )
    expected = []
    for sku, daily_costs in costs.items():
        weights = numpy.linalg.lstsq(
            features[:30], [daily_costs.get(day, 0) for day in days[:30]], rcond=None
        )[0]
        expected += [
            (sku, day, float(pred), float(weights[1]))
            for day, pred in zip(days[30:], features[30:] @ weights)
        ]
    rows = [
        make_usage_row(sku, day, cost)
        for sku, daily_costs in costs.items()
        for day, cost in daily_costs.items()
    ]
    export_dir = export(
        tmp_path, billing_usage=[*rows, make_usage_row("unpriced", days[-1], None)]
    )
    assert_rows(audit.spend_forecast(spark, export_dir), expected)


def test_spend_forecast_is_empty_with_under_two_weeks_of_history(spark, tmp_path):
    rows = [make_usage_row("sku", date(2026, 1, day), 1.0) for day in (1, 13)]
    assert audit.spend_forecast(spark, export(tmp_path, billing_usage=rows)).isEmpty()


def test_duration_model_outperforms_median_baseline_on_holdout_set(
    spark, large_data_dir
):
    sql = """
        SELECT median(execution_duration_ms) FROM query_history
        WHERE execution_duration_ms > 0 AND start_time < TIMESTAMP '2026-03-25'
          AND metrics.read_bytes_from_cache + metrics.read_bytes_from_cloud IS NOT NULL"""
    ((median,),) = run_sql(sql, large_data_dir)
    rows = audit.query_duration_model(spark, large_data_dir).collect()
    model_error = statistics.fmean(
        abs(math.log(actual / predicted)) for _, actual, predicted, _ in rows
    )
    assert model_error <= 0.6 * statistics.fmean(
        abs(math.log(actual / median)) for _, actual, _, _ in rows
    )
    assert all(
        is_slow == (actual > 5 * predicted) for _, actual, predicted, is_slow in rows
    )


@pytest.mark.parametrize("training_rows", [0, 1, 3])
def test_duration_model_handles_small_or_empty_training_set(
    spark, tmp_path, training_rows
):
    def make_query_row(start, duration, read_bytes):
        metrics = {
            "read_bytes_from_cache": read_bytes,
            "read_bytes_from_cloud": read_bytes,
        }
        return {
            "query_id": "q",
            "start_time": at(start),
            "execution_duration_ms": duration,
            "metrics": metrics,
        }

    holdout_rows = [
        make_query_row("2026-03-25", 501, read_bytes)
        for read_bytes in (-1, 0, 2**63 - 1, None)
    ]
    export_dir = export(
        tmp_path,
        query_history=[make_query_row("2026-03-01", 100, 0)] * training_rows
        + holdout_rows,
    )
    predictions_df = audit.query_duration_model(spark, export_dir).select(
        "predicted_ms", "unusually_slow"
    )
    assert_rows(predictions_df, [(100.0, True)] * (3 if training_rows else 0))


def test_refund_model_auc_and_calibration_on_holdout_set(spark, large_data_dir):
    scored_orders = gold.refund_risk_model(spark, large_data_dir).collect()
    mature_orders = [
        row for row in scored_orders if row["first_seen_at"] < at("2026-02-01")
    ]
    labels = numpy.array([row["refunded"] for row in mature_orders])
    scores = numpy.array([row["refund_probability"] for row in mature_orders])
    negative_scores = numpy.sort(scores[~labels])
    concordant_counts = (
        sum(
            numpy.searchsorted(negative_scores, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    assert concordant_counts.mean() / len(negative_scores) >= 0.72
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.04)


@pytest.mark.parametrize(
    "past_statuses", [[], ["REFUNDED"], ["REFUNDED", "COMPLETED", None]]
)
def test_refund_model_has_no_leakage_from_later_order_versions(
    spark, tmp_path, past_statuses
):
    def make_order_row(order_id, day, status, amount=5.0):
        return {
            "order_id": order_id,
            "updated_at": at(day),
            "order_status": status,
            "amount": amount,
        }

    training_rows = [
        make_order_row(f"old {status}", "2025-01-01", status)
        for status in past_statuses
    ]
    refund_row = make_order_row("B", "2025-11-02", "REFUNDED", 1e300)
    holdout_rows = [
        make_order_row("A", "2025-11-01", None),
        make_order_row("B", "2025-11-01", "x"),
        refund_row,
    ]
    scored_df = gold.refund_risk_model(
        spark, export(tmp_path, raw_orders=training_rows + holdout_rows)
    )
    not_refunded, refunded = sorted(scored_df.collect())
    assert (not_refunded["refunded"], refunded["refunded"]) == (False, True)
    assert 0 < not_refunded["refund_probability"] == refunded["refund_probability"] < 1
