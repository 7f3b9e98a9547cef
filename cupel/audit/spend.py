"""Platform cost reports: top spend, per-user cost allocation, spike detection and forecasting.

Every report first aggregates usage by day, so downstream rows are bounded by the number of days even for a hot cluster.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import create_empty_df
from cupel.functions.times import day_of
from cupel.operators.joins import lookup

# The billing_origin_product value for the platform's own usage.
PLATFORM_BILLING_PRODUCT = "PLATFORM"
MIN_HISTORY_DAYS = 14

_SATURDAY = 5
_FORECAST_SCHEMA = (
    "sku_name string, forecast_date date, forecast_usd double, daily_trend_usd double"
)


def get_top_spend(
    usage: DataFrame, as_of: date, lookback_days: int = 30, top_n: int = 50
) -> DataFrame:
    """Return the top (day, SKU, cluster) combinations by cost, starting ``lookback_days`` before ``as_of``."""
    group_cols = ("usage_date", "sku_name", "cluster_id")
    return (
        _get_platform_usage(usage)
        .filter(F.col("usage_date") >= as_of - timedelta(days=lookback_days))
        .groupBy(*group_cols)
        .agg(
            F.sum("usage_quantity").alias("total_units"),
            F.sum("cost_usd").alias("total_cost_usd"),
        )
        .orderBy(F.desc_nulls_last("total_cost_usd"), *group_cols)
        .limit(top_n)
    )


def detect_spend_spikes(
    usage: DataFrame,
    factor: float = 2.0,
    baseline_days: int = 14,
    min_baseline_days: int = 5,
) -> DataFrame:
    """Return the days when a cluster's spend on a SKU exceeded ``factor`` times its trailing daily average."""
    series_window = Window.partitionBy("sku_name", "cluster_id").orderBy(
        F.unix_date("usage_date")
    )
    baseline_window = series_window.rangeBetween(-baseline_days, -1)
    baseline = F.col("baseline_usd")
    return (
        _aggregate_daily_cost(usage, "sku_name", "cluster_id")
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "baseline_usd": F.avg("cost_usd").over(baseline_window),
            }
        )
        .filter(
            (F.col("baseline_days") >= min_baseline_days)
            & (baseline > 0)
            & (F.col("cost_usd") > factor * baseline)
        )
        .withColumn("spike_ratio", F.try_divide("cost_usd", baseline))
    )


def allocate_cost_per_user(usage: DataFrame, statements: DataFrame) -> DataFrame:
    """Allocate each cluster's daily cost to its users in proportion to execution time.

    Cost with no matching statements goes to one row per day with ``attributed`` false, so daily totals reconcile.
    """
    join_keys = ["usage_date", "cluster_id"]
    user_totals = (
        statements.filter(
            (F.col("execution_duration_ms") > 0) & F.col("cluster_id").isNotNull()
        )
        .groupBy(
            day_of(F.col("start_time")).alias("usage_date"), "cluster_id", "user_name"
        )
        .agg(
            F.count("*").alias("statements"),
            F.sum(F.col("execution_duration_ms").cast("double")).alias("user_ms"),
        )
    )
    cluster_totals = user_totals.groupBy(*join_keys).agg(
        F.sum("user_ms").alias("cluster_ms")
    )
    user_share = F.coalesce(F.col("user_ms") / F.col("cluster_ms"), F.lit(1.0))
    return (
        lookup(_aggregate_daily_cost(usage, "cluster_id"), cluster_totals, join_keys)
        .join(user_totals, join_keys, "left")
        .groupBy(
            "usage_date",
            F.col("cluster_ms").isNotNull().alias("attributed"),
            "user_name",
        )
        .agg(
            F.zeroifnull(F.sum("statements")).alias("statement_count"),
            F.sum(F.col("cost_usd") * user_share).alias("cost_usd"),
        )
    )


def forecast_daily_cost(usage: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast each SKU's daily cost using a least-squares linear trend with a weekend offset.

    The fit is two parallel lines, one through the weekday mean and one through the weekend mean. Zero-cost days
    contribute nothing to the sums, so a single aggregation fits all SKUs without filling in missing dates. Returns an
    empty DataFrame if there is less than two weeks of history.
    """
    daily_cost = _aggregate_daily_cost(usage, "sku_name")
    min_date, max_date = daily_cost.agg(
        F.min("usage_date"), F.max("usage_date")
    ).collect()[0]
    day_offsets = range((max_date - min_date).days + 1 if min_date else 0)
    if len(day_offsets) < MIN_HISTORY_DAYS:
        return create_empty_df(usage.sparkSession, StructType.fromDDL(_FORECAST_SCHEMA))

    weekends = {
        offset
        for offset in day_offsets
        if (min_date + timedelta(days=offset)).weekday() >= _SATURDAY
    }
    weekdays = set(day_offsets) - weekends
    weekend_mean = fmean(weekends)
    weekday_mean = fmean(weekdays)
    sum_squares = sum(
        (offset - (weekend_mean if offset in weekends else weekday_mean)) ** 2
        for offset in day_offsets
    )

    def is_weekend(date_col: str) -> Column:
        return F.weekday(date_col) >= _SATURDAY

    def center_day_offset(date_col: str) -> Column:
        return F.datediff(date_col, F.lit(min_date)) - F.when(
            is_weekend(date_col), weekend_mean
        ).otherwise(weekday_mean)

    cost = F.col("cost_usd")
    coefficients = daily_cost.groupBy("sku_name").agg(
        (
            F.sum(F.when(is_weekend("usage_date"), cost).otherwise(0)) / len(weekends)
        ).alias("weekend_level"),
        (
            F.sum(F.when(is_weekend("usage_date"), 0).otherwise(cost)) / len(weekdays)
        ).alias("weekday_level"),
        (F.sum(cost * center_day_offset("usage_date")) / sum_squares).alias(
            "daily_trend_usd"
        ),
    )
    forecast_dates = F.sequence(
        F.date_add(F.lit(max_date), 1), F.date_add(F.lit(max_date), horizon_days)
    )
    level = F.when(is_weekend("forecast_date"), F.col("weekend_level")).otherwise(
        F.col("weekday_level")
    )
    return coefficients.withColumn("forecast_date", F.explode(forecast_dates)).select(
        "sku_name",
        "forecast_date",
        (level + F.col("daily_trend_usd") * center_day_offset("forecast_date")).alias(
            "forecast_usd"
        ),
        "daily_trend_usd",
    )


def _get_platform_usage(usage: DataFrame) -> DataFrame:
    cost = F.col("usage_quantity") * F.col("pricing.default_list_price")
    return usage.filter(
        F.col("billing_origin_product") == PLATFORM_BILLING_PRODUCT
    ).select(
        "usage_date",
        "sku_name",
        "usage_metadata.cluster_id",
        "usage_quantity",
        cost.alias("cost_usd"),
    )


def _aggregate_daily_cost(usage: DataFrame, *group_cols: str) -> DataFrame:
    priced_usage = _get_platform_usage(usage).filter(F.col("cost_usd").isNotNull())
    return priced_usage.groupBy("usage_date", *group_cols).agg(
        F.sum("cost_usd").alias("cost_usd")
    )
