"""Revenue reports built from current orders and the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.numbers import to_balance
from cupel.functions.times import month_of
from cupel.gold.models import net_revenue, with_product


def build_revenue_rollup(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Roll up orders and revenue by status, month and category. ``group_level`` counts a row's grouping columns.

    Subtotals are computed from a pre-aggregate at the finest grain, so each order is aggregated once, not per level.
    """
    group_columns = ["order_status", "order_month", "category"]
    preaggregated_df = (
        with_product(orders_df, products_df)
        .withColumn("order_month", month_of(F.col("updated_at")))
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("orders"),
            F.sum("amount").alias("gross"),
            F.sum(net_revenue()).alias("net"),
        )
    )
    return (
        preaggregated_df.rollup(*group_columns)
        .agg(
            (len(group_columns) - F.bit_count(F.grouping_id())).alias("group_level"),
            F.sum("orders").alias("order_count"),
            F.sum("gross").alias("gross_amount"),
            to_balance(F.sum("net")).alias("net_revenue"),
        )
        .select(
            "group_level", *group_columns, "order_count", "gross_amount", "net_revenue"
        )
    )


def compute_customer_metrics(
    orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Compute order counts, spend, distinct products and first and last order dates per customer.

    Customers without orders are included.
    """
    customer_product_df = orders_df.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("order_status") == "REFUNDED").alias("refunds"),
        F.sum("amount").alias("gross"),
        F.min("updated_at").alias("first"),
        F.max("updated_at").alias("last"),
    )
    metrics_df = customer_product_df.groupBy("customer_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("refunds").alias("refunded_orders"),
        F.count("product_id").alias("distinct_products"),
        F.sum("gross").alias("gross_amount"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
    )
    return (
        customers_df.select("customer_id")
        .distinct()
        .join(metrics_df, "customer_id", "left")
        .fillna(0)
    )


def get_top_products(
    orders_df: DataFrame, products_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products per category by net revenue from completed orders, breaking ties by lowest ID."""
    sales_df = (
        orders_df.filter(F.col("order_status") == "COMPLETED")
        .select("product_id", net_revenue().alias("net"))
        .groupBy("product_id")
        .agg(
            F.count("net").alias("order_count"),
            to_balance(F.sum("net")).alias("net_revenue"),
        )
        .filter(F.col("order_count") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("net_revenue"), "product_id")
    )
    return (
        with_product(sales_df, products_df, "inner")
        .select(
            "category",
            rank.alias("category_rank"),
            "product_id",
            "order_count",
            "net_revenue",
        )
        .filter(F.col("category_rank") <= top_n)
    )
