"""DataFrame transformations that build the star schema: two dimensions and the order fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import price
from cupel.operators.changes import latest_rows
from cupel.operators.joins import lookup

# Tax and net revenue as fractions of an order's gross amount, and the default for products without a category.
TAX_RATE = 0.08
NET_REVENUE_RATIO = 0.92
DEFAULT_CATEGORY = "GENERAL"


def build_customer_dimension(customers_df: DataFrame) -> DataFrame:
    """Build one cleaned row per customer from the latest version. The input may be full history or current rows."""
    versions_df = customers_df.select(
        "customer_id", "first_name", "last_name", "email", "updated_at"
    )
    return latest_rows(versions_df, ["customer_id"], "updated_at").select(
        "customer_id",
        "first_name",
        "last_name",
        F.upper(F.trim("first_name")).alias("upper_first_name"),
        F.upper(F.trim("last_name")).alias("upper_last_name"),
        F.col("email").alias("email_address"),
        F.col("updated_at").alias("last_updated_at"),
    )


def build_product_dimension(products_df: DataFrame) -> DataFrame:
    """Build the product dimension, trimming names, filling null categories and rounding prices to the cent."""
    return products_df.select(
        "product_id",
        F.trim("product_name").alias("product_name"),
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
        price(F.col("list_price")).alias("list_price"),
        "supplier_id",
        F.col("updated_at").alias("sync_timestamp"),
    )


def build_order_facts(
    orders_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per row of ``orders_df``, appending its ``extra`` columns.

    ``customers_df`` and ``products_df`` are the dimensions. Unmatched orders are kept, with null dimension attributes.
    """
    return with_product(
        with_customer_email(orders_df, customers_df), products_df
    ).select(
        "order_id",
        "customer_id",
        "product_id",
        F.col("amount").alias("gross_amount"),
        price(F.col("amount") * TAX_RATE).alias("estimated_tax"),
        net_revenue().alias("net_revenue"),
        "country_code",
        "order_status",
        F.col("updated_at").alias("order_date"),
        "customer_email",
        "baseline_price",
        *extra,
    )


def net_revenue() -> Column:
    """Return an order's ``amount`` net of tax, rounded to the cent."""
    return price(F.col("amount") * NET_REVENUE_RATIO)


def with_customer_email(df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add ``customer_email`` from the customer dimension."""
    emails_df = customers_df.select(
        "customer_id", F.col("email_address").alias("customer_email")
    )
    return lookup(df, emails_df, ["customer_id"])


def with_product(df: DataFrame, products_df: DataFrame, how: str = "left") -> DataFrame:
    """Add ``category`` and ``baseline_price`` from the product dimension."""
    attributes_df = products_df.select(
        "product_id", "category", F.col("list_price").alias("baseline_price")
    )
    return lookup(df, attributes_df, ["product_id"], how)
