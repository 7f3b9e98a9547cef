"""Synthetic landing files with injected data quality issues, for testing rules and for load tests at any scale.

Every value is a hash of the row number and a seed, so the output doesn't depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import timestamp

# Values sampled for synthetic rows. The last country intentionally fails the country rule.
COUNTRIES = ("US", "CA", "GB", "DE", "FR", "JP", "IN", "BR", "not_a_country")
STATUSES = ("PENDING", "SHIPPED", "COMPLETED", "CANCELLED", "REFUNDED")
CAMPAIGNS = ("cart_nudge", "friend_link", "thaw_days")
CATEGORIES = ("GARDEN", "KITCHEN", "TOYS", None)
FIRST_NAMES = ("Ansel", "Brisa", "Corin", "Dalia", "Eero", "Farah")
LAST_NAMES = ("Quill", "Rook", "Sorrel", "Thorne", "Umber", "Vale")

# Injection rate for each data quality issue.
MISSING_ORDER_ID_RATE = 0.02
INVALID_AMOUNT_RATE = 0.03
CAMPAIGN_RATE = 0.10
INVALID_EMAIL_RATE = 0.05

_MINUTES_PER_DAY = 1440
_ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class _RandomColumnGenerator:
    """Generates deterministic pseudorandom values, independent for each row and ``salt``."""

    seed: int

    def fraction(self, salt: str) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64("id", F.lit(self.seed), F.lit(salt)), 11)
            / 2**53
        )

    def chance(self, salt: str, probability: float) -> Column:
        return self.fraction(salt) < probability

    def whole(self, salt: str, low: int, high: int) -> Column:
        return (F.floor(self.fraction(salt) * (high - low + 1)) + low).cast("int")

    def pick(self, salt: str, values: Sequence[str | None]) -> Column:
        return F.get(F.lit(list(values)), self.whole(salt, 0, len(values) - 1))

    def key(self, prefix: str, digits: int) -> Column:
        return F.concat(
            F.lit(f"{prefix}_"),
            self.whole(prefix, 10 ** (digits - 1), 10**digits - 1).cast("string"),
        )

    def time_in_day_before(self, end_time: datetime) -> Column:
        return timestamp(end_time) - F.make_dt_interval(
            mins=self.whole("age", 0, _MINUTES_PER_DAY)
        )


def generate_customers(
    spark: SparkSession, num_rows: int, end_time: datetime, seed: int = 0
) -> DataFrame:
    """Generate customer changes for the 24 hours up to ``end_time``, with duplicate keys and emails missing ``@``."""
    rng = _RandomColumnGenerator(seed)
    first_name = rng.pick("first name", FIRST_NAMES)
    last_name = rng.pick("last name", LAST_NAMES)
    separator = F.when(rng.chance("broken email", INVALID_EMAIL_RATE), ".").otherwise(
        "@"
    )
    return spark.range(num_rows).select(
        rng.key("CUST", 5).alias("customer_id"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        F.lower(
            F.concat(
                first_name, F.lit("."), last_name, separator, F.lit("shop.example")
            )
        ).alias("email"),
        rng.time_in_day_before(end_time).alias("updated_at"),
    )


def generate_orders(
    spark: SparkSession, num_rows: int, end_time: datetime, seed: int = 0
) -> DataFrame:
    """Generate order changes for the 24 hours up to ``end_time``.

    Some rows have a null key, a negative amount or an undeclared field.
    """
    rng = _RandomColumnGenerator(seed)
    allow_negative = rng.chance("doubtful amount", INVALID_AMOUNT_RATE)
    cents = F.when(allow_negative, rng.whole("cents", -5_000, 150_000)).otherwise(
        rng.whole("cents", 500, 250_000)
    )
    return spark.range(num_rows).select(
        F.when(
            ~rng.chance("missing key", MISSING_ORDER_ID_RATE), rng.key("ORD", 6)
        ).alias("order_id"),
        rng.key("CUST", 5).alias("customer_id"),
        rng.key("PROD", 3).alias("product_id"),
        (cents / 100).alias("amount"),
        rng.pick("country", COUNTRIES).alias("country_code"),
        rng.pick("status", STATUSES).alias("order_status"),
        rng.time_in_day_before(end_time).alias("updated_at"),
        F.when(
            rng.chance("referred", CAMPAIGN_RATE), rng.pick("campaign", CAMPAIGNS)
        ).alias("referrer_campaign"),
    )


def generate_products(
    spark: SparkSession, end_time: datetime, seed: int = 0
) -> DataFrame:
    """Generate every product that synthetic orders can reference. Some have a null category."""
    rng = _RandomColumnGenerator(seed)
    return spark.range(100, 1000, numPartitions=1).select(
        F.format_string("PROD_%d", "id").alias("product_id"),
        F.format_string("Product %d", "id").alias("product_name"),
        rng.pick("category", CATEGORIES).alias("category"),
        (rng.whole("price", 500, 250_000) / 100)
        .cast("decimal(14,4)")
        .alias("list_price"),
        rng.key("SUPP", 2).alias("supplier_id"),
        rng.time_in_day_before(end_time).alias("updated_at"),
    )


def generate_landing_files(
    spark: SparkSession,
    landing_dir: str,
    num_customers: int,
    num_orders: int,
    end_time: datetime,
    seed: int = 0,
) -> None:
    """Append CSV files to ``customers`` and JSON Lines files to ``orders`` under the landing directory.

    The first call also writes a Parquet export of the products to ``products``.
    """
    generate_products(spark, end_time, seed).write.mode("ignore").parquet(
        f"{landing_dir}/products"
    )
    customers_df = generate_customers(spark, num_customers, end_time, seed)
    customers_df.write.mode("append").options(**_ISO_TIMESTAMP_OPTIONS).csv(
        f"{landing_dir}/customers", header=True
    )
    generate_orders(spark, num_orders, end_time, seed).write.mode("append").options(
        **_ISO_TIMESTAMP_OPTIONS
    ).json(f"{landing_dir}/orders")
