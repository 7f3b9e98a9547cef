"""The shop's spec, and functions that compute the contents of its silver tables directly from bronze rows.

Batch reports use these functions and the streaming jobs use the same flows, so both share one definition of the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cupel.operators.changes import latest_rows, version_history
from cupel.plans.spec import packaged_spec

SPEC = packaged_spec(__package__, "shop.toml")

RAW_ORDERS = SPEC.tables["raw_orders"]
RAW_CUSTOMERS = SPEC.tables["raw_customers"]
CLEAN_ORDERS = SPEC.tables["clean_orders"]
CLEAN_CUSTOMERS = SPEC.tables["clean_customers"]

ORDER_FILES = RAW_ORDERS.source
CUSTOMER_FILES = RAW_CUSTOMERS.source
ORDER_FLOW = CLEAN_ORDERS.flow
CUSTOMER_FLOW = CLEAN_CUSTOMERS.flow

# The declared columns come first in both tables. Deduplication breaks ties column by column, so later columns can't
# affect which of these values are kept and can be pruned.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "amount",
    "country_code",
    "order_status",
    "updated_at",
)
CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "updated_at")


def order_changes(raw_orders: DataFrame) -> DataFrame:
    """Return the order changes that have a key, a timestamp and a positive amount."""
    return ORDER_FLOW.accepted(raw_orders).select(*ORDER_COLUMNS)


def customer_changes(raw_customers: DataFrame) -> DataFrame:
    """Return the customer changes that have a key, a timestamp and an email containing ``@``."""
    return CUSTOMER_FLOW.accepted(raw_customers).select(*CUSTOMER_COLUMNS)


def current_orders(raw_orders: DataFrame, up_to: str = "order_status") -> DataFrame:
    """Return the latest record for each order, with ``updated_at`` and the columns up to and including ``up_to``."""
    columns = ORDER_COLUMNS[: ORDER_COLUMNS.index(up_to) + 1]
    return latest_rows(
        order_changes(raw_orders).select(*columns, "updated_at"),
        ["order_id"],
        "updated_at",
    )


def order_history(raw_orders: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each order, with ``start_at`` and ``end_at`` validity columns."""
    return version_history(order_changes(raw_orders), ["order_id"], "updated_at")
