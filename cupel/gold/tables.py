"""Star schema table definitions and full refresh logic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.functions.times import timestamp, utc_now
from cupel.gold.models import (
    build_customer_dimension,
    build_order_facts,
    build_product_dimension,
)
from cupel.plans import shop
from cupel.plans.spec import packaged_spec
from cupel.session import run_concurrently
from cupel.storage.partitions import Partitioning
from cupel.storage.table import Table
from cupel.storage.warehouse import Warehouse

STAR_SCHEMA_SPEC = packaged_spec(__package__, "star.toml")
PROCESSED_AT = "processed_at"


@dataclass(frozen=True)
class Model:
    """A star schema table whose storage settings are declared in ``star.toml``."""

    name: str
    key: str
    partition_by: Partitioning | None = None

    def table(self, warehouse: Warehouse) -> Table:
        """Return the model's table in the given warehouse."""
        return warehouse.table(STAR_SCHEMA_SPEC.tables[self.name].full_name)

    def define(self, warehouse: Warehouse, schema: StructType) -> Table:
        """Create the table if it doesn't exist and apply the declared settings. Existing settings take precedence."""
        table = self.table(warehouse)
        table_spec = STAR_SCHEMA_SPEC.tables[self.name]
        current_state = table.state()
        return table.define(
            current_state.schema if current_state.partitions else schema,
            cluster_by=current_state.cluster_by or table_spec.cluster_by,
            partition_by=self.partition_by,
            properties={**table_spec.properties, **current_state.properties},
        )

    def refresh(self, warehouse: Warehouse, df: DataFrame) -> Table:
        """Atomically overwrite the table. Readers see the previous version until the write completes."""
        table = self.define(warehouse, df.schema)
        table.replace(df)
        return table


DIM_CUSTOMERS = Model("dim_customers", key="customer_id")
DIM_PRODUCTS = Model("dim_products", key="product_id")
FCT_ORDERS = Model(
    "fct_orders", key="order_id", partition_by=Partitioning("order_date")
)
MODELS = (DIM_CUSTOMERS, DIM_PRODUCTS, FCT_ORDERS)


def refresh_dimensions(
    warehouse: Warehouse, customers: DataFrame, products: DataFrame
) -> None:
    """Rebuild both dimensions from valid customer rows and the external product table."""
    run_concurrently(
        warehouse.spark,
        lambda: DIM_CUSTOMERS.refresh(warehouse, build_customer_dimension(customers)),
        lambda: DIM_PRODUCTS.refresh(warehouse, build_product_dimension(products)),
    )


def build_fact_rows(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Build fact rows by joining current orders to the stored dimensions and adding a ``processed_at`` timestamp."""
    facts = build_order_facts(
        orders,
        DIM_CUSTOMERS.table(warehouse).read(),
        DIM_PRODUCTS.table(warehouse).read(),
    )
    return facts.withColumn(PROCESSED_AT, timestamp(utc_now()))


def refresh_facts(warehouse: Warehouse, orders: DataFrame) -> Table:
    """Rebuild the fact table from current orders. The dimensions must be built first."""
    return FCT_ORDERS.refresh(warehouse, build_fact_rows(warehouse, orders))


def rebuild_from_bronze(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    products: DataFrame,
) -> Table:
    """Rebuild the gold tables directly from bronze rows, applying the silver rules, and return the fact table."""
    refresh_dimensions(warehouse, shop.customer_changes(raw_customers), products)
    return refresh_facts(warehouse, shop.current_orders(raw_orders))
