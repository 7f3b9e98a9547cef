"""Access policies and exposure reports over a folder of exported datasets."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.audit.statements import count_reads_per_user
from cupel.functions.columns import union_with_label
from cupel.gold.queries import build_gold
from cupel.gold.tables import PROCESSED_AT
from cupel.governance import exposure
from cupel.governance.access import (
    resolve_effective_memberships,
    register_secure_views,
    read_as,
)
from cupel.governance.grants import MODIFY, SELECT, find_unauthorized_access
from cupel.governance.masks import Masking
from cupel.governance.retention import enforce_retention
from cupel.governance.sharing import publish_share, read_share
from cupel.plans import shop
from cupel.plans.run import import_rows
from cupel.plans.spec import TableSpec
from cupel.session import run_concurrently, new_shared_folder_path
from cupel.sources.datasets import EXPORTED_AT, read_dataset
from cupel.sources.records import with_rescued_fields
from cupel.storage.partitions import Partitioning
from cupel.storage.warehouse import Warehouse

# The example shop's salt is public. Production deployments must pass a secret salt.
EXAMPLE_MASKING = Masking(salt="ENTERPRISE_PII_SALT_98765")
ANALYSTS = "bi_analysts"

# Row filters on current orders by group, and example readers with their group memberships.
ORDER_POLICY = {
    "data_engineers": "true",
    "desk_americas": "country_code IN ('US', 'CA', 'BR')",
    "desk_europe": "country_code IN ('GB', 'DE', 'FR')",
}
EXAMPLE_READERS = {
    "europe": ["desk_europe"],
    "atlantic": ["desk_americas", "desk_europe"],
    "engineer": ["data_engineers", "desk_europe"],
    "visitor": [],
}

# Privileges granted to each group on all tables.
GRANTS = {"data_engineers": (SELECT, MODIFY), ANALYSTS: (SELECT,)}

# Free-text columns in tables not tagged as PII, each paired with the column that locates a finding.
FREE_TEXT_COLUMNS = {
    "raw_orders": ("referrer_campaign", "file_path"),
    "query_history": ("statement_text", "query_id"),
    "flow_event_log": ("message", "event_id"),
}


def masked_customers_view(
    spark: SparkSession, data_dir: str, masking: Masking = EXAMPLE_MASKING
) -> DataFrame:
    """Query the silver customer view as the privileged group (unmasked) and as analysts (hashed emails)."""
    warehouse = Warehouse.scratch(spark)
    import_rows(
        shop.CLEAN_CUSTOMERS, read_dataset(spark, data_dir, "raw_customers"), warehouse
    )

    def query_as_group(group: str) -> DataFrame:
        register_secure_views(warehouse, [group], masking)
        return spark.sql(
            "SELECT customer_id, first_name, last_name, email, updated_at FROM silver_clean_customers"
        )

    return union_with_label(
        "reader_group",
        {
            group: query_as_group(group)
            for group in (masking.privileged_group, ANALYSTS)
        },
    )


def mask_phone(
    spark: SparkSession,
    data_dir: str,
    groups: Collection[str] = (ANALYSTS,),
    masking: Masking = EXAMPLE_MASKING,
) -> DataFrame:
    """Return each rescued phone number as seen by the privileged group and, through the SQL mask, by ``groups``."""
    masking.register_functions(spark, groups)
    return (
        with_rescued_fields(read_dataset(spark, data_dir, "raw_customers"), "phone")
        .withColumn(
            "privileged_phone",
            masking.masked("phone", "phone", [masking.privileged_group]),
        )
        .selectExpr(
            "customer_id",
            "updated_at",
            "privileged_phone",
            "mask_phone(phone) AS masked_phone",
        )
    )


def tag_driven_masks(
    spark: SparkSession,
    data_dir: str,
    groups: Collection[str] = (ANALYSTS,),
    masking: Masking = EXAMPLE_MASKING,
) -> DataFrame:
    """Return bronze customers with the default masks enabled by the table's ``pii`` tag."""
    bronze_table = import_rows(
        shop.RAW_CUSTOMERS,
        read_dataset(spark, data_dir, "raw_customers"),
        Warehouse.scratch(spark),
    )
    return read_as(bronze_table, groups, masking)


def row_filtered_orders(
    spark: SparkSession,
    data_dir: str,
    policy: Mapping[str, str] = ORDER_POLICY,
    readers: Mapping[str, Collection[str]] = EXAMPLE_READERS,
) -> DataFrame:
    """Store current orders in one table and return the rows visible to each reader under a row policy."""
    orders_table = Warehouse.scratch(spark).table("silver.current_orders")
    orders_table.replace(
        shop.current_orders(read_dataset(spark, data_dir, "raw_orders"))
    )
    views = {
        name: read_as(orders_table, groups, EXAMPLE_MASKING, policy)
        for name, groups in readers.items()
    }
    return union_with_label("reader_name", views)


def gold_share_publish(
    spark: SparkSession, data_dir: str, masking: Masking = EXAMPLE_MASKING
) -> DataFrame:
    """Publish the order fact table to a share folder with hashed emails, then read it back as the recipient."""
    share_path = new_shared_folder_path(spark, "share")
    publish_share(
        build_gold(Warehouse.scratch(spark), data_dir),
        share_path,
        masking,
        withhold=[PROCESSED_AT],
    )
    return read_share(spark, share_path)


def bronze_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Enforce retention tags on stored copies of the bronze tables and report rows removed and kept per month."""
    warehouse = Warehouse.scratch(spark)
    bronze_specs = shop.SPEC.in_layer("bronze")

    def enforce_on_copy(spec: TableSpec) -> DataFrame:
        df = read_dataset(spark, data_dir, spec.name)
        table = warehouse.table(spec.full_name)
        table.define(
            df.schema,
            partition_by=Partitioning("ingestion_ts"),
            properties=spec.properties,
        ).replace(df)
        return enforce_retention(table, as_of)

    reports = run_concurrently(
        spark, *(partial(enforce_on_copy, spec) for spec in bronze_specs)
    )
    return union_with_label(
        "table_name", {spec.name: report for spec, report in zip(bronze_specs, reports)}
    )


def pii_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email addresses leaked into free-text columns, by location. The result contains no addresses."""
    findings = {
        name: union_with_label(
            "column_name",
            {
                text_col: exposure.count_leaked_emails(
                    read_dataset(spark, data_dir, name), text_col, location_col
                )
            },
        )
        for name, (text_col, location_col) in FREE_TEXT_COLUMNS.items()
    }
    return union_with_label("table_name", findings)


def pii_lineage_exposure(
    spark: SparkSession, data_dir: str, source_table: str = shop.RAW_CUSTOMERS.full_name
) -> DataFrame:
    """Return every table downstream of a PII table, with the number of reads by external recipients."""
    query_history_df = read_dataset(spark, data_dir, "query_history")
    audit_df = read_dataset(spark, data_dir, "access_audit")
    return exposure.trace_downstream_exposure(query_history_df, audit_df, source_table)


def effective_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's direct and nested group memberships, with their read count on the masked customer table."""
    read_counts_df = count_reads_per_user(
        read_dataset(spark, data_dir, "query_history"), shop.CLEAN_CUSTOMERS.full_name
    )
    memberships_df = resolve_effective_memberships(
        read_dataset(spark, data_dir, "group_members")
    )
    return memberships_df.join(
        read_counts_df.withColumnRenamed("reads", "customer_reads"), "user_name", "left"
    ).fillna(0)


def grant_compliance_audit(
    spark: SparkSession, data_dir: str, grants: Mapping[str, Collection[str]] = GRANTS
) -> DataFrame:
    """Report logged table reads and writes not covered by a grant to any of the user's groups."""
    query_history_df = read_dataset(spark, data_dir, "query_history")
    return find_unauthorized_access(
        query_history_df, read_dataset(spark, data_dir, "group_members"), grants
    )
