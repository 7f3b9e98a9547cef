"""Customer enrichment and identity resolution based on the full change history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.graph import connected_components
from cupel.operators.joins import lookup
from cupel.session import materialize
from cupel.sources.records import RESCUED_DATA, with_rescued_fields
from cupel.storage.table import Table

MIN_PHONE_DIGITS = 7


def promote_rescued_fields(
    table: Table, changes_df: DataFrame, fields: Mapping[str, str]
) -> None:
    """Promote rescued fields to columns of the customer table, using the latest non-null values in ``changes_df``.

    ``fields`` maps each field to the column that stores its value's timestamp. A newer change without the field doesn't
    overwrite an older value. Rerunning, e.g. after merging new changes, refreshes the same columns.
    """

    def get_latest_non_null(name: str, ts_column: str) -> Column:
        return F.max(
            F.when(
                F.col(name).isNotNull(),
                F.struct(F.col("updated_at").alias(ts_column), name),
            )
        )

    promoted_df = (
        with_rescued_fields(changes_df.filter(F.col(RESCUED_DATA).isNotNull()), *fields)
        .groupBy("customer_id")
        .agg(
            *(
                get_latest_non_null(name, ts_column).alias(name)
                for name, ts_column in fields.items()
            )
        )
        .select(
            "customer_id",
            *(
                f"{name}.{subfield}"
                for name, ts_column in fields.items()
                for subfield in (name, ts_column)
            ),
        )
    )
    table.replace(
        table.read()
        .drop(*fields, *fields.values())
        .join(promoted_df, "customer_id", "left")
    )


def build_identity_clusters(changes_df: DataFrame) -> DataFrame:
    """Cluster accounts that have ever shared an email or phone number, directly or transitively.

    The cluster ID is its minimum ``customer_id``. Accounts that share a contact are linked to their minimum ID rather
    than pairwise, so a placeholder address shared by millions produces only one edge per account.
    """
    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    email_key = F.concat(F.lit("email:"), F.lower(F.trim("email")))
    phone_key = F.when(
        F.length(phone_digits) >= MIN_PHONE_DIGITS,
        F.concat(F.lit("phone:"), phone_digits),
    )
    contacts_df = with_rescued_fields(changes_df, "phone").select(
        "customer_id", F.explode(F.array(email_key, phone_key)).alias("contact")
    )
    contacts_df = materialize(contacts_df.dropna().distinct(), "contacts")
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(F.min("customer_id").alias("target"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges_df = lookup(contacts_df, shared_contacts_df, ["contact"], "inner").select(
        F.col("customer_id").alias("source"), "target"
    )
    non_root_df = connected_components(edges_df).toDF("customer_id", "cluster_id")
    cluster_sizes_df = non_root_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    accounts_df = (
        changes_df.select("customer_id")
        .distinct()
        .join(non_root_df, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
    )
    return lookup(accounts_df, cluster_sizes_df, ["cluster_id"]).fillna(
        1, subset="cluster_size"
    )
