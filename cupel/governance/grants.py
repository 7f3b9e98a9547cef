"""Auditing of logged table access against granted privileges."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.governance.access import resolve_effective_memberships

SELECT, MODIFY = "SELECT", "MODIFY"


def find_unauthorized_access(
    statements: DataFrame, members: DataFrame, grants: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count statements by user, table and required ``privilege`` where none of the user's groups has that privilege.

    ``grants`` maps a group to its privileges on all tables. Nested groups are resolved to any depth. A null or unknown
    user has no privileges. Statements are aggregated before the join, so a high-volume service account contributes
    only a few rows to it.
    """

    def build_requirement(table: Column, privilege: str) -> Column:
        return F.struct(table.alias("table_name"), F.lit(privilege).alias("privilege"))

    reads = F.transform(
        F.array_distinct(F.coalesce("read_tables", F.array())),
        lambda table: build_requirement(table, SELECT),
    )
    requirements = F.array_append(
        reads, build_requirement(F.col("written_table"), MODIFY)
    )
    required_privileges = (
        statements.select("user_name", "start_time", F.inline(requirements))
        .filter(F.col("table_name").isNotNull())
        .groupBy("user_name", "table_name", "privilege")
        .agg(
            F.count("*").alias("statement_count"),
            F.min("start_time").alias("first_seen_at"),
            F.max("start_time").alias("last_seen_at"),
        )
    )
    grant_pairs = [
        (group, privilege)
        for group, privileges in grants.items()
        for privilege in privileges
    ]
    group_grants = F.array(
        *(
            F.when(F.col("group_name") == group, privilege)
            for group, privilege in grant_pairs
        )
    )
    user_grants = resolve_effective_memberships(members).withColumn(
        "privilege", F.explode(group_grants.cast("array<string>"))
    )
    return required_privileges.join(
        user_grants, ["user_name", "privilege"], "left_anti"
    ).select(required_privileges.columns)
