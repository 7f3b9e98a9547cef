"""Access control for table reads: group membership, row filters and column masks.

Tables are stored once, unfiltered and unmasked. These functions are the entry point for a service that runs queries
on behalf of its users; anyone with direct access to a table's files can bypass them.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_of
from cupel.governance.masks import Masking
from cupel.governance.tags import get_column_masks, has_read_access, get_row_policy
from cupel.operators.graph import reachable
from cupel.storage.table import Table
from cupel.storage.warehouse import Warehouse

_FORBIDDEN_CALL_PATTERN = re.compile(
    r"\b(?:reflect|try_reflect|java_method|identifier)\b", re.IGNORECASE
)
# Matches script transformations and catalog tables in an analyzed query plan.
_FORBIDDEN_PLAN_NODE_PATTERN = re.compile(
    r"[+:]- (?:ScriptTransformation|RelationV2|SubqueryAlias spark_catalog\.)"
)


def read_as(
    table: Table,
    groups: Collection[str],
    masking: Masking,
    row_policy: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table as a user in ``groups``, applying the table's current column masks and row filters.

    ``row_policy`` is applied as an additional filter. Raises ``PermissionError`` if the user lacks read access.
    """
    df = table.read()
    properties = table.state().properties
    if not has_read_access(properties, groups):
        raise PermissionError(
            f"None of the groups {sorted(groups)} may read {table.path}"
        )
    for policy in (get_row_policy(properties), row_policy):
        if policy is not None:
            df = apply_row_policy(df, policy, groups)
    return masking.apply(df, get_column_masks(properties, df.columns), groups)


def register_secure_views(
    warehouse: Warehouse, groups: Collection[str], masking: Masking
) -> None:
    """Register the mask functions and a temporary view of each table, backed by ``read_as``, for a single user.

    The view of ``gold.fct_orders`` is named ``gold_fct_orders``. Tables that the user can't read have no view.
    Call this again to pick up newer table versions. Run user-supplied SQL through ``query_as`` instead.
    """
    masking.register_functions(warehouse.spark, groups)
    for name, table in warehouse.tables().items():
        view_name = name.replace(".", "_")
        if has_read_access(table.state().properties, groups):
            read_as(table, groups, masking).createOrReplaceTempView(view_name)
        else:
            warehouse.spark.catalog.dropTempView(view_name)


def query_as(
    warehouse: Warehouse, query: str, groups: Collection[str], masking: Masking
) -> DataFrame:
    """Run a user's SQL query against their secure views in an isolated session.

    Raises ``PermissionError`` for anything else, including commands, which could leak the salt, and queries that
    bypass the views to access files, catalog tables, scripts or Java methods.
    """
    session = warehouse.spark.newSession()
    for conf_key in ("spark.sql.runSQLOnFiles", "spark.sql.variable.substitute"):
        session.conf.set(conf_key, "false")
    register_secure_views(Warehouse(session, warehouse.root), groups, masking)
    if _FORBIDDEN_CALL_PATTERN.search(query):
        raise PermissionError(
            "A reader's query can't call Java methods or build names from text"
        )
    try:
        # Wrap the statement in a subquery so that commands fail to parse.
        df = session.sql(f"SELECT * FROM ({query.rstrip().removesuffix(';')}\n)")
    except AnalysisException as error:
        # Report only the message: the full exception includes the query plan, which would leak the salt.
        raise PermissionError(
            f"Not a valid query over the reader's views: {error.getMessage()}"
        ) from None
    if _FORBIDDEN_PLAN_NODE_PATTERN.search(
        df._jdf.queryExecution().analyzed().toString()
    ):
        raise PermissionError("A reader's query can read only the reader's views")
    return df


def apply_row_policy(
    df: DataFrame, policy: Mapping[str, str], groups: Collection[str]
) -> DataFrame:
    """Return rows visible to any of ``groups``. ``policy`` maps groups to SQL predicates; other groups see no rows."""
    return df.filter(
        any_of(
            F.expr(condition)
            for group, condition in policy.items()
            if group in set(groups)
        )
    )


def resolve_effective_memberships(members: DataFrame) -> DataFrame:
    """Return each user's direct and transitive group memberships, with the shortest path length in ``hops``.

    The graph traversal covers only groups, which are far fewer than users. Cycles are handled safely.
    """
    group_edges = members.filter(F.col("member_type") == "group").select(
        F.col("member_name").alias("source"), F.col("group_name").alias("target")
    )
    direct_memberships = members.filter(F.col("member_type") == "user").select(
        F.col("member_name").alias("user_name"), F.col("group_name").alias("origin")
    )
    return (
        direct_memberships.join(reachable(group_edges, direct_memberships), "origin")
        .groupBy("user_name", F.col("node").alias("group_name"))
        .agg((F.min("hops") + 1).alias("hops"))
    )
