"""Detection of PII exposure in free-text columns and downstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.audit.egress import SUCCESS_STATUS_CODE, get_sharing_requests
from cupel.functions.text import count_email_addresses
from cupel.operators.graph import reachable


def count_leaked_emails(df: DataFrame, text_col: str, location_col: str) -> DataFrame:
    """Count the email addresses in ``text_col``, grouped by ``location_col``, without exposing the addresses."""
    return (
        df.filter(F.col(text_col).contains("@"))
        .select(
            F.col(location_col).alias("found_in"),
            count_email_addresses(F.col(text_col)).alias("addresses"),
        )
        .groupBy("found_in")
        .agg(
            F.count_if(F.col("addresses") > 0).alias("leaking_rows"),
            F.sum("addresses").alias("address_count"),
        )
        .filter(F.col("leaking_rows") > 0)
    )


def trace_downstream_exposure(
    statements: DataFrame, audit_log: DataFrame, table_name: str
) -> DataFrame:
    """List a table and all its downstream tables, with counts of successful reads by external recipients."""
    lineage_edges = statements.filter(F.col("written_table").isNotNull()).select(
        F.explode("read_tables").alias("source"), F.col("written_table").alias("target")
    )
    origin_df = statements.sparkSession.range(1, numPartitions=1).select(
        F.lit(table_name).alias("origin")
    )
    downstream_tables = reachable(lineage_edges, origin_df).select(
        F.col("node").alias("table_name"), "hops"
    )
    external_reads = (
        get_sharing_requests(audit_log)
        .filter(F.col("request_status") == SUCCESS_STATUS_CODE)
        .groupBy(F.col("shared_table").alias("table_name"))
        .agg(
            F.count("*").alias("outside_reads"),
            F.count_distinct("sharing_recipient").alias("recipient_count"),
        )
    )
    return downstream_tables.join(external_reads, "table_name", "left").fillna(0)
