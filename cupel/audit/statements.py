"""SQL statement performance reports, built from the query history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import percentage, percentage_of_total
from cupel.functions.text import statement_shape
from cupel.functions.times import day_of, timestamp

# Statements that exceed this duration are considered slow.
SLOW_THRESHOLD_MS = 5000
# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def get_slowest_statements(
    statements: DataFrame, as_of: datetime, lookback_days: int = 7, top_n: int = 100
) -> DataFrame:
    """Return the top slow statements since ``lookback_days`` before ``as_of``, with their engine and cache metrics."""
    is_recent = F.col("start_time") >= timestamp(as_of - timedelta(days=lookback_days))
    cache_bytes = F.col("metrics.read_bytes_from_cache")
    cloud_bytes = F.col("metrics.read_bytes_from_cloud")
    return (
        statements.filter(is_recent & (F.col("total_duration_ms") > SLOW_THRESHOLD_MS))
        .select(
            "query_id",
            "user_name",
            "statement_text",
            "total_duration_ms",
            "compilation_duration_ms",
            "execution_duration_ms",
            "metrics.native_cpu_time_ms",
            cache_bytes,
            cloud_bytes,
            percentage_of_total(cache_bytes, cloud_bytes).alias("cache_hit_ratio"),
        )
        .orderBy(F.desc("total_duration_ms"), "query_id")
        .limit(top_n)
    )


def compute_cache_efficiency(statements: DataFrame) -> DataFrame:
    """Compute the cache hit ratio and compilation overhead per cluster and day.

    Each ratio includes only the statements where both of its input metrics are non-null.
    """

    def sum_if_both_present(value_col: str, other_col: str) -> Column:
        return F.sum(F.when(F.col(other_col).isNotNull(), F.col(value_col)))

    cache_bytes = F.zeroifnull(
        sum_if_both_present(
            "metrics.read_bytes_from_cache", "metrics.read_bytes_from_cloud"
        )
    )
    cloud_bytes = F.zeroifnull(
        sum_if_both_present(
            "metrics.read_bytes_from_cloud", "metrics.read_bytes_from_cache"
        )
    )
    compilation_ms = sum_if_both_present("compilation_duration_ms", "total_duration_ms")
    total_ms = sum_if_both_present("total_duration_ms", "compilation_duration_ms")
    return statements.groupBy(
        day_of(F.col("start_time")).alias("query_date"), "cluster_id"
    ).agg(
        F.count("*").alias("statement_count"),
        cache_bytes.alias("cache_bytes"),
        cloud_bytes.alias("cloud_bytes"),
        percentage_of_total(cache_bytes, cloud_bytes).alias("cache_hit_ratio"),
        percentage(compilation_ms, total_ms).alias("compilation_percentage"),
    )


def get_costliest_query_patterns(statements: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top query patterns by total duration. Statements that differ only in literals share a pattern."""
    duration = F.col("total_duration_ms")
    return (
        statements.filter(F.col("statement_text").isNotNull() & duration.isNotNull())
        .groupBy(statement_shape(F.col("statement_text")).alias("statement_shape"))
        .agg(
            F.count("*").alias("statement_count"),
            F.count_if(duration > SLOW_THRESHOLD_MS).alias("slow_count"),
            F.sum(duration).alias("total_ms"),
            F.max(duration).alias("max_ms"),
            F.count_distinct("user_name").alias("user_count"),
        )
        .orderBy(F.desc("total_ms"), "statement_shape")
        .limit(top_n)
    )


def estimate_latency_quantiles(statements: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per workspace and day using bounded-size quantile sketches."""
    quantiles = F.percentile_approx(
        "total_duration_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
    )
    return (
        statements.filter(F.col("total_duration_ms").isNotNull())
        .groupBy(day_of(F.col("start_time")).alias("query_date"), "workspace_id")
        .agg(
            F.count("*").alias("statement_count"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
            ),
            F.max("total_duration_ms").alias("max_ms"),
        )
    )


def summarize_table_usage(statements: DataFrame) -> DataFrame:
    """Summarize read and write activity per table.

    Reads by statements that also write to the table are excluded. A table with no other reads is flagged ``unread``.
    """
    is_read = F.array_contains("read_tables", F.col("table_name"))
    is_write = F.col("written_table") == F.col("table_name")
    is_consumer_read = is_read & ~F.coalesce(is_write, F.lit(False))
    referenced_tables = F.array_union(
        F.coalesce("read_tables", F.array()), F.array("written_table")
    )
    return (
        statements.withColumn(
            "table_name", F.explode(F.array_compact(referenced_tables))
        )
        .groupBy("table_name")
        .agg(
            F.count_if(is_consumer_read).alias("read_count"),
            F.count_distinct(F.when(is_consumer_read, F.col("user_name"))).alias(
                "reader_count"
            ),
            F.max(F.when(is_consumer_read, F.col("start_time"))).alias("last_read_at"),
            F.count_if(is_write).alias("write_count"),
            F.zeroifnull(F.sum(F.when(is_write, F.col("total_duration_ms")))).alias(
                "write_ms"
            ),
            F.max(F.when(is_write, F.col("start_time"))).alias("last_written_at"),
        )
        .withColumn("unread", F.col("read_count") == 0)
    )


def count_reads_per_user(statements: DataFrame, table_name: str) -> DataFrame:
    """Count the statements that read ``table_name``, per user."""
    table_reads = statements.filter(F.array_contains("read_tables", table_name))
    return table_reads.groupBy("user_name").agg(F.count("*").alias("reads"))
