"""Clustering metrics for a table's data files.

A filter on the clustering keys can skip files whose key range it does not match. The less the files' key ranges
overlap, the more effective data skipping is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column, union_with_label
from cupel.gold.tables import MODELS
from cupel.storage.table import PARTITION, Table
from cupel.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 2**20


def file_layout(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Return each non-empty data file's size, number of ``overlaps`` within its partition, and ``settled`` flag.

    A file is settled if it is at least half the target size and overlaps no other file that large. Only the key
    columns are read, and overlaps are counted with a sweep line over each file's min and max key, not pairwise.
    """
    keys, df = table.state().cluster_by, table.read()
    metadata = (
        F.col("_metadata")
        if table.is_loaded()
        else F.lit(None).cast("struct<file_path: string, file_size: bigint>")
    )
    key = F.struct(*map(column, keys)) if keys else metadata["file_path"]
    keys_df = df.select(
        metadata["file_path"].alias("file"),
        metadata["file_size"].alias("bytes"),
        key.alias("key"),
    )
    file_stats_df = keys_df.groupBy("file", "bytes").agg(
        F.count("*").alias("rows"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    partition = F.regexp_extract("file", f"/{PARTITION}=([^/]+)/[^/]+$", 1).alias(
        "partition"
    )
    endpoints_df = file_stats_df.select(
        "*", partition, F.posexplode(F.array("low", "high")).alias("is_high", "key")
    )
    is_large = F.col("bytes") * 2 >= target_file_bytes
    return (
        endpoints_df.withColumns(
            {"all": _overlap_count(F.lit(True)), "large": _overlap_count(is_large)}
        )
        .groupBy("partition", "file", "bytes", "rows")
        .agg(
            (F.sum("all") - 1).alias("overlaps"),
            (is_large & (F.sum("large") == 1)).alias("settled"),
        )
    )


def partition_layout(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Aggregate ``file_layout`` per partition, setting ``needs_rewrite`` if two or more files are not ``settled``."""
    unsettled_count = F.count_if(~F.col("settled"))
    return (
        file_layout(table, target_file_bytes)
        .groupBy("partition")
        .agg(
            F.count("*").alias("file_count"),
            *(F.sum(name).alias(name) for name in ("rows", "bytes", "overlaps")),
            F.max("overlaps").alias("max_overlaps"),
            unsettled_count.alias("unsettled_files"),
            (unsettled_count > 1).alias("needs_rewrite"),
        )
    )


def layout_summary(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Aggregate ``partition_layout`` into one row, setting ``needs_rewrite`` if any partition needs a rewrite."""
    return partition_layout(table, target_file_bytes).agg(
        F.lit(",".join(table.state().cluster_by)).alias("clustering_keys"),
        F.count("*").alias("partition_count"),
        F.zeroifnull(F.sum("file_count")).alias("file_count"),
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum("bytes")).alias("total_bytes"),
        (F.sum("overlaps") / F.sum("file_count")).alias("mean_overlaps"),
        F.max("max_overlaps").alias("max_overlaps"),
        F.zeroifnull(F.sum("unsettled_files")).alias("unsettled_files"),
        (F.count_if("needs_rewrite") > 0).alias("needs_rewrite"),
    )


def gold_layout(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the ``layout_summary`` of each gold table, used to select tables for nightly compaction."""
    summaries = {
        model.name: layout_summary(model.table(warehouse), target_file_bytes)
        for model in MODELS
    }
    return union_with_label("table_name", summaries)


def _overlap_count(condition: Column) -> Column:
    """Return an expression whose sum over a file's two endpoints counts the overlapping files matching ``condition``.

    The sum is the number of ranges opened by the file's max key minus the number closed by its min key. Files that
    share only a boundary key don't overlap, as when a hot key spans several files. Ties on a key are therefore ordered
    with range ends first, then single-key files one at a time, then range starts.
    """
    tiebreaker = (
        F.when(F.col("low") == F.col("high"), 1)
        .when(F.col("is_high") == 1, 0)
        .otherwise(2)
    )
    window = Window.partitionBy("partition").orderBy(
        "key", tiebreaker, "file", "is_high"
    )
    opened_count = F.count_if(condition & (F.col("is_high") == 0)).over(window)
    closed_count = F.count_if(condition & (F.col("is_high") == 1)).over(window)
    return F.when(F.col("is_high") == 1, opened_count).otherwise(-closed_count)
