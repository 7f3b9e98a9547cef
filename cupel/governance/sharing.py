"""Share tables with external recipients as full snapshots or change feeds."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import checksum, column
from cupel.functions.times import day_of, utc_now
from cupel.governance.access import read_as
from cupel.governance.masks import Masking
from cupel.operators.changes import diff_snapshots
from cupel.storage import merge
from cupel.storage.folder import Folder
from cupel.storage.table import Table

# Pointer file in a share. Its single line is the folder name of the current snapshot.
CURRENT = "CURRENT"


def publish_share(
    table: Table,
    share_path: str,
    masking: Masking,
    groups: Collection[str] = (),
    row_policy: Mapping[str, str] | None = None,
    withhold: Collection[str] = (),
) -> None:
    """Publish a table to ``share_path`` under the access policies for ``groups``, dropping the ``withhold`` columns.

    Each snapshot is masked and then written to its own plain Parquet folder. ``CURRENT`` is updated only after the
    write completes, so recipients never see a partial snapshot. They do not need this library to read it.
    """
    folder = Folder(table.spark, share_path)
    snapshot_name = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    read_as(table, groups, masking, row_policy).drop(*withhold).write.parquet(
        f"{folder.path}/{snapshot_name}"
    )
    folder.write(CURRENT, f"{snapshot_name}\n".encode())


def read_share(spark: SparkSession, share_path: str) -> DataFrame:
    """Read a share's current snapshot as a recipient would, using only the text and Parquet readers."""
    [(snapshot_name,)] = spark.read.text(f"{share_path}/{CURRENT}").collect()
    return spark.read.parquet(f"{share_path}/{snapshot_name}")


def publish_change_feed(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], feed: Table
) -> None:
    """Overwrite ``feed`` with the row-level changes that update a replica from ``old_df`` to ``new_df``."""
    feed.replace(diff_snapshots(old_df, new_df, keys))


def apply_change_feed(
    changes_df: DataFrame, keys: Sequence[str], replica: Table
) -> None:
    """Apply a change feed to a replica. The operation is atomic and idempotent."""
    change_type = F.col("change_type")
    changed_keys_df = changes_df.filter(change_type != "update_before").select(*keys)
    upserts_df = changes_df.filter(change_type.isin("insert", "update_after")).drop(
        "change_type"
    )
    merge.match(replica, changed_keys_df, keys).replace(upserts_df)


def detect_replica_drift(
    source_df: DataFrame, replica_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return source and replica row counts and an ``in_sync`` flag for each ``day`` of ``timestamp_col``.

    Each side is aggregated to a daily count and checksum over the source columns, which avoids a row-level join.
    """

    def summarize_by_day(df: DataFrame, prefix: str) -> DataFrame:
        by_day = df.groupBy(day_of(column(timestamp_col)).alias(f"{prefix}_day"))
        return by_day.agg(
            F.count("*").alias(f"{prefix}_rows"),
            checksum(source_df.schema).alias(f"{prefix}_sum"),
        )

    return (
        summarize_by_day(source_df, "source")
        .join(
            summarize_by_day(replica_df, "replica"),
            F.col("source_day").eqNullSafe(F.col("replica_day")),
            "full",
        )
        .select(
            F.coalesce("source_day", "replica_day").alias("day"),
            F.zeroifnull("source_rows").alias("source_rows"),
            F.zeroifnull("replica_rows").alias("replica_rows"),
            F.col("source_sum").eqNullSafe(F.col("replica_sum")).alias("in_sync"),
        )
    )
