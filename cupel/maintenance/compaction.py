"""Compaction of small or poorly clustered files, and tracking of unused files."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import checksum, union_with_label
from cupel.functions.times import timestamp, utc_now
from cupel.gold.tables import MODELS, Model
from cupel.maintenance.layout import TARGET_FILE_BYTES, partition_layout
from cupel.session import run_concurrently
from cupel.storage.table import StagedWrite, Table
from cupel.storage.warehouse import Warehouse

# How long a superseded file stays available to readers that started before it was replaced.
DEFAULT_RETENTION = timedelta(hours=168)
UNUSED_FILES = "unused_files"


class RewriteMismatchError(RuntimeError):
    """Raised when rewritten files do not contain the same rows as the original files."""


@dataclass(frozen=True)
class MaintenanceResult:
    """A table's file counts before and after a maintenance run."""

    files_before: int
    files_after: int


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite only the partitions that need compaction into fewer files, sorted by the clustering keys.

    The rewrite is committed only after verifying that the new files contain the same rows as the old ones. Append-only
    tables are skipped, because a lagging stream would miss the old files or reprocess the new ones.
    """
    if table.is_append_only():
        return
    to_rewrite = (
        partition_layout(table, target_file_bytes).filter("needs_rewrite").collect()
    )
    target_counts = {
        row["partition"]: min(
            row["file_count"], math.ceil(row["bytes"] / target_file_bytes)
        )
        for row in to_rewrite
    }
    if not target_counts:
        return
    staged_write = StagedWrite(table)
    partition_by = table.state().partition_by
    if single_file_partitions := [
        name for name, count in target_counts.items() if count == 1
    ]:
        df = table.read(single_file_partitions)
        staged_write.add_unshuffled(
            df.repartition(
                len(single_file_partitions),
                *([partition_by.name(df)] if partition_by else []),
            )
        )
    for name in target_counts.keys() - single_file_partitions:
        staged_write.add(table.read([name]), target_counts[name])
    old_fingerprint = _fingerprint(table.read(target_counts))
    new_fingerprint = _fingerprint(staged_write.read())
    before, after = run_concurrently(
        table.spark, old_fingerprint.collect, new_fingerprint.collect
    )
    if before != after:
        raise RewriteMismatchError(
            f"Compacting {table.path} would change its rows; it was left as it is"
        )
    staged_write.commit(target_counts)


def list_unused_files(
    table: Table, now: datetime, retain: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Record data files with no live rows in the ``unused_files`` side table, with the time each was first listed.

    These are superseded files, orphan files from aborted jobs, and appended files whose rows have all expired. A file
    is marked ``disposable`` once it has been listed for ``retain``. Deletion is left to the storage administrator, so
    that no job in this library can destroy data.
    """
    used_df = table.files()
    if table.state().keep_from:
        used_df = table.read().selectExpr("_metadata.file_path AS path").distinct()
    unused_df = table.files(live=False).join(used_df, "path", "left_anti")
    side_table = table.side(UNUSED_FILES)
    since = timestamp(now)
    if side_table.exists():
        unused_df = unused_df.join(
            side_table.read().select("path", "unused_since"), "path", "left"
        )
        since = F.coalesce("unused_since", since)
    side_table.replace(
        unused_df.withColumns(
            {"unused_since": since, "disposable": since <= timestamp(now - retain)}
        )
    )
    return side_table.read()


def maintain(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retain: timedelta = DEFAULT_RETENTION,
) -> MaintenanceResult:
    """Compact a table and refresh its list of unused files."""
    files_before_df = table.files()
    compact(table, target_file_bytes)
    actions = (
        files_before_df.count,
        table.files().count,
        partial(list_unused_files, table, utc_now(), retain),
    )
    files_before, files_after, _ = run_concurrently(table.spark, *actions)
    return MaintenanceResult(files_before, files_after)


def maintain_all(
    warehouse: Warehouse,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retain: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Run maintenance on every warehouse table, including logs and rejects, and return file counts per table."""

    def maintain_table(name: str, table: Table) -> tuple:
        result = maintain(table, target_file_bytes, retain)
        disposable_df = table.side(UNUSED_FILES).read().filter("disposable")
        return name, result.files_before, result.files_after, disposable_df.count()

    tables = [
        (name, table)
        for name, table in warehouse.tables().items()
        if not name.endswith(UNUSED_FILES)
    ]
    return warehouse.spark.createDataFrame(
        run_concurrently(
            warehouse.spark, *(partial(maintain_table, *entry) for entry in tables)
        ),
        "table_name string, files_before bigint, files_after bigint, disposable_files bigint",
    )


def maintain_gold(
    warehouse: Warehouse,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retain: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Run maintenance on the three gold tables and return the resulting row, key and file statistics for each."""

    def maintain_model(model: Model) -> DataFrame:
        table = model.table(warehouse)
        result = maintain(table, target_file_bytes, retain)
        return table.read().agg(
            F.count("*").alias("row_count"),
            F.count_distinct(model.key).alias("key_count"),
            F.min(model.key).alias("min_key"),
            F.max(model.key).alias("max_key"),
            F.lit(result.files_before).cast("bigint").alias("files_before"),
            F.lit(result.files_after).cast("bigint").alias("files_after"),
        )

    reports = run_concurrently(
        warehouse.spark, *(partial(maintain_model, model) for model in MODELS)
    )
    return union_with_label(
        "table_name", {model.name: report for model, report in zip(MODELS, reports)}
    )


def _fingerprint(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*"), checksum(df.schema))
