"""Atomic upserts, merges and deletes whose cost scales with the size of the change.

Only partitions that contain or receive a changed row are rewritten. Within them, only the changed keys go through
aggregations and windows. Unchanged rows are copied with an anti-join, which avoids a shuffle when the changed keys are
small enough to broadcast. Each file is sorted by the clustering keys, and nightly maintenance reclusters the files into
non-overlapping key ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cupel.functions.columns import column, quoted
from cupel.functions.times import epoch_micros, micros
from cupel.operators.joins import semi_join, anti_join
from cupel.session import measured
from cupel.storage.partitions import UNDATED
from cupel.storage.table import Batch, StagedWrite, Table


@dataclass(frozen=True)
class Match:
    """Existing ``rows`` matched for replacement, their ``partitions``, and a filter (``others``) for unmatched rows."""

    table: Table
    partitions: list[str]
    rows: DataFrame
    others: Callable[[DataFrame], DataFrame]

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Replace the matched rows with ``df``."""
        self.commit(StagedWrite(self.table).add_by_partition(df), batch)

    def commit(self, staged_write: StagedWrite, batch: Batch | None = None) -> None:
        """Replace the matched rows with the staged rows and commit."""
        affected_partitions = self.table.state().partitions.keys() & {
            *self.partitions,
            *staged_write.partitions(),
        }
        if affected_partitions:
            staged_write.add_unshuffled(
                self.others(self.table.read(affected_partitions))
            )
        staged_write.commit(affected_partitions, batch)


def match(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    search_partitions: Collection[str] | None = None,
) -> Match:
    """Find the existing rows whose keys appear in ``source_df``, which must be unique on ``keys``.

    ``condition`` is an extra join predicate and may reference other columns of ``source_df``. The lookup scans only the
    join columns in ``search_partitions`` (all by default), and is skipped if the keys include the partition column.
    """
    spec = table.state().partition_by
    lookup_df = (
        source_df
        if not spec or spec.column in keys
        else semi_join(table.read(search_partitions), source_df, keys, condition)
    )
    partitions = table.partitions_of(lookup_df)
    matched_df = semi_join(table.read(partitions), source_df, keys, condition)
    return Match(
        table,
        partitions,
        matched_df,
        lambda target_df: anti_join(target_df, source_df, keys, condition),
    )


def upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert rows, replacing existing rows with the same keys. ``df`` must be unique on ``keys``.

    The rows are staged first and their keys read back from the staged files, so ``df`` is computed only once.
    """
    staged_write = StagedWrite(table.define(df.schema))
    if table.is_loaded():
        match(
            table,
            staged_write.add_by_partition(df).read().select(*map(quoted, keys)),
            keys,
        ).commit(staged_write)
    else:
        staged_write.add(df).commit()


def merge_by_key(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Merge rows into a table that is unique on ``keys``. ``combine`` must reduce its input to one row per key."""
    if table.has_taken(batch):
        return
    if not table.is_loaded():
        StagedWrite(table).add(combine(df)).commit(batch=batch)
        return
    with measured(combine(df)) as updates_df:
        matched = match(table, updates_df.select(*map(quoted, keys)), keys)
        matched.replace(
            combine(matched.rows.unionByName(updates_df, allowMissingColumns=True)),
            batch,
        )


def delete_rows(table: Table, condition: Column) -> None:
    """Delete the rows for which ``condition`` is true."""
    matched_df = table.read().filter(condition)
    if not matched_df.isEmpty():
        matched = Match(
            table,
            table.partitions_of(matched_df),
            matched_df,
            lambda df: df.filter(~condition.eqNullSafe(True)),
        )
        matched.commit(StagedWrite(table))


def high_water_mark(
    table: Table, time_column: str, lookback: timedelta = timedelta(0)
) -> Column | None:
    """Return the maximum of ``time_column`` minus ``lookback`` as a literal, or None for a missing or empty table."""
    mark_sql = high_water_mark_sql(table, time_column, lookback)
    return F.expr(mark_sql) if mark_sql else None


def high_water_mark_sql(
    table: Table, time_column: str, lookback: timedelta = timedelta(0)
) -> str | None:
    """Return ``high_water_mark`` as SQL. If ``time_column`` is the partition column, scan only the latest partition."""
    state = table.state()
    max_time = F.max(column(time_column))
    partitions = None
    if not table.is_loaded():
        return None
    if (
        state.partition_by
        and state.partition_by.column == time_column
        and not state.partition_by.open_by
    ):
        partitions = sorted(state.partitions.keys() - {UNDATED})[-1:]
    if isinstance(state.schema[time_column].dataType, TimestampType):
        micros_expr = F.unix_micros(max_time)
        sql_template = "timestamp_micros({})"
    else:
        micros_expr = epoch_micros(max_time.cast("timestamp_ntz"))
        sql_template = "(TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * {})"
    [(max_micros,)] = table.read(partitions).agg(micros_expr).collect()
    return (
        None
        if max_micros is None
        else sql_template.format(max_micros - micros(lookback))
    )
