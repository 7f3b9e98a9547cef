"""Change data capture (CDC): latest row per key, version history and row-level diffs.

Ties on key and sequence value are broken by taking the greatest row, comparing columns in order with nulls lowest.
All results are independent of arrival order and duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cupel.functions.columns import column, to_comparable_sql, holds_map, quoted
from cupel.operators.ordered import Timeline, apply_over_timelines

START_AT = "start_at"
END_AT = "end_at"


@dataclass(frozen=True)
class ChangeCapture:
    """Merges a change feed into the latest row per key (SCD type 1), or every version with ``keep_history`` (type 2).

    ``validity`` names the two columns added to a type 2 table for the start and end of each version.
    """

    keys: tuple[str, ...]
    sequence_by: str
    keep_history: bool = False
    except_columns: tuple[str, ...] = ()
    validity: tuple[str, str] = (START_AT, END_AT)

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Build the target table from a complete change feed. Keys and sequence values must not be null."""
        changes_df = changes_df.drop(*self.except_columns)
        if self.keep_history:
            return version_history(
                changes_df, self.keys, self.sequence_by, self.validity
            )
        return latest_rows(changes_df, self.keys, self.sequence_by)

    def merge(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge new changes into a subset of the target table's rows and return the result.

        ``target_df`` must include the row for each changed key or, for SCD type 2, all its versions that had not ended
        by its earliest change. Other target rows pass through unchanged, so no join is needed to filter them out.
        """
        combined_df = target_df.unionByName(
            changes_df.drop(*self.except_columns), allowMissingColumns=True
        )
        if not self.keep_history:
            return self.apply(combined_df)
        # A stored version's successor may not be in the input, so keep its stored end unless a change comes earlier.
        start_col, end_col = self.validity
        history_df = self.apply(
            combined_df.withColumn("_stored_end", column(end_col)).drop(
                start_col, end_col
            )
        )
        return history_df.withColumn(
            end_col, F.least(column(end_col), "_stored_end")
        ).drop("_stored_end")

    def current(self, df: DataFrame) -> DataFrame:
        """Return the target table's current row for each key. For SCD type 2, this is the version with a null end."""
        return (
            df.filter(column(self.validity[1]).isNull()).drop(*self.validity)
            if self.keep_history
            else df
        )

    def schema(self, feed_schema: StructType) -> StructType:
        """Return the output schema of ``apply`` for the given change feed schema."""
        fields = [
            field for field in feed_schema if field.name not in self.except_columns
        ]
        validity_cols = self.validity if self.keep_history else ()
        return StructType(
            [
                *fields,
                *(
                    StructField(name, feed_schema[self.sequence_by].dataType)
                    for name in validity_cols
                ),
            ]
        )


def latest_rows(
    changes_df: DataFrame, keys: Sequence[str], sequence_by: str
) -> DataFrame:
    """Return the row with the highest sequence value for each key."""
    return max_row_per_key(changes_df, keys, first=[sequence_by])


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """Return the greatest row for each key, comparing the columns in ``first`` before the others.

    Partial aggregation reduces each task's rows to one per key before the shuffle, regardless of key skew.
    """
    order_cols = [*first, *(name for name in df.columns if name not in (*keys, *first))]
    if not order_cols:
        return df.distinct()
    row_struct = F.struct(*map(quoted, order_cols))
    fields = [df.schema[name] for name in order_cols]
    if any(map(holds_map, fields)):
        max_row = F.max_by(
            row_struct,
            F.struct(*(F.expr(to_comparable_sql(field)) for field in fields)),
        )
    else:
        max_row = F.max(row_struct)
    return (
        df.groupBy(*map(quoted, keys))
        .agg(max_row.alias("_winner"))
        .select(
            *(
                quoted(name) if name in keys else f"_winner.{quoted(name)}"
                for name in df.columns
            )
        )
    )


def version_history(
    changes_df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    validity: tuple[str, str] = (START_AT, END_AT),
) -> DataFrame:
    """Return one version per key and sequence value, with its ``validity`` interval. The latest has a null end."""
    start_col, end_col = validity

    def close_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        versions_df = max_row_per_key(df, [*keys, sequence_by]).withColumn(
            start_col, column(sequence_by)
        )
        return timeline.with_next(versions_df, {end_col: column(sequence_by)})

    return apply_over_timelines(changes_df, keys, sequence_by, close_versions)


def drop_unchanged_versions(
    versions_df: DataFrame, timeline: Timeline, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first version and those that differ from the previous version in any of ``tracked_cols``."""
    tracked_values = F.struct(*map(quoted, tracked_cols))
    has_changed = ~tracked_values.eqNullSafe(F.col("_before"))
    return timeline.with_previous(
        versions_df, {"_before": tracked_values}, keep=has_changed
    ).drop("_before")


def tracked_history(
    changes_df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build a history with a new version only when one of ``tracked_cols`` changes. ``version_no`` starts at 1."""

    def number_versions(df: DataFrame, timeline: Timeline) -> DataFrame:
        versions_df = max_row_per_key(df, [*keys, sequence_by]).select(
            *map(quoted, [*keys, *tracked_cols, sequence_by])
        )
        numbered_df = timeline.with_running_count(
            drop_unchanged_versions(versions_df, timeline, tracked_cols), "version_no"
        )
        return timeline.with_next(numbered_df, {END_AT: column(sequence_by)})

    return apply_over_timelines(changes_df, keys, sequence_by, number_versions).select(
        *map(quoted, keys),
        F.col("version_no").cast("int"),
        *map(quoted, tracked_cols),
        column(sequence_by).alias(START_AT),
        END_AT,
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row-level changes from ``old_df`` to ``new_df``, two table snapshots with unique, non-null keys.

    ``change_type`` is ``insert``, ``delete``, or for a changed row both ``update_before`` and ``update_after``.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    before, after = F.col("_before"), F.col("_after")

    def pack_values(snapshot_df: DataFrame, name: str) -> DataFrame:
        return snapshot_df.select(
            *map(quoted, keys), F.struct(*map(quoted, value_cols)).alias(name)
        )

    def to_change(
        row: Column, other_row: Column, unmatched_type: str, matched_type: str
    ) -> Column:
        change_type = F.when(other_row.isNull(), unmatched_type).otherwise(matched_type)
        return F.struct(change_type.alias("change_type"), row.alias("_row"))

    changes = F.array(
        to_change(before, after, "delete", "update_before"),
        to_change(after, before, "insert", "update_after"),
    )
    return (
        pack_values(old_df, "_before")
        .join(pack_values(new_df, "_after"), list(keys), "full")
        .filter(~before.eqNullSafe(after))
        .select(*map(quoted, keys), F.inline(changes))
        .filter(F.col("_row").isNotNull())
        .select("change_type", *map(quoted, keys), "_row.*")
    )
