"""Incrementally maintained aggregates over the latest row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import quoted, union_all
from cupel.operators.changes import latest_rows
from cupel.session import measured
from cupel.storage import merge
from cupel.storage.partitions import Partitioning
from cupel.storage.table import Batch, StagedWrite, Table
from cupel.streaming.runner import process_available_batches

LATEST_ROWS = "latest_rows"


def maintain_totals(
    changes: DataFrame,
    totals: Table,
    *,
    keys: Sequence[str],
    sequence_by: str,
    by: Sequence[str],
    count: str,
    sums: Mapping[str, Column],
) -> None:
    """Maintain the key ``count`` and ``sums`` per ``by`` group, over each key's latest change in a stream.

    The latest rows are stored in the side table ``latest_rows``, partitioned by month of the ``sequence_by`` time
    column. Each batch retracts the contributions of its keys' old rows and adds those of the new rows, which avoids
    re-aggregating the whole table. Sums should use decimal or integer types so that retractions are exact.
    """
    latest_table = totals.side(LATEST_ROWS).define(
        changes.schema, partition_by=Partitioning(sequence_by)
    )

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        measures = {count: F.lit(1).cast("bigint"), **sums}
        return df.select(
            *by,
            *(
                (value if sign > 0 else -value).alias(name)
                for name, value in measures.items()
            ),
        )

    schema = compute_deltas(latest_table.read(), 1).schema
    sum_exprs = [
        F.sum(name).cast(schema[name].dataType).alias(name) for name in (count, *sums)
    ]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Totals are committed first, so a replay after a failure between the two commits sees the same latest rows.
        if latest_table.has_taken(batch):
            return
        with measured(latest_rows(batch_df, keys, sequence_by)) as incoming_df:
            matched = merge.match(
                latest_table, incoming_df.select(*map(quoted, keys)), keys
            )
            staged = StagedWrite(latest_table).add(
                latest_rows(matched.rows.unionByName(incoming_df), keys, sequence_by)
            )
            totals_with_deltas = union_all(
                [
                    totals.read(),
                    compute_deltas(matched.rows, -1),
                    compute_deltas(staged.read(), 1),
                ]
            )
            totals.replace(
                totals_with_deltas.groupBy(*by)
                .agg(*sum_exprs)
                .filter(F.col(count) > 0),
                batch,
            )
            matched.commit(staged, batch)

    process_available_batches(changes, totals.define(schema), process_batch)
