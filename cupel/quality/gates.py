"""Batch validation of stored bronze rows: load-level quality gates and row-level quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.expectations import (
    Action,
    Rule,
    accepted,
    violates_any,
    get_quarantined_rows,
)
from cupel.operators.joins import semi_join
from cupel.session import run_concurrently
from cupel.storage.merge import upsert
from cupel.storage.table import Table

VALIDATION_RESULTS = "verdicts"


def append_valid_loads(
    df: DataFrame, rules: Sequence[Rule], target: Table, load_col: str = "ingestion_ts"
) -> DataFrame:
    """Append accepted rows to ``target``, rejecting an entire load if any of its rows violates a FAIL rule.

    All loads are validated in one aggregation and committed in one append. Loads already in the target are skipped.
    The ``verdicts`` side table records each load's ``outcome`` and, for aborted loads, the ``broken_rules``.
    Returns that table with ``rows_committed``, the target's current row count for each load.
    """
    failed_rule_names = [
        F.when(F.bool_or(rule.broken()), rule.name)
        for rule in rules
        if rule.action == Action.FAIL
    ]
    results_df = df.groupBy(load_col).agg(
        F.count("*").alias("row_count"),
        F.count_if(violates_any(rules, Action.FAIL)).alias("violations"),
        F.concat_ws(",", *failed_rule_names).alias("broken_rules"),
    )
    results_table = target.side(VALIDATION_RESULTS)
    outcome = F.when(F.col("violations") == 0, "committed").otherwise("aborted")
    upsert(results_table, results_df.withColumn("outcome", outcome), [load_col])

    existing_loads_df = target.define(df.schema).read().select(load_col).distinct()
    pending_loads_df = (
        results_table.read()
        .filter(F.col("violations") == 0)
        .select(load_col)
        .join(existing_loads_df, load_col, "left_anti")
    )
    target.append(semi_join(accepted(df, rules), pending_loads_df, [load_col]))

    committed_counts_df = (
        target.read().groupBy(load_col).agg(F.count("*").alias("rows_committed"))
    )
    return (
        results_table.read()
        .join(committed_counts_df, load_col, "left")
        .fillna(0, subset="rows_committed")
    )


def quarantine(
    df: DataFrame, rules: Sequence[Rule], valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite ``valid_table`` with accepted rows, and ``quarantine_table`` with the rest and why they failed."""
    run_concurrently(
        df.sparkSession,
        lambda: valid_table.replace(accepted(df, rules)),
        lambda: quarantine_table.replace(get_quarantined_rows(df, rules)),
    )
