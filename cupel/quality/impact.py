"""Impact analysis: evaluate a stricter rule against stored bronze rows before enabling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column, quoted
from cupel.operators.expectations import Rule
from cupel.operators.flow import Flow


def impact_of_dropping(bronze: DataFrame, flow: Flow, rule: Rule) -> DataFrame:
    """Return the keys that a CDC flow would lose or revert if it also dropped the rows that violate ``rule``.

    The effect is ``vanishes`` if all of a key's changes violate the rule. It is ``falls_back`` if the latest ones do:
    the key reverts from ``latest_at`` to ``surviving_at``, so stale state appears current. One aggregation finds both.
    """
    sequence_col = column(flow.capture.sequence_by)
    effect = F.when(F.col("surviving_at").isNull(), "vanishes").otherwise("falls_back")
    return (
        flow.accepted(bronze)
        .groupBy(*map(quoted, flow.capture.keys))
        .agg(
            F.max(sequence_col).alias("latest_at"),
            F.max(F.when(~rule.broken(), sequence_col)).alias("surviving_at"),
        )
        .filter(~F.col("latest_at").eqNullSafe(F.col("surviving_at")))
        .withColumn("effect", effect)
    )
