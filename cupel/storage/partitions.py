"""Time-based table partitioning, which lets reads and writes skip older periods."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cupel.functions.columns import column
from cupel.functions.times import day_of, from_instant, month_of

# Name of the single partition of an unpartitioned table.
UNPARTITIONED = "all"
OPEN_PREFIX = "open-"
UNDATED = "undated"


class Partitioning(NamedTuple):
    """Monthly or daily partitioning on a time ``column``, with each partition named after its start date.

    Rows where that column is null go to ``undated``. If ``open_by`` is set, they are instead treated as open intervals
    and partitioned by the start time in that column, as in ``open-2026-01-01``. Partition names sort chronologically,
    with open and undated partitions last.
    """

    column: str
    unit: Literal["month", "day"] = "month"
    open_by: str | None = None

    def name(self, df: DataFrame) -> Column:
        """Return the partition name for each row."""
        open_fallback = (
            [F.concat(F.lit(OPEN_PREFIX), self.period(df, self.open_by))]
            if self.open_by
            else []
        )
        return F.coalesce(self.period(df, self.column), *open_fallback, F.lit(UNDATED))

    def period(self, df: DataFrame, time_column: str) -> Column:
        """Return the period's UTC start date as a string. Years are clamped to four digits so it sorts correctly."""
        is_tz_aware = isinstance(df.schema[time_column].dataType, TimestampType)
        day = day_of(
            from_instant(column(time_column)) if is_tz_aware else column(time_column)
        )
        min_date = F.expr("DATE '0001-01-01'")
        max_date = F.expr("DATE '9999-12-31'")
        day = (
            F.when(day < min_date, min_date)
            .when(day > max_date, max_date)
            .otherwise(day)
        )
        return (month_of(day) if self.unit == "month" else day).cast("string")
