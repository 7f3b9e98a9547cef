"""Table-level data quality tests: uniqueness, not-null and referential integrity."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column, quoted, union_all
from cupel.operators.joins import lookup


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once.

    ``row_count`` counts all rows for a value and ``distinct_rows`` the distinct ones, so 1 means exact duplicates.
    """
    return (
        df.filter(column(key).isNotNull())
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(column(key))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def null_counts(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return ``null_rows`` and the group's ``row_count`` for each ``by`` group and tested column that has nulls."""
    column_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(column(name).isNull()).alias("null_rows"),
        )
        for name in columns
    ]
    return (
        df.groupBy(by)
        .agg(F.count("*").alias("row_count"), F.array(*column_counts).alias("_columns"))
        .select(by, F.inline("_columns"), "row_count")
        .filter(F.col("null_rows") > 0)
    )


def find_orphaned_keys(
    df: DataFrame, key: str, parent_df: DataFrame, parent_key: str, *measures: Column
) -> DataFrame:
    """Return the non-null ``key`` values missing from ``parent_df``, with their ``row_count`` and any ``measures``.

    Rows are aggregated by key before the join, so a hot key joins as a single row.
    """
    counts_df = (
        df.filter(column(key).isNotNull())
        .groupBy(column(key))
        .agg(F.count("*").alias("row_count"), *measures)
    )
    return counts_df.join(
        parent_df.select(column(parent_key).alias(key)).distinct(), key, "left_anti"
    )


@dataclass(frozen=True)
class DataTest(ABC):
    """A test on one ``column`` of the table named ``model``."""

    name: ClassVar[str]
    model: str
    column: str

    @property
    def models(self) -> tuple[str, ...]:
        """The names of the tables that the test reads."""
        return (self.model,)

    @abstractmethod
    def failures(self, value: Column, row_count: Column) -> Column:
        """Return the failure count for a value that occurs in ``row_count`` rows, or null if it passes."""


class Unique(DataTest):
    """Counts one failure for each duplicated non-null value."""

    name = "unique"

    def failures(self, value: Column, row_count: Column) -> Column:
        return F.when(value.isNotNull() & (row_count > 1), 1)


class NotNull(DataTest):
    """Counts one failure for each row where the column is null."""

    name = "not_null"

    def failures(self, value: Column, row_count: Column) -> Column:
        return F.when(value.isNull(), row_count)


@dataclass(frozen=True)
class Relationship(DataTest):
    """Counts one failure for each row whose non-null value is not in column ``field`` of model ``to``."""

    name = "relationships"
    to: str
    field: str

    @property
    def models(self) -> tuple[str, ...]:
        return self.model, self.to

    def failures(self, value: Column, row_count: Column) -> Column:
        """Return the failure count that applies if the value has no match in the parent model."""
        return F.when(value.isNotNull(), row_count)


def run_data_tests(
    tests: Sequence[DataTest], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the tests and return one result row per test. Failures are reported, not raised.

    All tests on a table share one scan, which counts the rows per value in the tested columns.
    """
    models = dict.fromkeys(test.model for test in tests)
    return union_all(
        _run_model_tests([test for test in tests if test.model == model], tables)
        for model in models
    )


def _run_model_tests(
    tests: Sequence[DataTest], tables: Mapping[str, DataFrame]
) -> DataFrame:
    value_cols = {test.column: f"value_{index}" for index, test in enumerate(tests)}
    tests_by_col = {f"failures_{index}": test for index, test in enumerate(tests)}
    compared_cols = {test.column for test in tests if not isinstance(test, NotNull)}

    def project_column(name: str) -> Column:
        """Project a column, reducing it to a not-null marker if no test needs its values."""
        return (
            column(name)
            if name in compared_cols
            else F.when(column(name).isNotNull(), True)
        ).alias(value_cols[name])

    def count_failures(name: str, test: DataTest) -> Column:
        value = F.col(value_cols[test.column])
        return F.when(F.grouping(value) == 0, test.failures(value, F.count("*"))).alias(
            name
        )

    def build_result(name: str, test: DataTest) -> Column:
        total = F.zeroifnull(F.sum(name))
        return F.struct(
            F.lit(test.model).alias("model_name"),
            F.lit(test.name).alias("test_name"),
            F.lit(test.column).alias("column_name"),
            total.alias("failures"),
            (total == 0).alias("passed"),
        )

    failures_df = (
        tables[tests[0].model]
        .select(*map(project_column, value_cols))
        .groupingSets(
            [[value_col] for value_col in value_cols.values()], *value_cols.values()
        )
        .agg(*starmap(count_failures, tests_by_col.items()))
        .dropna("all", subset=list(tests_by_col))
    )
    for name, test in tests_by_col.items():
        if isinstance(test, Relationship):
            failures_df = _subtract_matched_failures(
                failures_df, name, value_cols[test.column], tables[test.to], test.field
            )
    return failures_df.agg(
        F.array(*starmap(build_result, tests_by_col.items())).alias("outcomes")
    ).select(F.inline("outcomes"))


def _subtract_matched_failures(
    df: DataFrame,
    failure_col: str,
    value_col: str,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Set ``failure_col`` to null where ``value_col`` has a match in ``parent_df``."""
    key = column(parent_key).try_cast(df.schema[value_col].dataType)
    keys_df = (
        parent_df.filter(key == column(parent_key))
        .select(key.alias(value_col), F.lit(True).alias("known"))
        .distinct()
    )
    unmatched_failures = F.when(F.col("known").isNull(), F.col(failure_col))
    return (
        lookup(df, keys_df, [value_col])
        .withColumn(failure_col, unmatched_failures)
        .drop("known")
    )
