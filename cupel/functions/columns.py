"""Helpers for columns whose names come from data or configuration."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Column metadata key for the exact source field name, set when it differs from the column name.
SOURCE_FIELD = "source_field"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a column reference, treating the name as a literal identifier."""
    return F.col(quoted(name))


def source_field(field: StructField) -> str:
    """Return the exact name of the source field a column was loaded from."""
    return field.metadata.get(SOURCE_FIELD, field.name)


def get_source_column(df: DataFrame, name: str) -> Column:
    """Return the column for a source field name (case-sensitive), or a null string column if it is missing."""
    matches = (column(field.name) for field in df.schema if source_field(field) == name)
    return next(matches, F.lit(None).cast("string")).alias(name)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if none of the named columns is null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names) or "true"
    )


def to_comparable_sql(field: StructField) -> str:
    """Return a sortable, hashable SQL expression for a column. Maps are neither, so they are serialized to JSON."""
    return f"to_json({quoted(field.name)})" if holds_map(field) else quoted(field.name)


def holds_map(field: StructField) -> bool:
    """Return whether a column is a map or contains a nested map."""
    return "map<" in field.dataType.simpleString()


def row_hash(schema: StructType) -> Column:
    """Compute a 64-bit hash of a row. Spark's hash skips nulls, so a null flag for each column is hashed as well."""
    hash_args = ", ".join(
        f"{to_comparable_sql(field)}, {quoted(field.name)} IS NULL" for field in schema
    )
    return F.expr(f"xxhash64({hash_args})")


def checksum(schema: StructType) -> Column:
    """Compute an order-independent checksum over all rows, including duplicates."""
    return F.sum(row_hash(schema).cast("decimal(38,0)"))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(
    label_column: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union named DataFrames, prepending ``label_column`` with the name of each row's DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
