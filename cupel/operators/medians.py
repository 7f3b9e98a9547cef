"""Exact medians of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.operators.joins import lookup
from cupel.operators.skew import SLICE, build_range_slicer
from cupel.session import materialize


def summarize(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``count``, ``mean``, exact ``median`` and ``max`` of an integer column per group.

    Keys and values must not be null. An approximately equi-depth histogram identifies the buckets that contain each
    group's median ranks, and only the values in those buckets are shuffled and sorted. The values are read three
    times, so they are materialized first.
    """
    values_df = materialize(
        df.select(*keys, column(value_col).alias("_value")), "values"
    )
    values_df = build_range_slicer(values_df, "_value")(values_df)
    histogram = values_df.groupBy(*keys, SLICE).agg(
        F.count("*").alias("_rows"),
        F.sum(F.col("_value").cast("double")).alias("_sum"),
        F.max("_value").alias("_max"),
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = histogram.select(
        *keys,
        SLICE,
        "_rows",
        F.sum("_rows").over(group_window.orderBy(SLICE)).alias("_last_rank"),
        F.sum("_rows").over(group_window).alias("count"),
        (F.sum("_sum").over(group_window) / F.sum("_rows").over(group_window)).alias(
            "mean"
        ),
        F.max("_max").over(group_window).alias("max"),
    ).filter(_contains_median_rank())
    median_buckets = median_buckets.withColumn(
        "_ranks_below", F.col("_last_rank") - F.col("_rows")
    )
    bucket_window = Window.partitionBy(*keys, SLICE).orderBy("_value")
    return (
        lookup(
            values_df,
            materialize(median_buckets.drop("_rows", "_last_rank"), "bars"),
            [*keys, SLICE],
            "inner",
        )
        .groupBy(*keys, "count", "mean", "max", SLICE, "_ranks_below", "_value")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_last_rank", F.col("_ranks_below") + F.sum("_rows").over(bucket_window)
        )
        .filter(_contains_median_rank())
        .groupBy(*keys, "count", "mean", "max")
        .agg(F.avg("_value").alias("median"))
    )


def _contains_median_rank() -> Column:
    rank_offset = F.col("_last_rank") - F.col("_rows")
    return (2 * rank_offset <= F.col("count")) & (
        2 * F.col("_last_rank") >= F.col("count")
    )
