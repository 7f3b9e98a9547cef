"""Table profiling. Each profile runs in a single pass and shuffles only counts and sketches, never raw values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.columns import column, source_field
from cupel.functions.times import day_of
from cupel.sources.records import RESCUED_DATA

# 2^14 HyperLogLog registers: about 16 kB per sketch, and a standard error of 0.8%.
_HLL_BITS = 14
# Tracking this many values keeps the error of every count below 0.1% of the total row count.
_TRACKED_VALUES = 3000
# Pre-aggregate frequency sketches into this many groups so that no task receives one from every input partition.
_MERGE_GROUPS = 256


def daily_sketches(df: DataFrame, value_col: str, timestamp_col: str) -> DataFrame:
    """Return the ``change_count`` and an HLL ``sketch`` of distinct values per ``activity_date``, excluding nulls."""
    return (
        df.dropna(subset=[value_col, timestamp_col])
        .groupBy(day_of(column(timestamp_col)).alias("activity_date"))
        .agg(
            F.count("*").alias("change_count"),
            _distinct_sketch(column(value_col)).alias("sketch"),
        )
    )


def estimate_distinct_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct count over an inclusive date range from the output of ``daily_sketches``."""
    in_range_df = sketches_df.filter(
        F.col("activity_date").between(start_date, end_date)
    )
    return in_range_df.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).collect()[
        0
    ][0]


def trailing_distinct(sketches_df: DataFrame, days: int) -> DataFrame:
    """Estimate distinct counts for each date in ``daily_sketches`` and for the ``days``-day window ending on it."""
    activity_date = F.col("activity_date")
    is_window_end = F.col("activity_date") == F.col("window_end")
    return (
        sketches_df.withColumn(
            "window_end",
            F.explode(F.sequence(activity_date, F.date_add(activity_date, days - 1))),
        )
        .groupBy("window_end")
        .agg(
            F.max(F.when(is_window_end, F.col("change_count"))).alias("change_count"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
                "daily"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing"),
        )
        .filter(F.col("change_count").isNotNull())
        .withColumnRenamed("window_end", "activity_date")
    )


def column_profile(df: DataFrame, period: Column, period_name: str) -> DataFrame:
    """Return the row count, null count, maximum string length and approximate distinct count per period and column."""

    def build_profile(field: StructField) -> Column:
        col = column(field.name)
        max_length = (
            F.max(F.length(col))
            if isinstance(field.dataType, StringType)
            else F.lit(None).cast("int")
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(col.isNull()).alias("null_count"),
            max_length.alias("max_length"),
            F.hll_sketch_estimate(_distinct_sketch(col)).alias("distinct_estimate"),
        )

    profiles_df = df.groupBy(period.alias(period_name)).agg(
        F.array(*map(build_profile, df.schema)).alias("_profiles")
    )
    return profiles_df.select(period_name, F.inline("_profiles"))


def schema_conformance(bronze: DataFrame) -> DataFrame:
    """Return the data type, non-null count and rescued value count for each column of a bronze table.

    A high rescued count means that the declared or inferred type doesn't match the source data.
    """
    df = bronze.withColumn("_rescued", F.json_object_keys(RESCUED_DATA))

    def build_column_stats(position: int, field: StructField) -> Column:
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(column(field.name)).alias("filled_rows"),
            F.count_if(F.array_contains("_rescued", source_field(field))).alias(
                "rescued_rows"
            ),
        )

    column_stats = [
        build_column_stats(position, field)
        for position, field in enumerate(bronze.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("_fits")).select(F.inline("_fits"))


def profile_by_file(df: DataFrame, schema: StructType, file_name: Column) -> DataFrame:
    """Return each source file's row count, non-null value count and total string length for the ``schema`` columns."""
    non_null_flags = F.array(*(column(field.name).isNotNull() for field in schema))
    combined_text = F.concat_ws(
        "",
        *(
            column(field.name)
            for field in schema
            if isinstance(field.dataType, StringType)
        ),
    )
    return df.groupBy(file_name.alias("file_name")).agg(
        F.count("*").alias("row_count"),
        F.lit(len(schema)).alias("column_count"),
        F.sum(F.size(F.array_remove(non_null_flags, False))).alias("filled_values"),
        F.sum(F.length(combined_text)).alias("text_length"),
    )


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find values that account for roughly ``min_share`` or more of a column's non-null rows and would skew a shuffle.

    Counts are accurate to 0.1% of ``total_rows``, so the default finds every value above 1% and none below 0.5%.
    """
    strings_df = df.select(*(column(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot(
        [], list(columns), "column_name", "key_value"
    ).dropna()
    max_items_tracked = F.lit(_TRACKED_VALUES)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("key_value"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function(
        "approx_top_k_estimate",
        merged_sketch,
        F.lit(min(int(2 / min_share), _TRACKED_VALUES)),
    )
    return (
        unpivoted_df.groupBy(
            "column_name", (F.spark_partition_id() % _MERGE_GROUPS).alias("_group")
        )
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )


def _distinct_sketch(col: Column) -> Column:
    """Build an HLL sketch, hashing values first because it supports only some types and ignores empty strings."""
    return F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), _HLL_BITS)
