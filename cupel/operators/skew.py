"""Data skew handling: detect hot keys and split their rows into equal-sized slices for parallel processing."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cupel.functions.columns import column
from cupel.functions.times import epoch_micros

SLICE = "_slice"
# A key with fewer rows won't cause a straggler task, regardless of its share of the data.
MIN_HOT_ROWS = 1000

_BUCKETS_PER_PARTITION = 32
_MAX_BUCKET_BITS = 16
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 4096


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys that would each fill half a shuffle partition, or ``None`` if there are none.

    Scans the key columns once. Rows are counted per hash bucket, so at most 65,536 counts are emitted per task or
    collected to the driver, regardless of key cardinality. The few regular keys that share a bucket with a hot key
    are also treated as hot.
    """
    num_partitions = _shuffle_partitions(df.sparkSession)
    bucket_bits = min(
        (num_partitions * _BUCKETS_PER_PARTITION).bit_length(), _MAX_BUCKET_BITS
    )
    bucket = F.shiftrightunsigned(F.xxhash64(*map(column, keys)), 64 - bucket_bits)
    counts = dict(df.groupBy(bucket).count().collect())
    # With nearly as many partitions as buckets, an average bucket fills half a partition. Don't flag it as hot.
    threshold = max(
        sum(counts.values()) / min(2 * num_partitions, 2 ** (bucket_bits - 1)),
        MIN_HOT_ROWS,
    )
    hot_buckets = sorted(
        bucket_id for bucket_id, count in counts.items() if count >= threshold
    )
    return bucket.isin(hot_buckets) if hot_buckets else None


def build_range_slicer(
    df: DataFrame, order_by: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that adds a ``SLICE`` column assigning each row to a range of ``order_by``.

    Scans that column once and uses its quantiles as boundaries, so slices hold roughly equal shares of ``df`` however
    the values are distributed. Strings don't support quantiles, so their boundaries are sampled instead.
    """
    value = column(order_by)
    num_slices = min(
        _shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION, _MAX_SLICES
    )
    numeric_value = _to_monotonic_number(value, df.schema[order_by].dataType)
    if numeric_value is None:
        slice_id = value
        if isinstance(df.schema[order_by].dataType, StringType):
            sample = (
                df.select(value)
                .dropna()
                .orderBy(F.xxhash64(value))
                .limit(num_slices)
                .collect()
            )
            slice_id = _search_sorted(
                value, sorted({boundary for (boundary,) in sample})
            )
        return lambda input_df: input_df.withColumn(SLICE, slice_id)

    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = df.select(numeric_value.alias("_position")).approxQuantile(
        "_position", probabilities, 0.5 / num_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_position", outputCol=SLICE, handleInvalid="keep"
    )
    return lambda input_df: bucketizer.transform(
        input_df.withColumn("_position", numeric_value)
    ).drop("_position")


def _search_sorted(value: Column, boundaries: list[str]) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``value``, using binary search."""
    boundary_array = F.lit(boundaries).cast("array<string>")
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _to_monotonic_number(value: Column, data_type: DataType) -> Column | None:
    """Convert ``value`` to an order-preserving number, or return ``None`` if its type is unsupported."""
    match data_type:
        case TimestampNTZType():
            return epoch_micros(value)
        case TimestampType():
            return F.unix_micros(value)
        case DateType():
            return F.unix_date(value)
        case NumericType():
            return value
    return None


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
