"""Joins between a large, possibly skewed DataFrame and one that is unique on the join keys.

None of these joins forces a broadcast: Spark broadcasts the right side when its measured size allows, and otherwise
adaptive query execution (AQE) splits the skewed partitions. AQE can only split them when both sides come directly
from a shuffle, which is not the case for a side just aggregated on the join key. To force that shuffle, these joins
also compare a hash of the keys, which no upstream or downstream step is partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import quoted


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``. Null keys never match.

    Unmatched rows are kept unless ``how`` is ``inner``.
    """
    aliases = _join_key_aliases(keys)
    return df.join(
        lookup_df.withColumnsRenamed(aliases), _join_condition(df, aliases, "="), how
    ).drop(*aliases.values())


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return the rows of ``left`` that match ``right`` on ``keys`` (null-safe) and the optional join ``condition``."""
    return _filtering_join(left, right, keys, condition, "left_semi")


def anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``; the complement of ``semi_join``."""
    return _filtering_join(left, right, keys, condition, "left_anti")


def _filtering_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None,
    how: str,
) -> DataFrame:
    aliases = _join_key_aliases(keys)
    keys_match = _join_condition(left, aliases, "<=>")
    return left.join(
        right.withColumnsRenamed(aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )


def _join_key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_other_{index}" for index, key in enumerate(keys)}


def _join_condition(left: DataFrame, aliases: dict[str, str], operator: str) -> Column:
    left_keys = ", ".join(map(quoted, aliases))
    right_keys = ", ".join(
        f"try_cast({alias} AS {left.schema[key].dataType.simpleString()})"
        for key, alias in aliases.items()
    )
    key_comparisons = " AND ".join(
        f"{quoted(key)} {operator} {alias}" for key, alias in aliases.items()
    )
    return F.expr(
        f"xxhash64({left_keys}) = xxhash64({right_keys}) AND {key_comparisons}"
    )
