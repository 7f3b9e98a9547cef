"""Sort-based exact deduplication using only DataFrame operations.

Sampled range bounds partition the normalised bytes into ranges. Spark's external sort makes equal contents adjacent
within a range, and each row is compared in full with the previous row. Equality never depends on a hash.

A range bound is a fixed-width key: a content prefix, a digest that distributes contents sharing that prefix, and the
id. Including the id lets a large duplicate group span several ranges. To count such a group, the few runs at range
boundaries are merged afterwards, again by comparing their full contents.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import row_hash
from cupel.llm.documents import text
from cupel.session import materialize

KeepStrategy = Literal["smallest", "largest"]

_HEAD_BYTES, _DIGEST_BYTES, _ID_BYTES = 16, 16, 9
_CONTENT_BYTES = _HEAD_BYTES + _DIGEST_BYTES
_SPLITTER_BYTES = _CONTENT_BYTES + _ID_BYTES
_SAMPLES_PER_RANGE = 40


def lower_ascii(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(value) == F.octet_length(value)
    translated = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(value)).otherwise(translated)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    ranges: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised ``text_sha256`` for every row.

    Among rows with equal normalised text, exactly one is marked ``kept``: the one with the smallest or largest id,
    with null ids ranked last. Null text is treated as empty, and a repeated row counts as another duplicate.
    ``ranges`` sets the number of sort tasks and defaults to the session's shuffle partition count.
    """
    bounds = _sample_range_bounds(docs, keep, normalise, ranges)
    ranged_df = _with_range_id(_prepare_content_keys(docs, keep, normalise), bounds)
    bound_prefixes = [
        _get_bound_prefix(bounds, F.col("range") + offset, _CONTENT_BYTES)
        for offset in (0, 1)
    ]
    on_boundary = (
        F.substring("place", 1, _CONTENT_BYTES).isin(bound_prefixes).alias("on_border")
    )
    projected_df = ranged_df.select(
        "range", "doc_id", "content", "text_sha256", on_boundary
    )
    runs = materialize(
        _find_duplicate_runs(
            projected_df.repartitionById(len(bounds) + 1, "range"), keep
        ),
        "sorted-runs",
    )
    # Each range has at most two boundary runs, so the broadcast side is bounded by the number of ranges.
    return runs.join(
        F.broadcast(_merge_boundary_runs(runs, keep)), ["range", "run"], "left"
    ).select(
        "doc_id",
        F.coalesce("joint_keep_id", "keep_id").alias("keep_id"),
        F.coalesce("joint_size", "group_size").alias("group_size"),
        (F.col("leads") & F.coalesce("is_first_run", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = lower_ascii,
    ranges: int | None = None,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns, using one shuffle and no join.

    Full rows are sorted. Each row that defines a range bound is also replicated to the next range, flagged as
    ``guest``. The replica sorts ahead of its duplicates there and is dropped with them, so ranges are independent.
    """
    bounds = _sample_range_bounds(docs, keep, normalise, ranges)
    ranged_df = _with_range_id(_prepare_content_keys(docs, keep, normalise), bounds)
    is_upper_bound = F.col("place").eqNullSafe(
        _get_bound_prefix(bounds, F.col("range") + 1)
    )
    replica_offset = F.explode(F.sequence(F.lit(0), is_upper_bound.cast("int"))).alias(
        "guest"
    )
    replicated_df = ranged_df.select("range", "row", "tie_break", replica_offset)
    partitioned_df = replicated_df.withColumn(
        "range", F.col("range") + F.col("guest")
    ).repartitionById(len(bounds) + 1, "range")
    # Normalising again is cheaper than shuffling both the raw and the normalised text.
    content = normalise(F.coalesce("row.text", F.lit(""))).cast("binary")
    run_window = Window.partitionBy("range", "content").orderBy(
        _id_sort_order("row.doc_id", keep), "tie_break"
    )
    ranked_df = partitioned_df.withColumn("content", content).withColumn(
        "position", F.row_number().over(run_window)
    )
    return ranked_df.filter((F.col("position") == 1) & (F.col("guest") == 0)).select(
        "row.*"
    )


def _id_sort_order(id_col: str, keep: KeepStrategy) -> Column:
    return F.asc_nulls_last(id_col) if keep == "smallest" else F.desc_nulls_last(id_col)


def _encode_sortable_id(keep: KeepStrategy) -> Column:
    """Encode ``doc_id`` as bytes whose sort order matches ``_id_sort_order``."""
    unsigned_id = (
        F.col("doc_id")
        .cast("long")
        .bitwiseXOR(-(2**63) if keep == "smallest" else 2**63 - 1)
    )
    return F.coalesce(
        F.unhex(F.lpad(F.hex(unsigned_id), 2 * _ID_BYTES, "0")),
        F.lit(b"\xff" * _ID_BYTES),
    )


def _prepare_content_keys(
    docs: DataFrame, keep: KeepStrategy, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Return each ``row`` with its normalised ``content``, digest and range partitioning key (``place``)."""
    normalised_df = docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        row_hash(docs.schema).alias("tie_break"),
        normalise(text()).cast("binary").alias("content"),
    )
    prefix = F.rpad("content", _HEAD_BYTES, F.lit(b"\0"))
    digest = F.substring("text_sha256", 1, 2 * _DIGEST_BYTES)
    range_key = F.concat(prefix, F.unhex(digest), _encode_sortable_id(keep))
    return normalised_df.withColumn("text_sha256", F.sha2("content", 256)).withColumn(
        "place", range_key
    )


def _sample_range_bounds(
    docs: DataFrame,
    keep: KeepStrategy,
    normalise: Callable[[Column], Column],
    ranges: int | None,
) -> list[bytes]:
    """Sample at most ``ranges - 1`` upper bounds for evenly sized ranges. The bounds only affect load balancing."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, ranges * _SAMPLES_PER_RANGE / max(docs.count(), 1))
    sample_df = _prepare_content_keys(
        docs.sample(fraction, seed=0), keep, normalise
    ).select("place")
    keys = sorted(bytes(row.place) for row in sample_df.collect())
    return (
        sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
        if keys
        else []
    )


def _get_bound_prefix(
    bounds: list[bytes], index: Column, width: int = _SPLITTER_BYTES
) -> Column:
    """Return the first ``width`` bytes of the bound at the 1-based ``index``, or null if it is out of range."""
    prefix = F.substring(
        F.lit(b"".join(bounds)), (index - 1) * _SPLITTER_BYTES + 1, width
    )
    return F.when(index.between(1, len(bounds)), prefix)


def _with_range_id(df: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Add a ``range`` column: the number of bounds below each row's partitioning key, found by binary search."""

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            _get_bound_prefix(bounds, index + step) < F.col("place"), index + step
        ).otherwise(index)

    steps = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]
    return df.withColumn("range", F.aggregate(F.lit(steps), F.lit(0), search_step))


def _find_duplicate_runs(ranged_df: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Sort each range and number its runs of duplicates. Only the first row of a boundary run retains ``content``."""
    content_window = Window.partitionBy("range").orderBy(
        "content", _id_sort_order("doc_id", keep)
    )
    flagged_df = ranged_df.withColumns(
        {
            "leads": ~F.col("content").eqNullSafe(
                F.lag("content").over(content_window)
            ),
            "position": F.row_number().over(content_window),
        }
    )
    pruned_df = flagged_df.withColumn(
        "content", F.when(F.col("leads") & F.col("on_border"), F.col("content"))
    )
    runs = pruned_df.withColumn(
        "run", F.count_if("leads").over(Window.partitionBy("range").orderBy("position"))
    )
    run_window = Window.partitionBy("range", "run")
    keep_id = F.max(F.when(F.col("leads"), F.col("doc_id"))).over(run_window)
    return runs.withColumns(
        {"keep_id": keep_id, "group_size": F.count("*").over(run_window)}
    ).drop("position", "on_border")


def _merge_boundary_runs(runs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """For each boundary run, return its duplicate group's kept id and total size, and whether it is the first run."""
    ordered_window = Window.partitionBy("content").orderBy(
        _id_sort_order("keep_id", keep)
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return runs.filter(F.col("content").isNotNull()).select(
        "range",
        "run",
        F.first("keep_id").over(unbounded_window).alias("joint_keep_id"),
        F.sum("group_size").over(unbounded_window).alias("joint_size"),
        (F.row_number().over(ordered_window) == 1).alias("is_first_run"),
    )
