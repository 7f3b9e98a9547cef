"""Exact substring deduplication using seed-and-extend matching.

1. Seed. Each window of ``min_words`` words selects its minimum n-gram hash as its anchor (winnowing, Schleimer et
   al., 2003). Identical windows select the same anchor, so only anchors that occur more than once can yield a repeat.
2. Extend. One occurrence of each anchor is the pivot. The others are joined only with the pivot, not with each other,
   and each match is extended word by word in both directions, across the windows that selected the anchor.
3. Two occurrences can match each other where both differ from the pivot. Windows not covered by a pivot match are
   therefore compared with each other by a 128-bit digest, which makes the result exact.
4. Overlapping or adjacent matches are merged into maximal repeats.

Every step is linear in the number of occurrences, regardless of how many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import batches
from cupel.llm.documents import document_key, words
from cupel.operators.joins import lookup
from cupel.session import materialize

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_repeats(
    docs: DataFrame, min_words: int, *, anchor_words: int | None = None
) -> DataFrame:
    """Return the maximal repeats as ``doc_id``, ``start`` and ``end`` (zero-based word positions, end exclusive).

    A word is part of a repeat if a window of ``min_words`` words containing it also occurs elsewhere, in the same
    document or another. ``anchor_words`` defaults to a quarter of the window and affects only performance.
    """
    return _compute_repeat_spans(docs, min_words, anchor_words).select(
        "document.doc_id", F.inline("repeats")
    )


def remove_repeats(
    docs: DataFrame, min_words: int, *, anchor_words: int | None = None
) -> DataFrame:
    """Remove every occurrence of the repeats found by ``find_repeats``, including the first.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and ``text``, the remaining words joined by
    single spaces. A null text has no words, and no words are removed from a text shorter than the window. Duplicate
    rows count as repeats of each other. Rows with a null or shared id are distinguished by their text.
    """
    with_repeats = (
        docs.select(document_key(), "text")
        .join(_compute_repeat_spans(docs, min_words, anchor_words), "document", "left")
        .select(
            "document",
            words().alias("words"),
            F.coalesce("repeats", F.array()).alias("repeats"),
        )
    )

    def build_span_mask(span: Column, index: Column) -> Column:
        """Build the removal mask for the words from the end of the previous repeat to the end of this one."""
        gap = span["start"] - F.zeroifnull(F.get("repeats", index - 1)["end"])
        return F.concat(
            F.array_repeat(F.lit(False), gap),
            F.array_repeat(F.lit(True), span["end"] - span["start"]),
        )

    removal_mask = F.flatten(F.transform("repeats", build_span_mask))
    masked_words = F.zip_with(
        "words",
        removal_mask,
        lambda word, is_removed: F.when(is_removed, None).otherwise(word),
    )
    remaining_words = F.when(F.size("repeats") > 0, masked_words).otherwise(
        F.col("words")
    )
    num_removed = F.aggregate(
        "repeats", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return with_repeats.select(
        "document.doc_id",
        F.size("words").cast("long").alias("n_words"),
        num_removed.cast("long").alias("n_removed"),
        "repeats",
        F.array_join(remaining_words, " ").alias("text"),
    )


def winnow(min_words: int, anchor_words: int, texts: pa.Array) -> pa.Array:
    """Return each text's anchors: hash, word position, and the extent of its windows ``before`` and ``after`` it.

    Extents are measured in words, and ``after`` includes the anchor's own words.
    """
    data, offsets = batches.to_utf8_buffer(texts)
    starts, ends, bounds = batches.find_word_spans(data, offsets)
    ngram_hashes = batches.hash_ngrams(
        batches.hash_spans(data, starts, ends), anchor_words
    )
    text_indices = batches.get_group_indices(bounds)
    window_starts = np.flatnonzero(
        np.arange(len(starts)) + min_words <= bounds[1:][text_indices]
    )
    min_positions = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[
        window_starts
    ]
    positions, first_indices, counts = np.unique(
        min_positions, return_index=True, return_counts=True
    )
    fields = {
        "anchor": ngram_hashes[positions].view(np.int64),
        "position": (positions - bounds[text_indices[positions]]).astype(np.int32),
        "before": (positions - window_starts[first_indices]).astype(np.int32),
        "after": (
            window_starts[first_indices + counts - 1] + min_words - positions
        ).astype(np.int32),
    }
    anchors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, bounds).astype(np.int32), anchors
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the leftmost."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _span(start: Column | str, end: Column | str) -> Column:
    return F.named_struct(F.lit("start"), start, F.lit("end"), end)


def _compute_repeat_spans(
    docs: DataFrame, min_words: int, anchor_words: int | None
) -> DataFrame:
    anchor_words = anchor_words or -(-min_words // 4)
    if not 1 <= anchor_words <= min_words:
        raise ValueError("An anchor must have at least one word and fit in a window")
    winnow_batch = partial(winnow, min_words, anchor_words)
    anchors_col = batches.map_texts(
        winnow_batch,
        "array<struct<anchor: long, position: int, before: int, after: int>>",
    )
    # Compute the document key in a separate projection to avoid recomputing the text checksum for every anchor.
    anchors = materialize(
        docs.select(document_key(), "text").select("document", F.inline(anchors_col)),
        "anchors",
    )
    with _shuffle_cleanup(docs.sparkSession):
        seeds = materialize(_find_seeds(anchors), "seeds")
        spans = materialize(
            _matches_to_spans(
                _extend_seeds(_with_context_words(seeds, docs)), min_words
            ),
            "matches",
        )
    matched = spans.filter(F.col("digest").isNull())
    unmatched = spans.filter(F.col("digest").isNotNull())
    duplicate_digests = (
        unmatched.groupBy("digest").count().filter(F.col("count") > 1).drop("count")
    )
    confirmed = matched.unionByName(
        lookup(unmatched, duplicate_digests, ["digest"], "inner")
    ).drop("digest")
    return _merge_spans(confirmed.unionByName(_get_duplicate_row_spans(anchors)))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete shuffle files when each query ends, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_value)


def _find_seeds(anchors: DataFrame) -> DataFrame:
    """Collect each document's non-unique anchors as ``seeds``, flagging one occurrence per anchor as ``is_pivot``."""
    occurrence_hash = F.xxhash64("document", "position")
    anchor_stats = anchors.groupBy("anchor").agg(
        F.count("*").alias("occurrences"), F.min(occurrence_hash).alias("pivot")
    )
    seeds = lookup(
        anchors, anchor_stats.filter(F.col("occurrences") > 1), ["anchor"], "inner"
    )
    flags = (occurrence_hash == F.col("pivot")).alias("is_pivot"), (
        F.col("occurrences") > 2
    ).alias("has_peers")
    seed = F.struct("anchor", "position", "before", "after", *flags)
    return seeds.groupBy("document").agg(F.collect_set(seed).alias("seeds"))


def _with_context_words(seeds: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each seed's ``left`` context (nearest word first) and ``right`` context (starting at the anchor)."""
    texts = (
        docs.select(document_key(), "text")
        .repartition("document")
        .dropDuplicates(["document"])
    )
    joined = texts.join(seeds, "document")
    exploded = joined.select("document", "seeds", words().alias("words")).select(
        "document", "words", F.inline("seeds")
    )
    position = F.col("position")
    before = F.col("before")
    left = F.array_join(F.reverse(F.slice("words", position - before + 1, before)), " ")
    right = F.array_join(F.slice("words", position + 1, F.col("after")), " ")
    return exploded.withColumns({"left": left, "right": right}).drop("words")


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Join each seed with its pivot and count consecutive matching words to the left (``back``) and right (``forth``)."""
    pivot = F.struct("document", "position", "left", "right").alias("pivot")
    pairs = seeds.filter(~F.col("is_pivot")).join(
        seeds.filter("is_pivot").select("anchor", pivot), "anchor"
    )

    def count_matching_words(context_col: str, length_col: str) -> Column:
        seed_text = F.col(context_col)
        pivot_text = F.col(f"pivot.{context_col}")
        is_equal = F.zip_with(
            F.split(seed_text, " "),
            F.split(pivot_text, " "),
            lambda x, y: x.eqNullSafe(y),
        )
        return F.when(seed_text == pivot_text, F.col(length_col)).otherwise(
            F.array_position(is_equal, False).cast("int") - 1
        )

    return pairs.withColumns(
        {
            "back": count_matching_words("left", "before"),
            "forth": count_matching_words("right", "after"),
        }
    )


def _matches_to_spans(matches: DataFrame, min_words: int) -> DataFrame:
    """Return spans for both sides of each match of at least ``min_words``, plus unmatched windows with a ``digest``."""
    position, before, after, left_len, right_len = map(
        F.col, ("position", "before", "after", "back", "forth")
    )

    def build_span(
        document_col: str, start: Column, length: Column | int, digest: Column
    ) -> Column:
        bounds = start.alias("start"), (start + length).alias("end")
        return F.struct(
            F.col(document_col).alias("document"),
            *bounds,
            digest.cast("binary").alias("digest"),
        )

    def build_window_span(offset: Column) -> Column:
        """Build the span of the window that starts ``offset`` words before the anchor."""
        digest = F.unhex(
            F.md5(F.array_join(F.slice("context", before - offset + 1, min_words), " "))
        )
        return build_span("document", position - offset, min_words, digest)

    match_spans = [
        build_span(
            f"{prefix}document",
            F.col(f"{prefix}position") - left_len,
            left_len + right_len,
            F.lit(None),
        )
        for prefix in ("", "pivot.")
    ]
    needs_digest = F.col("has_peers") & ((left_len < before) | (right_len < after))
    context = F.concat(
        F.reverse(F.slice(F.split("left", " "), 1, before)), F.split("right", " ")
    )
    offsets = F.filter(
        F.sequence(min_words - after, before),
        lambda offset: (offset > left_len) | (min_words - offset > right_len),
    )
    span_arrays = F.when(
        left_len + right_len >= min_words, F.array(*match_spans)
    ), F.when(needs_digest, F.transform(offsets, build_window_span))
    with_context = matches.withColumn("context", F.when(needs_digest, context))
    return with_context.select(
        F.inline(F.flatten(F.array_compact(F.array(*span_arrays))))
    )


def _get_duplicate_row_spans(anchors: DataFrame) -> DataFrame:
    """Return a full-length span for each document with duplicate rows, since their occurrences are indistinguishable."""
    row_count = F.count_if(F.col("position") == F.col("before")).alias("rows")
    doc_stats = anchors.groupBy("document").agg(
        row_count, F.max(F.col("position") + F.col("after")).alias("end")
    )
    return doc_stats.filter(F.col("rows") > 1).select(
        "document", F.lit(0).alias("start"), "end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into maximal ``repeats``.

    No span is longer than two windows, so the number of distinct spans is bounded by the document's length, however
    many matches use it as a pivot. With starts and ends sorted separately, a start past the previous end marks a gap.
    """
    per_document = spans.groupBy("document").agg(
        F.collect_set(_span("start", "end")).alias("spans")
    )
    endpoints = per_document.withColumns(
        {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
    )
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return endpoints.select(
        "document", F.zip_with(starts, ends, _span).alias("repeats")
    )
