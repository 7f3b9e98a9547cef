"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Fingerprints
within a given Hamming distance are within a smaller distance in at least one segment. Each distinct fingerprint
therefore probes the index in a small Hamming ball around each segment, then verifies each candidate's full distance.

A hot bucket would generate every pair of its fingerprints. Those fingerprints use a single-segment index instead,
which needs more probes but returns at most one match per probe. Either way, the work per fingerprint is bounded and
no matching pair is missed.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cupel.functions.columns import row_hash, union_all
from cupel.llm.batches import map_texts
from cupel.llm.documents import document_key
from cupel.operators.graph import connected_components
from cupel.operators.joins import lookup
from cupel.session import materialize

_FINGERPRINT_BITS = 64
_NUM_SEGMENTS = 2
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(shingle_words: int) -> Column:
    """Compute the 64-bit SimHash fingerprint of the ``text`` column, lowercasing ASCII letters first.

    A bit is set if it is set in the XXH64 hash of more than half the word shingles, counting duplicates. A text
    shorter than ``shingle_words`` is a single shingle. Null texts and texts with no words have fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = map(
            partial(_compute_fingerprint, shingle_words),
            texts.cast(pa.large_binary()).to_pylist(),
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return map_texts(fingerprint_batch, "long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, *, crowded_from: int = 128
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its duplicate group.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and groups are the connected
    components of those matches. Texts with no words are matched like any other. The minimum ignores null ids.
    ``crowded_from``, the size at which a bucket counts as hot, affects only performance.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, crowded_from)
    component_ids = grouped.groupBy("group").agg(
        F.min("document.doc_id").alias("component_id")
    )
    return lookup(grouped, component_ids, ["group"]).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, *, crowded_from: int = 128
) -> DataFrame:
    """Deduplicate each ``find_near_duplicates`` group to exactly one row with the minimum id, keeping all columns.

    The full rows are joined only with the list of duplicates to drop. This needs no shuffle of the rows if the list
    is small enough for Spark to broadcast, and one shuffle otherwise.
    """
    duplicates = materialize(
        _find_duplicates_to_drop(
            _assign_duplicate_groups(docs, shingle_words, max_distance, crowded_from)
        ),
        "near-copies",
    )
    keyed = docs.select(
        document_key(),
        F.struct("*").alias("row"),
        row_hash(docs.schema).alias("tie_break"),
    )
    unique_docs = (
        lookup(keyed, duplicates, ["document"])
        .filter(F.col("leads").isNull())
        .select("row.*")
    )
    canonical_ties = duplicates.filter("leads")
    if canonical_ties.isEmpty():
        return unique_docs
    canonical_row = F.min_by("row", "tie_break").alias("row")
    return unique_docs.union(
        lookup(keyed, canonical_ties, ["document"], "inner")
        .groupBy("document")
        .agg(canonical_row)
        .select("row.*")
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, *, crowded_from: int = 128
) -> DataFrame:
    """Return all (``source``, ``target``) pairs of unequal fingerprints within ``max_distance``. Pairs may repeat."""
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    index_entries = _table(distinct, _NUM_SEGMENTS)
    hot_buckets = (
        index_entries.groupBy("segment", "bits")
        .count()
        .filter(F.col("count") >= crowded_from)
    )
    hot_entries = lookup(index_entries, hot_buckets, ["segment", "bits"], "inner")
    skewed = materialize(
        hot_entries.select(F.col("target").alias("fingerprint")).distinct(),
        "crowded-fingerprints",
    )
    non_skewed = distinct.join(skewed, "fingerprint", "left_anti")
    # Non-skewed fingerprints are on both sides of the join, so only probe from the larger segment value of each pair.
    pruned_probes = _generate_probes(non_skewed, _NUM_SEGMENTS, max_distance).filter(
        F.col("bits") <= F.col("own_bits")
    )
    searches = (pruned_probes, _table(non_skewed, _NUM_SEGMENTS)), (
        _generate_probes(skewed, 1, max_distance),
        _table(distinct, 1),
    )
    distance = F.bit_count(F.col("source").bitwiseXOR(F.col("target")))
    return union_all(
        probes.join(index, ["segment", "bits"])
        .filter(distance.between(1, max_distance))
        .select("source", "target")
        for probes, index in searches
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, crowded_from: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and ``group``, identified by a representative fingerprint."""
    fingerprints = materialize(
        docs.select(document_key(), simhash(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    components = connected_components(
        find_similar_pairs(fingerprints, max_distance, crowded_from=crowded_from)
    )
    labelled = lookup(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return labelled.select(
        "document", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def _find_duplicates_to_drop(grouped: DataFrame) -> DataFrame:
    """Return each ``document`` with rows to drop: all, or all but one if it is canonical in its group (``leads``)."""
    canonical = F.min(F.struct(F.col("document.doc_id").isNull(), "document")).alias(
        "first"
    )
    groups = (
        grouped.groupBy("group")
        .agg(canonical, F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    is_canonical = (F.col("document") == F.col("first.document")).alias("leads")
    row_counts = (
        lookup(grouped, groups, ["group"], "inner")
        .groupBy("document", is_canonical)
        .count()
    )
    return row_counts.filter(~F.col("leads") | (F.col("count") > 1)).drop("count")


def _extract_segment(segment: int, num_segments: int) -> Column:
    width = _FINGERPRINT_BITS // num_segments
    return F.shiftrightunsigned(
        F.shiftleft("fingerprint", segment * width), _FINGERPRINT_BITS - width
    )


def _table(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Build the index that maps each (``segment``, ``bits``) key to its ``target`` fingerprints."""
    segments = F.array(
        *(_extract_segment(segment, num_segments) for segment in range(num_segments))
    )
    return fingerprints.select(
        F.col("fingerprint").alias("target"),
        F.posexplode(segments).alias("segment", "bits"),
    )


def _generate_probes(
    fingerprints: DataFrame, num_segments: int, max_distance: int
) -> DataFrame:
    """Enumerate the probe keys in a Hamming ball around each segment of each ``source`` fingerprint.

    The sum of (radius + 1) over the segments exceeds ``max_distance``, so every matching pair falls in some ball.
    """
    width = _FINGERPRINT_BITS // num_segments
    probe_dfs = []
    for segment in range(min(num_segments, max_distance + 1)):
        probes = fingerprints.select(
            F.col("fingerprint").alias("source"),
            F.lit(segment).alias("segment"),
            _extract_segment(segment, num_segments).alias("own_bits"),
            _extract_segment(segment, num_segments).alias("bits"),
            F.lit(-1).alias("flipped"),
        )
        # Flip bits in ascending order. Position ``width`` is a sentinel meaning no further flips.
        for _ in range((max_distance - segment) // num_segments):
            next_positions = F.sequence(
                F.least(F.col("flipped") + 1, F.lit(width)), F.lit(width)
            )
            flipped_bits = F.expr(
                f"if(flipped < {width}, bits ^ shiftleft(1L, flipped), bits)"
            )
            probes = probes.withColumn("flipped", F.explode(next_positions)).withColumn(
                "bits", flipped_bits
            )
        probe_dfs.append(probes.drop("flipped"))
    return union_all(probe_dfs)
