"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def words() -> Column:
    """Split the document text into an array of words."""
    return F.regexp_extract_all(text(), F.lit(WORD_PATTERN), 0)


def word_count() -> Column:
    """Return the number of words in a document."""
    return F.size(words()).cast("long")


def document_key() -> Column:
    """Build the ``document`` key: the id plus a 64-bit text checksum to distinguish rows with null or duplicate ids.

    The struct is never null and always equals itself, so it is a safe join key. It is cast to the exact type it has
    when read back from an intermediate table, because a cast in the join would add a shuffle.
    """
    return (
        F.struct("doc_id", F.xxhash64(text()))
        .cast("struct<doc_id: bigint, checksum: bigint>")
        .alias("document")
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), determined only by the seed and keys."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52
