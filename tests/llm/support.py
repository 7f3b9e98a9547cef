"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row document key size order partition rank target content range run words seeds repeats fingerprint group label
    score features logits rate copies priority repeat pool tier start ids kept keep_id place n_words
""".split()


def random_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


# Nulls in each column, blank texts, a very long text and a very long word, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (-4, "One", "en", None),
    (5, "ÉCOLE 日本語 no\xa0break \x00 \x1f 😀 İ", "fr", "é"),
    (6, random_text(6, 70_000), "en", "a"),
    (7, "x" * 20_000, None, "b"),
    *[(8, random_text(8, 60), "en", "b")] * 2,
    (9, random_text(9, 50), "en", "b"),
    (9, random_text(10, 50), "en", "b"),
    (None, random_text(11, 50), "en", "a"),
    (2**63 - 1, "oNE", "en", "a"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from tuples (language and source optional), adding columns with conflicting names."""
    docs_df = make_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(num_partitions)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def write_corpus(
    spark: SparkSession,
    export_dir: Path,
    docs: Iterable[tuple],
    labels: Iterable[tuple] = (),
) -> str:
    """Export the given documents and quality labels, plus empty embeddings and pages, and return the path."""
    tables = {
        "documents": documents(spark, docs),
        "labels": make_df(spark, list(labels), "doc_id bigint, quality int"),
        "embeddings": make_df(spark, [], "vec_id bigint, embedding array<float>"),
        "pages": make_df(spark, [], "page_id bigint, url string, html string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(export_dir / f"{name}.parquet"))
    return str(export_dir)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def initial_plan(df: DataFrame) -> str:
    """Return a query's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
