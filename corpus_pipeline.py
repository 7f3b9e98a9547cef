"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and sequence packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the input columns. See each operator's docstring for how it handles nulls, empty texts and duplicate rows.
Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cupel.llm import queries
from cupel.llm.exact import drop_exact_copies
from cupel.llm.mixing import mix_sources
from cupel.llm.packing import assemble_sequences
from cupel.llm.simhash import drop_near_duplicates
from cupel.session import build_session, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return docs.filter(
        queries.build_quality_model(spark, docs, sf_dir).score() >= queries.MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_copies(docs, keep=queries.KEPT_COPY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping the smallest id per group. Texts without words form one group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their id."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, max_copies=queries.MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return the training sequence segments with their ids."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
