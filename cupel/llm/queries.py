"""Queries that run each corpus operator with production settings on a full table from an export directory.

Results contain digests instead of texts, so two runs can be compared without transferring the corpus again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.archives import build_warc_records, read_pages, sha1_base32
from cupel.llm.documents import text
from cupel.llm.exact import find_exact_duplicates
from cupel.llm.language import identify_languages, train_language_model
from cupel.llm.mixing import plan_mix
from cupel.llm.packing import PackingConfig, pack_documents
from cupel.llm.quality import QualityModel, train_quality_model
from cupel.llm.search import quantize, top_k_inner_products
from cupel.llm.sharding import shuffle_into_shards
from cupel.llm.simhash import find_near_duplicates
from cupel.llm.substrings import remove_repeats
from cupel.llm.tokens import read_vocabulary
from cupel.llm.warc_source import write_warc
from cupel.session import new_shared_folder_path
from cupel.sources.datasets import dataset_path

MIN_QUALITY = 0.3
SHARDS = 24
REPEAT_WORDS = 35
VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
LAYOUT = PackingConfig(tiers=(256, 512, 1024))
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS, MAX_COPIES = (5, 2, 1), 3
KEPT_COPY = "largest"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def build_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on ``docs``, holding out one of five label folds."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return train_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(docs, read_vocabulary(VOCABULARY), END_ID, LAYOUT)
    placement_cols = ["sequence_id", "offset", "tier", "step_id", "device"]
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *placement_cols,
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = build_quality_model(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts. ``size`` is the text's byte length plus 8 for the id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(text()).cast("long") + 8).alias("size"),
        F.crc32(text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "accepted",
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated in the corpus and return each document's word counts and remaining-text digest."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by fixed-point inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("embedding")
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10, skip_own_id=True
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mixture the size of the full corpus."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_copies=MAX_COPIES
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The document with the largest id in each group is kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep=KEPT_COPY
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives in the shared directory and return each page's record metadata."""
    archive_dir = new_shared_folder_path(spark, "archives")
    write_warc(build_warc_records(read_table(spark, data_dir, "pages")), archive_dir)
    return read_pages(spark, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
