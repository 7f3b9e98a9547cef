"""The queries over whole tables, and the pipeline. The junk texts are made up for the tests."""

import zlib
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from cupel.llm import queries, sql
from cupel.session import run_concurrently, materialize
from tests.llm.support import EDGE_CASE_ROWS, write_corpus, random_text
from tests.support import assert_matches_sql, assert_rows, run_sql

EXPECTED_SCHEMAS = {
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.shuffled_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.repeats_removed: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.packed_sequences: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id",
    queries.near_copy_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.exact_copy_groups: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to",
    corpus_pipeline.run: "doc_id:bigint,start:bigint,length:bigint",
}


def test_empty_tables_return_empty_results_with_expected_schema(spark, tmp_path):
    def assert_empty_result(query, schema_prefix):
        result = query(spark, corpus_dir)
        assert result.schema.simpleString().startswith(f"struct<{schema_prefix}")
        assert result.collect() == []

    corpus_dir = write_corpus(spark, tmp_path, [])
    run_concurrently(
        spark,
        *(partial(assert_empty_result, *case) for case in EXPECTED_SCHEMAS.items()),
    )


@pytest.mark.parametrize(
    "name",
    ["repeats_removed", "nearest_embeddings", "exact_copy_groups", "archived_pages"],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), getattr(sql, name.upper()), data_dir
    )


def test_sharding_preserves_text_size_and_checksum(spark, data_dir):
    texts = run_sql("SELECT doc_id, encode(text) FROM documents", data_dir)
    sharded = queries.shuffled_shards(spark, data_dir).select(
        "doc_id", "size", "text_crc32"
    )
    assert_rows(
        sharded, [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    )


def test_fingerprints_are_sixteen_hex_digits(spark, tmp_path):
    groups = queries.near_copy_groups(
        spark, write_corpus(spark, tmp_path, [(1, None), (2, " "), (3, "Spark")])
    )
    expected_hex = spark.sql(
        "SELECT lower(lpad(hex(xxhash64('spark')), 16, '0'))"
    ).first()[0]
    assert_rows(groups, [(1, "0" * 16, 1), (2, "0" * 16, 1), (3, expected_hex, 3)])


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean = [
        (n, random_text(n, 80), "en", "rare" if n < 105 else "common")
        for n in range(100, 140)
    ]
    low_quality = [
        (n, random_text(n, 80).replace(" ", "### "), "en", "common")
        for n in range(200, 230)
    ]
    long_text = random_text(0, 5000)
    duplicates = [
        (300, long_text),
        (301, long_text.replace("w", "W", 1)),
        (302, f"{long_text} w1"),
    ]
    labels = [(row[0], int(row in clean)) for row in clean[5:] + low_quality[5:]]
    corpus_dir = write_corpus(
        spark, tmp_path, [*clean, *low_quality, *duplicates, *EDGE_CASE_ROWS], labels
    )
    docs = queries.read_table(spark, corpus_dir, "documents")
    input_dtypes, id_counts = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert set(id_counts["quality"]) >= {*range(100, 140), 300, 301, 302} and not set(
        id_counts["quality"]
    ) & set(range(200, 230))
    assert (
        {300, 8}
        <= set(id_counts["quality"] - id_counts["exact_dedup"])
        <= {300, 8, 1, -4}
    )
    assert {302} <= set(id_counts["exact_dedup"] - id_counts["near_dedup"]) <= {302, 3}
    assert [id_counts["mixing"][n] for n in range(100, 105)] == [3] * 5
    packed = docs.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert (
        sum(
            (Counter({doc_id: length / tokens}) for doc_id, tokens, length in packed),
            Counter(),
        )
        == id_counts["mixing"]
    )
