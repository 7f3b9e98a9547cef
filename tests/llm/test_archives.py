"""Writing and reading web archives. The pages and the damaged files are made up for the tests."""

import base64
import gzip
import hashlib
import io
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cupel.llm.archives import build_warc_records, read_pages
from cupel.llm.warc_records import WarcError, encode_record, scan_records
from cupel.llm.warc_source import read_warc, write_warc
from tests.llm.support import initial_plan, random_text
from tests.support import assert_rows, make_df

FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n é"
)
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n over lines\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n",
]


def pages(spark, rows):
    df = make_df(spark, rows, "page_id bigint, url string, html string").coalesce(2)
    return df.withColumns(
        dict.fromkeys(("payload", "content", "original", "record_type"), F.lit("extra"))
    )


def scan_archive(content, read_blocks):
    records = scan_records(io.BufferedReader(io.BytesIO(content)), 0, len(content))
    return [
        (headers.get("warc-type"), block.read() if read_blocks else None)
        for _, headers, block in records
    ]


@pytest.mark.parametrize(("compression", "from_bytes"), [("gzip", 0), ("none", 1)])
def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, compression, from_bytes
):
    long_text = random_text(0, 200_000)
    archive_dir = f"file:{tmp_path}/web archives"
    rows = [
        (3, "http://a.example/\r\nWARC-Type: request", FAKE_WARC_RECORD),
        *[(-1, None, FAKE_WARC_RECORD)] * 2,
        (None, "", FAKE_WARC_RECORD),
        (4, "http://é.example", None),
        (5, "http://b.example", ""),
        (6, "http://c.example", long_text),
    ]
    write_warc(
        build_warc_records(pages(spark, rows), revisit_from_bytes=from_bytes),
        archive_dir,
        compression=compression,
    )
    expected = [
        (
            3,
            "http://a.example/  WARC-Type: request",
            "revisit",
            FAKE_WARC_RECORD.encode(),
            -1,
        ),
        *[(-1, "about:blank", "response", FAKE_WARC_RECORD.encode(), None)] * 2,
        (None, "about:blank", "revisit", FAKE_WARC_RECORD.encode(), -1),
        (4, "http://é.example", "response", b"", None),
        (
            5,
            "http://b.example",
            *(("response", b"", None) if from_bytes else ("revisit", b"", 4)),
        ),
        (6, "http://c.example", "response", long_text.encode(), None),
    ]
    assert_rows(read_pages(spark, archive_dir), expected)
    warc_bytes = b"".join(
        path.read_bytes()
        for path in (tmp_path / "web archives").iterdir()
        if path.suffix != ".offsets"
    )
    warc_bytes = gzip.decompress(warc_bytes) if compression == "gzip" else warc_bytes
    assert warc_bytes.count(FAKE_WARC_RECORD.encode()) == 2
    assert (
        warc_bytes.count(
            b"WARC-Payload-Digest: sha1:"
            + base64.b32encode(hashlib.sha1(FAKE_WARC_RECORD.encode()).digest())
        )
        == 4
    )


@pytest.mark.parametrize("read", [True, False])
@pytest.mark.parametrize(
    "content",
    [
        b"".join(EXTERNAL_WARC_RECORDS),
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS)),
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS)),
    ],
    ids=["plain", "one member each", "one member"],
)
def test_external_archive_blocks_can_be_read_or_skipped(content, read):
    blocks = [b"info", b"", b"HTTP/1.0 200 OK\r\n\r\nbody"] if read else [None] * 3
    assert scan_archive(content, read) == list(
        zip(["warcinfo", "metadata", "response"], blocks)
    )


@pytest.mark.parametrize("read", [True, False])
@pytest.mark.parametrize("compress", [True, False])
def test_truncated_or_malformed_archive_raises(compress, read):
    record = encode_record(
        {"WARC-Type": "resource"}, random_text(0, 9000).encode(), compress
    )
    for content in (record[:-100], record[:30], record + b"junk"):
        with pytest.raises(WarcError):
            scan_archive(content, read)


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupted = bytearray(
        encode_record(
            {"WARC-Type": "response"}, random_text(0, 9000).encode(), compress=True
        )
    )
    corrupted[-5000:-8] = bytes(4992)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + encode_record({"WARC-Type": "metadata"}, b"wanted", compress=True)
    )
    assert_rows(
        read_warc(spark, str(tmp_path), ["payload"], where="record_type = 'metadata'"),
        [(b"wanted",)],
    )
    assert_rows(
        read_warc(spark, str(tmp_path), ["record_type"]), [("response",), ("metadata",)]
    )
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_matches_spark_filter_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    read_records = partial(read_warc, spark, str(tmp_path / "a.warc"))
    assert " Filter " not in initial_plan(
        read_records(where="record_type IN ('a', 'b') AND content_length > 3")
    )
    cases = {
        "NOT target_uri LIKE 'ftp%'": ["response"],
        "target_uri IS NULL AND content_length >= 4": ["warcinfo"],
        "record_type NOT IN ('response', 'warcinfo')": ["metadata"],
        "NOT target_uri <=> 'http://a.example/' AND headers.note = 'folded over lines'": [
            "warcinfo"
        ],
        "string(payload) = 'body'": ["response"],
        "true": ["warcinfo", "metadata", "response"],
    }
    assert {
        condition: [row.record_type for row in read_records(where=condition).collect()]
        for condition in cases
    } == cases


def test_filters_on_shared_source_are_independent(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    records = read_warc(spark, str(tmp_path), ["record_type"])
    union_df = records.filter("record_type = 'warcinfo'").union(
        records.filter("record_type = 'response'")
    )
    assert_rows(union_df, [("warcinfo",), ("response",)])


def test_files_roll_over_and_split_without_duplicates_after_task_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This stands for the loss of an executor")

    schema = "record_id string, payload binary"
    rows = [(f"<{n}>", random_text(n, 3000).encode()) for n in range(60)]
    flaky_df = (
        make_df(spark, rows, schema).coalesce(1).mapInArrow(fail_first_attempt, schema)
    )
    write_warc(flaky_df, str(tmp_path), file_bytes=300_000)
    assert len(list(tmp_path.glob("[!.]*.warc.gz"))) == 2
    actual = read_warc(
        spark, str(tmp_path), ["record_id", "payload"], partition_bytes=100_000
    )
    actual = actual.withColumn("task", F.spark_partition_id()).collect()
    assert_rows([row[:2] for row in actual], rows)
    assert len({row.task for row in actual}) > 2
