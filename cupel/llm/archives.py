"""Convert web pages to WARC records with deduplicated payloads, and read archives back into pages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.warc_source import read_warc
from cupel.operators.joins import lookup
from cupel.session import materialize

PAGE_ID_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _RADIX_DIGITS, _BASE32_DIGITS)


def build_warc_records(
    pages_df: DataFrame,
    *,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each row of ``pages_df`` (``page_id``, ``url``, ``html``) into a record for ``write_warc``.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the rest become revisit records that refer to it and store no payload. Null HTML is treated
    as an empty payload, and a null or empty URL becomes ``about:blank``. Null ids sort last. Duplicate input rows
    produce duplicate records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    by_digest = payloads_df.filter(F.length("payload") >= revisit_from_bytes).groupBy(
        "content"
    )
    duplicates_df = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    payloads_df = lookup(
        payloads_df,
        materialize(duplicates_df.drop("pages"), "shared-payloads"),
        ["content"],
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    return payloads_df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", warc_date).alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias(
            "target_uri"
        ),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, _record_id("original", warc_date)).alias("refers_to"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.create_map(F.lit(PAGE_ID_HEADER), F.col("page_id").cast("string")).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archives as ``page_id``, ``url``, ``record_type``, full ``payload`` and ``refers_to`` (original page id).

    A revisit gets the payload of the response it refers to, or null if that response is missing. Other record types
    are skipped. Only payloads referenced by a revisit are included in the join with the revisits.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")

    def read_records(record_type: str, *columns: str) -> DataFrame:
        required_columns = ["record_type", "headers", "target_uri", *columns]
        records_df = read_warc(
            spark, path, required_columns, where=F.col("record_type") == record_type
        )
        return records_df.select(
            page_id, F.col("target_uri").alias("url"), "record_type", *columns
        )

    revisits_df = materialize(
        read_records("revisit", "refers_to").withColumnRenamed(
            "refers_to", "record_id"
        ),
        "revisits",
    )
    referenced_df = read_records("response", "record_id", "payload").join(
        revisits_df.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals_df = referenced_df.dropDuplicates(["record_id"]).selectExpr(
        "record_id", "payload", "page_id AS refers_to"
    )
    resolved_df = lookup(revisits_df, originals_df, ["record_id"]).drop("record_id")
    return read_records("response", "payload").unionByName(
        resolved_df, allowMissingColumns=True
    )


def _record_id(page_id_col: str, warc_date: str) -> Column:
    """Build a deterministic UUID from the page id, content digest and capture time."""
    digest = F.md5(
        F.concat_ws("/", F.lit(warc_date), "content", F.col(page_id_col).cast("string"))
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
