"""Loading files and topics into bronze. All records here, the corrupted ones too, are made up for the tests."""

import gzip
import json
import os
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cupel.functions.columns import get_source_column
from cupel.sources.landing import SchemaEvolutionMode, LandingSource, file_name
from cupel.sources.records import rescued_keys
from cupel.sources.topic import MESSAGE_SCHEMA, TopicSource, from_kafka
from cupel.streaming.bronze import (
    UNREADABLE,
    SchemaDriftError,
    ingest_files,
    ingest_topic,
)
from tests.support import (
    MicroBatchSource,
    assert_rows,
    at,
    uncommit_last_batch,
    make_df,
    minute,
    settings,
    stopped_before_commit,
)

SCHEMA = "id string, amount double, at timestamp_ntz"


@pytest.fixture
def bronze(warehouse):
    return warehouse.table("bronze.things")


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def json_files(landing):
    return LandingSource(str(landing), schema=SCHEMA)


@pytest.fixture
def csv_files(landing):
    return LandingSource(
        str(landing), "csv", SCHEMA, SchemaEvolutionMode.RESCUE, csv_header=True
    )


def write_landing_file(landing_dir, name, *lines):
    (landing_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def collect_with_rescued_data(table):
    rows = table.read().select("id", "amount", "at", "rescued_data").collect()
    return [
        (*values, rescued and dict(sorted(json.loads(rescued).items())))
        for *values, rescued in rows
    ]


def test_schema_evolution_adds_columns_across_runs(json_files, landing, bronze):
    write_landing_file(
        landing,
        "1.json",
        '{"id": "a", "amount": 1, "at": "2026-03-08T02:30:00"}',
        " ",
        '{"id": "cut',
    )
    ingest_files(json_files, bronze)
    write_landing_file(
        landing, "2.json", *['{"gift": true, "id": 7.50, "ship.to": {"zip": 1}}'] * 2
    )
    ingest_files(json_files, bronze)
    bronze_df = bronze.read().select(
        "id", "amount", "at", "gift", "`ship.to`", file_name(F.col("file_path"))
    )
    evolved_row = ("7.50", None, None, "true", '{"zip":1}', "2.json")
    assert_rows(
        bronze_df,
        [
            ("a", 1.0, at("2026-03-08T02:30"), None, None, "1.json"),
            evolved_row,
            evolved_row,
        ],
    )
    assert_rows(bronze.side(UNREADABLE).read().select("line"), [('{"id": "cut',)])
    assert bronze.read().select("ingestion_ts").dropna().distinct().count() == 2


def test_ingests_files_exactly_once_after_crash_and_replay(json_files, landing, bronze):
    write_landing_file(landing, "1.json", '{"id": "a", "new": 1}', "junk")
    with stopped_before_commit(bronze):
        ingest_files(json_files, bronze)
    assert bronze.read().isEmpty()
    ingest_files(json_files, bronze)
    uncommit_last_batch(bronze)
    ingest_files(json_files, bronze)
    assert_rows(bronze.read().select("id", "new"), [("a", "1")])
    assert bronze.side(UNREADABLE).read().count() == 1


def test_ingests_old_compressed_and_nested_files(json_files, landing, bronze):
    write_landing_file(landing, "1.json", '{"id": "a"}')
    ingest_files(json_files, bronze)
    (landing / "day=1").mkdir()
    gzip_path = landing / "day=1" / "old.json.gz"
    gzip_path.write_bytes(gzip.compress(b'{"id": "b"}'))
    os.utime(gzip_path, (86_400, 86_400))
    ingest_files(json_files, bronze)
    assert_rows(bronze.read().select("id"), [("a",), ("b",)])


def test_missing_landing_directory_creates_empty_table(json_files, bronze):
    ingest_files(replace(json_files, path=f"{json_files.path}/not-yet"), bronze)
    assert bronze.read().columns == [
        "id",
        "amount",
        "at",
        "rescued_data",
        "file_path",
        "ingestion_ts",
    ]
    assert bronze.read().isEmpty()


def test_rescue_mode_captures_schema_mismatches(json_files, landing, bronze):
    lines = [
        '{"id": "a", "amount": "12.5", "at": "noon", "ID": "b", "none": null}',
        '{"id": "c", "amount": 2}',
        "[1]",
    ]
    write_landing_file(
        landing, "1.json", *lines, '{"amount": {"usd": 1}, "id": "d"}', "{}", ""
    )
    ingest_files(replace(json_files, evolution=SchemaEvolutionMode.RESCUE), bronze)
    expected = [
        ("a", None, None, {"ID": "b", "amount": "12.5", "at": "noon"}),
        ("c", 2.0, None, None),
        ("d", None, None, {"amount": '{"usd":1}'}),
        (None, None, None, {"_raw": "[1]"}),
        (None, None, None, None),
    ]
    assert_rows(collect_with_rescued_data(bronze), expected)


def test_rescued_data_preserves_precision_and_deduplicates_keys(
    json_files, landing, bronze
):
    big_decimal = "12345678901234567890.12"
    write_landing_file(
        landing,
        "1.json",
        f'{{"id": "a", "amount": 1.50, "big": {big_decimal}, "deep": {{"n": [{big_decimal}]}}, "x": 1, "x": 2}}',
    )
    ingest_files(replace(json_files, evolution=SchemaEvolutionMode.RESCUE), bronze)
    assert_rows(
        collect_with_rescued_data(bronze),
        [
            (
                "a",
                1.5,
                None,
                {"big": big_decimal, "deep": f'{{"n":[{big_decimal}]}}', "x": "1"},
            )
        ],
    )
    assert_rows(
        bronze.read().select(rescued_keys(F.col("rescued_data"))), [("big,deep,x",)]
    )


def test_fields_differing_only_in_case_get_separate_columns(
    json_files, landing, bronze
):
    write_landing_file(
        landing,
        "1.json",
        *['{"Gift_Wrap": "no"}'] * 2,
        '{"gift_wrap": true, "id": "a", "Id": "b", "file_path": "x"}',
    )
    ingest_files(json_files, bronze)
    write_landing_file(
        landing, "2.json", '{"gift_wrap": false, "GIFT_WRAP": 1, "": "nameless"}'
    )
    ingest_files(json_files, bronze)
    bronze_df = bronze.read()
    field_names = ["Gift_Wrap", "gift_wrap", "GIFT_WRAP", "id", "Id", ""]
    expected = [
        *[("no", None, None, None, None, None)] * 2,
        (None, "true", None, "a", "b", None),
        (None, "false", "1", None, None, "nameless"),
    ]
    assert_rows(
        bronze_df.select(*(get_source_column(bronze_df, name) for name in field_names)),
        expected,
    )
    assert_rows(
        bronze_df.select("file_path_2", "rescued_data").dropna("all"), [("x", None)]
    )


def test_schema_evolution_has_no_column_limit(json_files, landing, bronze):
    fields = {f"field_{i}": str(i) for i in range(1200)}
    write_landing_file(
        landing, "1.json", json.dumps(fields), json.dumps(fields), '{"gift_wrap": true}'
    )
    ingest_files(json_files, bronze)
    assert {*fields, "gift_wrap"} < set(bronze.read().columns)
    bronze_df = bronze.read().select("field_1199", "gift_wrap", "rescued_data")
    assert_rows(
        bronze_df, [("1199", None, None), ("1199", None, None), (None, "true", None)]
    )


def test_ignore_mode_discards_schema_mismatches(json_files, landing, bronze):
    write_landing_file(
        landing, "1.json", '{"id": "a", "amount": "many", "gift": true}', "junk"
    )
    ingest_files(replace(json_files, evolution=SchemaEvolutionMode.IGNORE), bronze)
    assert_rows(
        bronze.read().drop("file_path", "ingestion_ts"), [("a", None, None, None)]
    )


def test_glob_filters_files_and_preserves_file_names(json_files, landing, bronze):
    source = replace(json_files, path=f"{landing}/orders/*.json")
    (landing / "orders").mkdir()
    for name in ("other.JSON", "other.csv", "_hidden.json"):
        write_landing_file(landing / "orders", name, '{"id": "unwanted"}')
    assert not source.has_files(bronze.spark)
    write_landing_file(landing / "orders", "a b+c%20é.json", '{"id": "a"}')
    ingest_files(source, bronze)
    assert_rows(
        bronze.read().select("id", file_name(F.col("file_path"))),
        [("a", "a b+c%20é.json")],
    )


def test_plain_text_keeps_every_line(landing, bronze):
    write_landing_file(landing, "notes.txt", "first", "", " 2026-01-01 ")
    ingest_files(LandingSource(str(landing), "text"), bronze)
    assert_rows(bronze.read().select("value"), [("first",), ("",), (" 2026-01-01 ",)])


def test_reads_xml_by_row_tag(landing, bronze):
    source = LandingSource(str(landing), "xml", reader_options={"rowTag": "order"})
    for name, amount in (("1.xml", 5), ("2 b.xml", 19.99)):
        write_landing_file(
            landing,
            name,
            f"<orders><order><id>a</id><amount>{amount}</amount></order></orders>",
        )
        ingest_files(source, bronze)
    assert_rows(
        bronze.read().select("amount", file_name(F.col("file_path"))),
        [(5.0, "1.xml"), (19.99, "2 b.xml")],
    )


@pytest.mark.parametrize(
    "arrival", ["one batch", "one file per batch", "one file per run"]
)
def test_type_inference_is_independent_of_batching(
    json_files, landing, bronze, arrival
):
    source = replace(
        json_files, schema=None, max_files_per_batch=10 if arrival == "one batch" else 1
    )
    write_landing_file(landing, "1.json", '{"amount": 5}')
    if arrival == "one file per run":
        ingest_files(source, bronze)
    write_landing_file(landing, "2.json", '{"amount": 19.99}')
    ingest_files(source, bronze)
    assert_rows(
        bronze.read().select("amount", "rescued_data"), [(5.0, None), (19.99, None)]
    )


def test_fail_mode_raises_on_new_fields(json_files, landing, bronze):
    write_landing_file(landing, "1.json", '{"id": "a", "gift": true}')
    with pytest.raises(SchemaDriftError, match="gift"):
        ingest_files(replace(json_files, evolution=SchemaEvolutionMode.FAIL), bronze)
    assert bronze.read().isEmpty()


def test_csv_columns_are_mapped_by_per_file_header(csv_files, landing, bronze):
    write_landing_file(
        landing,
        "1.csv",
        "\ufeffid,amount,at",
        '"a,""b""",1.5,2026-01-01T00:00:00',
        "",
        " c",
        "d,,soon,extra",
    )
    write_landing_file(landing, "2.csv", "tier,id\r", "gold,e\r", "tier,id\r", '"",\r')
    write_landing_file(landing, "3.csv", "id,amount")
    ingest_files(csv_files, bronze)
    expected = [
        ('a,"b"', 1.5, at("2026-01-01"), None),
        (" c", None, None, None),
        ("d", None, None, {"_c3": "extra", "at": "soon"}),
        ("e", None, None, {"tier": "gold"}),
        ("id", None, None, {"tier": "tier"}),
        (None, None, None, None),
    ]
    assert_rows(collect_with_rescued_data(bronze), expected)


def test_reads_large_csv_in_multiple_splits(spark, csv_files, landing, bronze):
    write_landing_file(
        landing, "large.csv", "amount,id", *(f"{i},n{i}" for i in range(2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        ingest_files(csv_files, bronze)
    assert bronze.files().count() > 1
    assert_rows(
        bronze.read().select("id", "amount"), [(f"n{i}", float(i)) for i in range(2000)]
    )


def test_new_csv_headers_add_string_columns(csv_files, landing, bronze):
    source = replace(csv_files, evolution=SchemaEvolutionMode.ADD_COLUMNS)
    write_landing_file(landing, "1.csv", "id", "a")
    ingest_files(source, bronze)
    write_landing_file(landing, "2.csv", "phone,id,unused", "+0012,b,,beyond")
    ingest_files(source, bronze)
    assert_rows(
        bronze.read().select("id", "phone", "unused"),
        [("a", None, None), ("b", "+0012", None)],
    )
    assert "_c3" not in bronze.read().columns


def test_headerless_csv_uses_schema_column_order(csv_files, landing, bronze):
    write_landing_file(landing, "1.csv", "a,1", "b,2,,more")
    ingest_files(replace(csv_files, csv_header=False), bronze)
    assert_rows(
        collect_with_rescued_data(bronze),
        [("a", 1.0, None, None), ("b", 2.0, None, {"_c3": "more"})],
    )


def test_json_type_inference_tolerates_rare_invalid_values(json_files, landing, bronze):
    valid_record = {
        "id": "12",
        "amount": 1.5,
        "at": "2026-01-01T10:00:00",
        "count": 3,
        "gift": False,
        "day": "2026-01-02",
    }
    write_landing_file(
        landing,
        "1.json",
        *[json.dumps(valid_record)] * 30,
        json.dumps({**valid_record, "id": "13", "amount": "n/a"}),
    )
    ingest_files(replace(json_files, schema=None), bronze)
    bronze_df = bronze.read().select(*valid_record, "rescued_data").distinct()
    common_values = (at("2026-01-01T10:00"), 3, False, date(2026, 1, 2))
    assert_rows(
        bronze_df,
        [
            ("12", 1.5, *common_values, None),
            ("13", None, *common_values, '{"amount":"n/a"}'),
        ],
    )


def test_inferred_csv_schema_preserves_leading_zeros_and_rescues_new_fields(
    csv_files, landing, bronze
):
    source = replace(csv_files, schema=None)
    write_landing_file(landing, "1.csv", "id,zip", "1,01234")
    ingest_files(source, bronze)
    write_landing_file(landing, "2.csv", "id,tier", "2,gold")
    ingest_files(source, bronze)
    assert bronze.read().columns == [
        "id",
        "zip",
        "rescued_data",
        "file_path",
        "ingestion_ts",
    ]
    assert_rows(
        bronze.read().select("id", "zip", "rescued_data"),
        [(1, "01234", None), (2, None, '{"tier":"gold"}')],
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_self_describing_formats_preserve_column_types(
    spark, landing, bronze, file_format
):
    source = LandingSource(str(landing), file_format)
    for rows, schema in (
        ([(1,)], "id int"),
        ([(2, [1.5])], "id int, sizes array<double>"),
    ):
        make_df(spark, rows, schema).write.mode("append").format(file_format).save(
            str(landing / "[drop]")
        )
        ingest_files(source, bronze)
    assert_rows(
        bronze.read().select("id", "sizes", "rescued_data"),
        [(1, None, None), (2, [1.5], None)],
    )


def test_ingests_messages_exactly_once_with_parse_outcome(spark, tmp_path, bronze):
    topic = MicroBatchSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    source = TopicSource(SCHEMA, "parquet", {"path": str(tmp_path / "topic")})
    payloads = ['{"id": "é", "amount": 2}'.encode(), None, b'{"id": "\xff"}', b"{"]
    for offsets in ((0, 1), (2, 3)):
        topic.deliver(
            *(
                (0, offset, minute(offset), b"key", payloads[offset])
                for offset in offsets
            )
        )
        ingest_topic(source, bronze)
        uncommit_last_batch(bronze)
    outcomes = [
        ("parsed", "é"),
        ("tombstone", None),
        ("unreadable", None),
        ("unreadable", None),
    ]
    bronze_df = bronze.read().select("message_offset", "payload", "outcome", "id")
    assert_rows(
        bronze_df,
        [
            (offset, payloads[offset], *outcome)
            for offset, outcome in enumerate(outcomes)
        ],
    )


def test_from_kafka_maps_rows_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka(
        make_df(
            spark,
            [(b"k", b"v", "orders", 1, 2, datetime(2026, 1, 1, tzinfo=UTC))],
            schema,
        )
    )
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert_rows(messages_df, [(1, 2, at("2026-01-01"), b"k", b"v")])
