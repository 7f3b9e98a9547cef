"""Tests for column expressions, using Python's CSV, JSON and regex behavior as the reference."""

import csv
import io
import random
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel.functions import csv_text, json_text, numbers, text, times
from cupel.functions.columns import checksum
from tests.support import at, make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_split_line_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"é\t\\', k=rng.randrange(6)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, csv_text.split_line, buffer.getvalue().splitlines()) == records
    )


def test_split_line_matches_csv_reader_on_malformed_quoting(spark):
    lines = ['a,"cut off, here', 'a"b,c', '"a"b,c', ",,", '""']
    assert evaluate(spark, csv_text.split_line, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_missing_or_duplicate_csv_headers_get_positional_names(spark):
    header_names = csv_text.parse_header_names(F.lit("id,,id,name"))
    cases = {
        "1,2,3,4,5": {"id": "1", "_c1": "2", "_c2": "3", "name": "4", "_c4": "5"},
        '1,,"", x': {"id": "1", "_c1": None, "_c2": None, "name": " x"},
        "1": {"id": "1", "_c1": None, "_c2": None, "name": None},
    }
    assert_maps(
        spark, lambda line: csv_text.parse_csv_fields(line, header_names), cases
    )


def test_json_fields_parses_only_valid_json_objects(spark):
    invalid_objects = [
        '{"a": 1',
        '{"a": 1} tail',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    cases = {
        ' {"a": "x", "b": true, "c": null, "d": {"e": [1]}} ': {
            "a": "x",
            "b": "true",
            "c": None,
            "d": '{"e":[1]}',
        },
        "{}": {},
        **dict.fromkeys([*invalid_objects, "7", '"text"', "null", "", None]),
    }
    assert_maps(spark, json_text.json_fields, cases)


def test_json_number_literals_are_preserved(spark):
    literals = [
        "1.50",
        "-0",
        "0",
        "1e3",
        "12345678901234567890123",
        "0.10000000000000000001",
        "1E999",
        "17",
    ]
    cases = {
        f'{{"note": "7 \\" -8", "id": {number}, "z": "1"}}': number
        for number in literals
    }
    cases['{"id": "1.50"}'] = "1.50"
    assert_maps(
        spark,
        lambda line: json_text.restore_number_literals(
            line, json_text.json_fields(line)
        )["id"],
        cases,
    )


def test_parse_iso_timestamp_accepts_only_valid_naive_timestamps(spark):
    invalid = [
        "2026-02-30T00:00:00",
        "2026-01-01T24:00:00",
        "2026-01-01T00:00:60",
        "2026-01-01 00:00:00",
    ]
    other_formats = [
        "2026-01-01",
        "2026-01-01T00:00:00Z",
        " 2026-01-01T00:00:00",
        "2026-01-01T00:00:00\n",
        "now",
    ]
    cases = {
        "2026-03-08T02:30:00": at("2026-03-08T02:30:00"),
        "2024-02-29T23:59:59.1234567": at("2024-02-29T23:59:59.123456"),
        **dict.fromkeys([*invalid, *other_formats, None]),
    }
    assert_maps(spark, times.parse_iso_timestamp, cases)


def test_instant_round_trip_preserves_timestamps_in_session_dst_gap(spark):
    timestamps = [at("2026-03-08T02:30:00.000001"), at("1969-12-31T23:59:59.5"), None]
    restored = evaluate(
        spark,
        lambda value: times.from_instant(times.to_instant(value)),
        timestamps,
        "timestamp_ntz",
    )
    assert restored == timestamps


def test_timezone_aware_datetime_converts_to_utc_literal(spark):
    noon = datetime(2026, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp(noon)).first()[0] == at(
        "2026-01-01T10:00"
    )


def test_parse_duration():
    assert times.parse_duration("10 minutes") == timedelta(minutes=10)
    assert times.parse_duration(" 365D ") == timedelta(days=365)
    with pytest.raises(ValueError, match="3 months"):
        times.parse_duration("3 months")


def test_price_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        0.125: Decimal("0.13"),
        -0.125: Decimal("-0.13"),
        99999999.994: Decimal("99999999.99"),
        1e8: None,
    }
    assert_maps(spark, numbers.price, cases, "double")


def test_percentage_of_total_handles_zero_and_large_counts(spark):
    cases = {0: None, 2**63 - 1: 50.0, None: None}
    assert_maps(
        spark, lambda count: numbers.percentage_of_total(count, count), cases, "bigint"
    )


def test_statement_shape_normalizes_sql(spark):
    cases = {
        "SELECT  a1, 2b FROM t_3\tWHERE x = 1.5 ": "select a1, 2b from t_3 where x = ?",
        "x IN (1, 2 ,3,'it''s')": "x in (?)",
        "x = '' AND y = 'open 7": "x = ? and y = 'open ?",
        "1,,2": "?,,?",
        " ": "",
    }
    assert_maps(spark, text.statement_shape, cases)


def test_regex_patterns_handle_very_long_inputs(spark):
    values = ", ".join(map(str, range(100_000)))
    literal = "it''s" * 50_000
    long_predicate = f"x IN ({values}) AND y = '{literal}' AND z"
    assert evaluate(spark, text.statement_shape, [long_predicate]) == [
        "x in (?) and y = ? and z"
    ]
    assert evaluate(
        spark, text.count_email_addresses, ["a" * 500_000 + " @ made.up@shop.example"]
    ) == [1]


def test_count_email_addresses_matches_reference_regex(spark):
    # Concatenate synthetic fragments to generate valid addresses and near misses.
    rng = random.Random(2)
    samples = [
        "".join(rng.choices(["a", "bc", "@", ".", "-", " ", "7", "_", "x@y.zz"], k=12))
        for _ in range(1000)
    ]
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
    assert evaluate(spark, text.count_email_addresses, samples) == [
        len(pattern.findall(value)) for value in samples
    ]


def test_checksum_ignores_row_order_but_reflects_duplicates_and_null_position(spark):
    def compute_checksum(*rows):
        df = make_df(spark, rows, "a string, b string, tags map<string,string>")
        return df.agg(checksum(df.schema)).first()[0]

    left = ("x", None, {"k": "v"})
    right = (None, "x", {"k": "v"})
    assert compute_checksum(left, right) == compute_checksum(right, left)
    assert (
        len(
            {
                compute_checksum(left),
                compute_checksum(right),
                compute_checksum(left, left, left),
            }
        )
        == 3
    )
