"""Schema drift detection for archived landing files, represented as one row per line."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.csv_text import (
    POSITIONAL_NAME_PATTERN,
    parse_csv_fields,
    parse_header_names,
)
from cupel.functions.json_text import json_fields
from cupel.functions.text import is_blank
from cupel.operators.joins import lookup
from cupel.session import materialize


def json_drift(lines_df: DataFrame, declared_fields: Collection[str]) -> DataFrame:
    """Report undeclared non-null top-level JSON fields, with record and file counts and first/last landing times."""
    non_null_keys = F.map_keys(
        F.map_filter(
            json_fields(F.col("line_text")), lambda _, value: value.isNotNull()
        )
    )
    return _summarize_undeclared_fields(
        lines_df.withColumn("key", F.explode(F.array_distinct(non_null_keys))),
        declared_fields,
    )


def csv_drift(lines_df: DataFrame, declared_fields: Collection[str]) -> DataFrame:
    """Report undeclared CSV fields, as in ``json_drift``. Only files with an undeclared header name are parsed."""
    line = F.col("line_text")
    headers_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_name", parse_header_names(line).alias("names")
    )
    drifted_df = materialize(
        headers_df.filter(
            F.exists("names", lambda name: ~name.isin(list(declared_fields)))
        ),
        "headers",
    )
    records_df = lookup(
        lines_df.filter((F.col("line_no") > 1) & ~is_blank(line)),
        drifted_df,
        ["file_name"],
        "inner",
    )
    fields_df = records_df.select(
        "*", F.explode(parse_csv_fields(line, F.col("names")))
    )
    return _summarize_undeclared_fields(
        fields_df.filter(
            F.col("value").isNotNull() & ~F.col("key").rlike(POSITIONAL_NAME_PATTERN)
        ),
        declared_fields,
    )


def _summarize_undeclared_fields(
    fields_df: DataFrame, declared_fields: Collection[str]
) -> DataFrame:
    return (
        fields_df.filter(~F.col("key").isin(list(declared_fields)))
        .groupBy(F.col("key").alias("field_name"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
