"""File format readers that produce a common record structure.

A record has the raw ``line``, its ``file_path``, and ``fields``, a map from field name to string value that is null
if the line cannot be parsed. A record marked ``is_header`` only supplies field names and produces no data row. This
keeps the stream's schema fixed regardless of the fields in the files, and lets all formats share one implementation
of schema evolution, rescued data handling and type inference.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cupel.functions.columns import column, source_field
from cupel.functions.csv_text import parse_csv_fields, parse_header_names
from cupel.functions.json_text import (
    restore_number_literals,
    is_definitely_unquoted,
    json_fields,
    parse_object,
)
from cupel.functions.text import is_blank
from cupel.functions.times import TIME_TYPES, parse_iso_timestamp
from cupel.operators.joins import lookup
from cupel.session import materialize


class RecordFormat(Protocol):
    """Interface for parsing a file format into records and extracting typed values from them."""

    # Whether positionally named fields are extra values beyond the known columns and should not become new columns.
    has_spare_fields: bool

    def stream(
        self, spark: SparkSession, path: str, options: dict[str, str]
    ) -> DataFrame:
        """Stream the raw content of the files under ``path``."""

    def records(self, batch: DataFrame) -> DataFrame:
        """Parse a micro-batch from ``stream`` into records."""

    def values(self, records: DataFrame, schema: StructType) -> list[Column]:
        """Return a typed column for each field in ``schema``; values that are missing or cannot be cast are null."""

    def is_marked_as_text(self, field_name: Column, raw_value: Column) -> Column:
        """Check whether the format explicitly types a field as a string, even if its value looks numeric."""


@dataclass(frozen=True)
class JsonLines:
    """Reader for newline-delimited JSON objects, where ``columns`` is the target table's schema."""

    columns: StructType
    has_spare_fields = False

    def stream(
        self, spark: SparkSession, path: str, options: dict[str, str]
    ) -> DataFrame:
        return (
            spark.readStream.options(**options)
            .text(path)
            .select(F.col("value").alias("line"), _file_path())
        )

    def records(self, batch: DataFrame) -> DataFrame:
        return self.with_fields(batch.filter(~is_blank(F.col("line")))).withColumn(
            "is_header", F.lit(False)
        )

    def with_fields(self, lines: DataFrame) -> DataFrame:
        """Parse each ``line`` into ``fields``, preserving numeric literals as written except in double columns."""
        doubles = [
            source_field(field)
            for field in self.columns
            if field.dataType == DoubleType()
        ]
        parsed = lines.withColumn("fields", json_fields(F.col("line")))
        return parsed.withColumn(
            "fields",
            restore_number_literals(F.col("line"), F.col("fields"), but_for=doubles),
        )

    def values(self, records: DataFrame, schema: StructType) -> list[Column]:
        line, fields = F.col("line"), F.col("fields")

        def extract_value(field: StructField) -> Column:
            name = source_field(field)
            text = fields[name]
            if isinstance(field.dataType, StringType):
                return text
            if isinstance(field.dataType, TIME_TYPES):
                return _cast_text(text, field.dataType)
            reparsed = F.when(
                text.isNotNull(),
                parse_object(line, StructType().add(name, field.dataType))[name],
            )
            if isinstance(field.dataType, (IntegralType, DoubleType)):
                return F.when(
                    is_definitely_unquoted(line, text), text.try_cast(field.dataType)
                ).otherwise(reparsed)
            return reparsed

        return [extract_value(field).alias(field.name) for field in schema]

    def is_marked_as_text(self, field_name: Column, raw_value: Column) -> Column:
        variant_type = F.schema_of_variant(
            F.try_parse_json("line").try_cast("map<string,variant>")[field_name]
        )
        return F.when(
            is_definitely_unquoted(F.col("line"), raw_value), False
        ).otherwise(variant_type == "STRING")


@dataclass(frozen=True)
class CsvLines:
    """Reader for single-line CSV records. Field names come from each file's header, or by position from ``names``."""

    header: bool
    names: Sequence[str] = ()

    @property
    def has_spare_fields(self) -> bool:
        return self.header or bool(self.names)

    def stream(
        self, spark: SparkSession, path: str, options: dict[str, str]
    ) -> DataFrame:
        lines = spark.readStream.options(**options).text(path)
        return lines.select(
            F.col("value").alias("line"), _file_path(), "_metadata.file_block_start"
        )

    def records(self, batch: DataFrame) -> DataFrame:
        if self.header:
            lines = self._under_headers(batch)
        else:
            field_names = F.lit(list(self.names)).cast("array<string>")
            lines = batch.withColumns({"names": field_names, "is_header": F.lit(False)})
        fields = parse_csv_fields(
            F.when(F.col("is_header"), "").otherwise(F.col("line")), F.col("names")
        )
        return lines.filter(~is_blank(F.col("line"))).select(
            "line", "file_path", fields.alias("fields"), "is_header"
        )

    def values(self, records: DataFrame, schema: StructType) -> list[Column]:
        return _cast_text_fields(schema)

    def is_marked_as_text(self, field_name: Column, raw_value: Column) -> Column:
        return F.lit(False)

    @staticmethod
    def _under_headers(batch: DataFrame) -> DataFrame:
        """Join each file's header to all of its lines, so a large file can still be read in multiple splits.

        The headers are materialized first so Spark knows their size and can broadcast them to avoid a shuffle.
        """
        lines = batch.withColumn(
            "position",
            F.when(F.col("file_block_start") == 0, F.monotonically_increasing_id()),
        )
        headers = (
            lines.filter(F.col("position").isNotNull())
            .groupBy("file_path")
            .agg(
                F.min("position").alias("header_position"),
                F.min_by("line", "position").alias("header"),
            )
            .select(
                "file_path",
                "header_position",
                parse_header_names(F.col("header")).alias("names"),
            )
        )
        is_header = F.col("position").eqNullSafe(F.col("header_position"))
        return lookup(
            lines, materialize(headers, "headers"), ["file_path"], "inner"
        ).withColumn("is_header", is_header)


@dataclass(frozen=True)
class TextLines:
    """Reader for plain text. Every line, even if blank, becomes a record with a single field named by ``name``."""

    name: str = "value"
    has_spare_fields = False

    def stream(
        self, spark: SparkSession, path: str, options: dict[str, str]
    ) -> DataFrame:
        return (
            spark.readStream.options(**options)
            .text(path)
            .select(F.col("value").alias("line"), _file_path())
        )

    def records(self, batch: DataFrame) -> DataFrame:
        return batch.withColumns(
            {
                "fields": F.create_map(F.lit(self.name), "line"),
                "is_header": F.lit(False),
            }
        )

    def values(self, records: DataFrame, schema: StructType) -> list[Column]:
        return _cast_text_fields(schema)

    def is_marked_as_text(self, field_name: Column, raw_value: Column) -> Column:
        return F.lit(True)


@dataclass(frozen=True)
class TypedFiles:
    """Reader for any format whose schema Spark can infer, such as Parquet, ORC or XML.

    The stream contains only file paths. Each micro-batch infers the schema from its own files, without rescanning
    previously loaded ones.
    """

    name: str
    options: Mapping[str, str]
    has_spare_fields = False

    def stream(
        self, spark: SparkSession, path: str, options: dict[str, str]
    ) -> DataFrame:
        binary_file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return spark.readStream.load(
            path, "binaryFile", binary_file_schema, **options
        ).select("path")

    def records(self, batch: DataFrame) -> DataFrame:
        # Escape special characters because Spark interprets paths as glob patterns.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for (path,) in batch.collect()
        ]
        df, column_names, file_path = batch, [], F.col("path").alias("file_path")
        if paths:
            df = batch.sparkSession.read.load(
                paths, self.name, **{"mergeSchema": "true", **self.options}
            )
            column_names, file_path = df.columns, _file_path()
        map_args = [
            expr
            for name in column_names
            for expr in (F.lit(name), column(name).cast("string"))
        ]
        return df.select(
            F.struct(*map(column, column_names)).alias("row"),
            F.create_map(*map_args).cast("map<string,string>").alias("fields"),
            F.lit(None).cast("string").alias("line"),
            F.lit(False).alias("is_header"),
            file_path,
        )

    def values(self, records: DataFrame, schema: StructType) -> list[Column]:
        source = self.schema_of(records)

        def extract_value(field: StructField) -> Column:
            if (name := source_field(field)) not in source.names:
                return F.lit(None).cast(field.dataType)
            converted = F.col("row")[name].try_cast(field.dataType)
            # Casting to an integer truncates fractions. Return null for such values so they are rescued instead.
            lossy = isinstance(field.dataType, IntegralType) and isinstance(
                source[name].dataType, FractionalType
            )
            return (
                F.when(converted == F.col("row")[name], converted)
                if lossy
                else converted
            )

        return [extract_value(field).alias(field.name) for field in schema]

    def is_marked_as_text(self, field_name: Column, raw_value: Column) -> Column:
        return F.lit(True)

    @staticmethod
    def schema_of(records: DataFrame) -> StructType:
        """Return the schema of the source files."""
        return records.schema["row"].dataType


def _file_path() -> Column:
    """Return a row's decoded source file path. Spark provides a URI, in which ``+`` is literal rather than a space."""
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri).alias("file_path")


def _cast_text_fields(schema: StructType) -> list[Column]:
    return [
        _cast_text(F.col("fields")[source_field(field)], field.dataType).alias(
            field.name
        )
        for field in schema
    ]


def _cast_text(text: Column, data_type: DataType) -> Column:
    return (
        parse_iso_timestamp(text)
        if isinstance(data_type, TimestampNTZType)
        else text.try_cast(data_type)
    )
