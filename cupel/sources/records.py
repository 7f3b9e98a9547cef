"""Schema inference and lossless schema enforcement for raw records."""

from __future__ import annotations

from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    Row,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cupel.functions.columns import SOURCE_FIELD, source_field
from cupel.functions.csv_text import POSITIONAL_NAME_PATTERN
from cupel.functions.json_text import (
    restore_number_literals,
    deduplicate_keys,
    json_fields,
)
from cupel.functions.times import parse_iso_timestamp
from cupel.sources.formats import RecordFormat, TypedFiles

RESCUED_DATA = "rescued_data"
CORRUPT_RECORD_KEY = "_raw"

# Minimum fraction of a field's values that must match a type for it to be inferred. The rest go to rescued_data.
MIN_TYPE_MATCH_RATIO = 0.95

# Reserved column names. A column named _metadata would shadow Spark's file metadata column.
_RESERVED_NAMES = ("", "_metadata", "_partition")
# JSON number syntax. A plus sign or leading zero indicates an identifier, such as a phone number, which stays a string.
_INTEGER_PATTERN = r"\A-?(?:0|[1-9]\d{0,17})\z"
_FLOAT_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)\z"
_ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
_VALUE_TYPES = ("boolean", "whole", "fractional", "timestamp", "date")


def conform_to_schema(
    records: DataFrame, record_format: RecordFormat, schema: StructType
) -> DataFrame:
    """Parse records into the columns of ``schema``, followed by ``rescued_data`` and ``file_path``.

    ``rescued_data`` is a JSON object of the raw values that have no matching column or don't match their column's
    type, or null if there are none. An unparseable line is stored there in full, under ``_raw``.
    """
    null_flags = F.array(
        *(F.col("_values")[name].isNull() for name in schema.names)
    ).cast("array<boolean>")
    source_names = F.lit([source_field(field) for field in schema]).cast(
        "array<string>"
    )

    def should_rescue(name: Column, raw_value: Column) -> Column:
        index = F.array_position(source_names, name).cast("int") - 1
        return raw_value.isNotNull() & F.coalesce(F.get(null_flags, index), F.lit(True))

    # Skip the per-field check in the common case where every field was parsed into a value.
    rescued_fields = F.when(
        F.col("fields").isNull(), F.create_map(F.lit(CORRUPT_RECORD_KEY), "line")
    ).when(
        F.size("fields") > F.size(F.array_remove(null_flags, True)),
        F.map_filter("fields", should_rescue),
    )
    rescued_json = F.when(
        F.size("_misfits") > 0, F.to_json(deduplicate_keys(F.col("_misfits")))
    )
    return (
        records.filter(~F.col("is_header"))
        .withColumn("_values", F.struct(*record_format.values(records, schema)))
        .withColumn("_misfits", rescued_fields)
        .select("_values.*", rescued_json.alias(RESCUED_DATA), "file_path")
    )


def rescued_keys(rescued_data: Column) -> Column:
    """Return the keys of a ``rescued_data`` object as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.json_object_keys(rescued_data)), ",")


def with_rescued_fields(df: DataFrame, *names: str) -> DataFrame:
    """Extract fields of ``rescued_data`` into string columns, which are null if it is not a valid JSON object."""
    raw_json = F.col(RESCUED_DATA)
    fields = F.col("_rescued")
    parsed_df = df.withColumn("_rescued", json_fields(raw_json)).withColumn(
        "_rescued", restore_number_literals(raw_json, fields)
    )
    return parsed_df.withColumns({name: fields[name] for name in names}).drop(
        "_rescued"
    )


def infer_schema_changes(
    records: DataFrame,
    record_format: RecordFormat,
    schema: StructType,
    reserved: Collection[str],
    infer_types: bool,
) -> tuple[list[StructField], list[str]]:
    """Return columns for the fields missing from ``schema``, in record order, and the names of columns to widen.

    New columns are strings unless ``infer_types`` is set or the files declare types. An inferred integer column is
    widened to double once a floating-point value appears. Spark column names are case-insensitive, so a field whose
    name collides with ``reserved`` or another new column gets a numeric suffix and keeps its source name in the column
    metadata. The most frequent spelling takes priority.
    """
    existing = {source_field(field): field for field in schema}
    fixed_names = [
        name
        for name, field in existing.items()
        if not (infer_types and field.dataType == LongType())
    ]
    fields_to_infer = F.map_filter("fields", lambda key, _: ~key.isin(fixed_names))
    fields_df = records.select(
        "line", F.posexplode(fields_to_infer).alias("position", "name", "text")
    )
    if record_format.has_spare_fields:
        fields_df = fields_df.filter(
            ~F.col("name").rlike(POSITIONAL_NAME_PATTERN)
            | F.col("name").isin(*existing)
        )
    type_counts = (
        [F.count_if(F.col("kind") == dtype).alias(dtype) for dtype in _VALUE_TYPES]
        if infer_types
        else []
    )
    field_stats = (
        fields_df.withColumn("kind", _infer_value_type(record_format))
        .groupBy("name")
        .agg(
            F.count("text").alias("values"),
            F.avg("position").alias("position"),
            *type_counts,
        )
        .collect()
    )

    def resolve_type(stats: Row) -> DataType:
        if isinstance(record_format, TypedFiles):
            return record_format.schema_of(records)[stats["name"]].dataType
        return _narrowest_type(stats) if infer_types else StringType()

    def has_floats(stats: Row) -> bool:
        return stats["fractional"] > 0 or isinstance(
            resolve_type(stats), (DoubleType, FloatType)
        )

    used_names = {*_RESERVED_NAMES, *map(str.lower, reserved)}
    new_fields = {}
    for stats in sorted(
        field_stats, key=lambda stats: (-stats["values"], stats["name"])
    ):
        if (name := stats["name"]) not in existing:
            column_name = _unique_name(name, used_names)
            used_names.add(column_name.lower())
            metadata = {SOURCE_FIELD: name} if column_name != name else None
            new_fields[stats["position"], name] = StructField(
                column_name, resolve_type(stats), metadata=metadata
            )
    widened = [
        existing[stats["name"]].name
        for stats in field_stats
        if stats["name"] in existing and has_floats(stats)
    ]
    return [new_fields[sort_key] for sort_key in sorted(new_fields)], widened


def _unique_name(name: str, used_names: Collection[str]) -> str:
    candidates = (f"{name}_{suffix}" for suffix in count(2))
    return (
        next(c for c in candidates if c.lower() not in used_names)
        if name.lower() in used_names
        else name
    )


def _infer_value_type(record_format: RecordFormat) -> Column:
    """Classify a field's ``text`` as one of ``_VALUE_TYPES``, or null for a plain string."""
    text = F.col("text")
    is_unquoted = ~record_format.is_marked_as_text(F.col("name"), text)
    return (
        F.when(text.isin("true", "false"), F.when(is_unquoted, "boolean"))
        .when(text >= "A", None)
        .when(text.rlike(_INTEGER_PATTERN), F.when(is_unquoted, "whole"))
        .when(text.rlike(_FLOAT_PATTERN), F.when(is_unquoted, "fractional"))
        .when(parse_iso_timestamp(text).isNotNull(), "timestamp")
        .when(text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull(), "date")
    )


def _narrowest_type(counts: Row) -> DataType:
    candidates = (
        (
            DoubleType() if counts["fractional"] else LongType(),
            counts["whole"] + counts["fractional"],
        ),
        (BooleanType(), counts["boolean"]),
        (TimestampNTZType(), counts["timestamp"]),
        (DateType(), counts["date"]),
    )
    min_matches = max(MIN_TYPE_MATCH_RATIO * counts["values"], 1)
    return next(
        (
            data_type
            for data_type, match_count in candidates
            if match_count >= min_matches
        ),
        StringType(),
    )
