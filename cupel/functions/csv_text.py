"""Parsing of CSV lines whose field count and order vary between files.

Spark's CSV reader assigns fields by position using one schema for all files, and drops any extra fields. These
expressions keep every field and name it from its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIONAL_NAME_PATTERN = r"\A_c\d+\z"

# Matches a comma and a field. A quoted part may contain commas and doubled quotes; if unclosed, it ends with the line.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?+[^,]*+)'
_QUOTED_PART_PATTERN = r'\A"((?:[^"]++|"")*+)"?'


def split_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields, preserving whitespace."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, _QUOTED_PART_PATTERN, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_header_names(line: Column) -> Column:
    """Parse the column names in a header line. Empty, duplicate and positional (``_c<n>``) names become null."""
    header_names = split_line(line)

    def nullify_invalid_name(name: Column, index: Column) -> Column:
        is_first_occurrence = F.array_position(header_names, name) == index + 1
        return F.when(
            (name != "") & is_first_occurrence & ~name.rlike(POSITIONAL_NAME_PATTERN),
            name,
        )

    return F.transform(header_names, nullify_invalid_name)


def parse_csv_fields(line: Column, names: Column) -> Column:
    """Parse a line into a map keyed by ``names``, or ``_c<index>`` if unnamed. Empty and missing values are null."""

    def to_entry(field: Column, index: Column) -> Column:
        name = F.coalesce(field["name"], F.concat(F.lit("_c"), index.cast("string")))
        return F.struct(
            name.alias("name"),
            F.when(field["value"] != "", field["value"]).alias("value"),
        )

    return F.map_from_entries(
        F.transform(
            F.arrays_zip(names.alias("name"), split_line(line).alias("value")), to_entry
        )
    )
