"""Strict parsing of JSON objects stored in string columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches numbers that Spark may have reformatted while parsing, e.g. 1.50 to 1.5 or -0 to 0.
_REFORMATTED_TOKEN_PATTERN = r'(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")'
_REFORMATTED_NUMBER_PATTERN = rf"\A(?:{_REFORMATTED_TOKEN_PATTERN}\z|(?s)(?=[\[{{]).*?[\[,:]{_REFORMATTED_TOKEN_PATTERN}[\]}},])"
_NUMBER_MARKER = "number-4b1f0e7c92d6a385:"
# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def parse_object(text: Column, schema: DataType) -> Column:
    """Parse exactly one JSON object into a struct or map. Return null for any other input.

    Spark stops after the first value and ignores trailing content. Wrapping the text as the first of two array
    elements forces all of it to be validated.
    """
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(",null]")),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )
    return F.get(
        F.transform(
            F.array(elements), lambda parsed: F.when(F.size(parsed) == 2, parsed[0])
        ),
        0,
    )


def json_fields(text: Column) -> Column:
    """Parse the top-level fields into a map of strings. Return null if the text is not a JSON object."""
    return parse_object(text, MapType(StringType(), StringType()))


def restore_number_literals(
    text: Column, fields: Column, but_for: Collection[str] = ()
) -> Column:
    """Restore the original number formatting from ``text`` in its ``json_fields``, including in nested values.

    Only rows with a value that looks reformatted are reparsed, with their numbers encoded as marker-prefixed strings.
    Fields listed in ``but_for`` never trigger a reparse.
    """

    def may_be_reformatted(entry: Column) -> Column:
        # Letters sort after digits and signs, so cheap comparisons let most values skip the regex.
        value = entry["value"]
        is_candidate = (
            (value < "A") | value.startswith("[") | value.startswith("{")
        ) & ~entry["key"].isin(*but_for)
        return is_candidate & value.rlike(_REFORMATTED_NUMBER_PATTERN)

    marked = F.from_json(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'),
        "map<string,string>",
    )
    restored = F.transform_values(
        marked,
        lambda _, value: F.regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1"),
    )
    return F.when(
        F.exists(F.map_entries(fields), may_be_reformatted), restored
    ).otherwise(fields)


def deduplicate_keys(fields: Column) -> Column:
    """Keep the first entry per key in a ``json_fields`` map. JSON allows duplicate keys, and Spark keeps them all."""
    keys = F.map_keys(fields)
    first_entries = F.filter(
        F.map_entries(fields),
        lambda entry, i: F.array_position(keys, entry["key"]) == i + 1,
    )
    return F.map_from_entries(first_entries)


def is_definitely_unquoted(text: Column, value: Column) -> Column:
    """Return true if a ``json_fields`` value was definitely not a JSON string, without reparsing ``text``."""
    return ~(
        text.contains("\\")
        | value.startswith('"')
        | text.contains(F.concat(F.lit('"'), value, F.lit('"')))
    )
