"""Regex helpers for free text. All patterns run in linear time, so values can be scanned in full."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQL_NORMALIZATION_RULES = (
    (
        r"(?:'[^']*+')++",
        "?",
    ),  # string literals; a doubled quote is matched as two adjacent literals
    (
        r"(?<![A-Za-z0-9_])[0-9]++(?![A-Za-z_])",
        "?",
    ),  # numbers that are not part of an identifier
    (r"\s++", " "),
    (r"\?(?: ?[,.] ?\?)++", "?"),  # lists and decimals
)

# Matching just one character of the local part finds the same addresses and avoids rescanning long words.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def statement_shape(statement: Column) -> Column:
    """Normalize a SQL statement: lowercase it, collapse whitespace and replace literals and literal lists with ``?``."""
    for pattern, replacement in _SQL_NORMALIZATION_RULES:
        statement = F.regexp_replace(statement, pattern, replacement)
    return F.lower(F.trim(statement))


def count_email_addresses(text: Column) -> Column:
    """Count non-overlapping email addresses, scanning left to right. Return 0 for null input."""
    return F.when(
        text.contains("@"), F.regexp_count(text, F.lit(_EMAIL_PATTERN))
    ).otherwise(0)
