"""Table property keys and helpers for interpreting their values."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from datetime import timedelta

from cupel.functions.times import parse_duration

COMMENT = "comment"
QUALITY = "quality"
WATERMARK = "watermark"
PII = "pii"
RETENTION = "retention"
CLASSIFICATION = "classification"
# JSON list of the groups with read access. If unset, everyone can read the table.
READERS = "readers"
# ``mask.<column>`` names the mask applied to that column.
MASK_PREFIX = "mask."
# SQL row filter for each group, stored as a single JSON object so that a new policy fully replaces the old one.
ROW_FILTERS = "row_filters"

# Masks enabled by the pii tag, keyed by column name. Raw input can contain anything, so it is fully redacted.
DEFAULT_MASKS = {
    "email": "email",
    "phone": "phone",
    **dict.fromkeys(("rescued_data", "line", "payload", "message_key"), "redact"),
}


def get_retention_period(properties: Mapping[str, str]) -> timedelta | None:
    """Return the table's retention period, or None if it is ``forever`` (the default)."""
    retention = properties.get(RETENTION, "forever")
    return None if retention.lower() == "forever" else parse_duration(retention)


def get_watermark_delay(properties: Mapping[str, str]) -> timedelta:
    """Return how far a change can lag the latest event time and still be processed by event-time jobs."""
    return parse_duration(properties.get(WATERMARK, "0s"))


def has_read_access(properties: Mapping[str, str], groups: Collection[str]) -> bool:
    """Return whether a user in ``groups`` is allowed to read the table."""
    return READERS not in properties or not set(groups).isdisjoint(
        json.loads(properties[READERS])
    )


def get_column_masks(
    properties: Mapping[str, str], columns: Collection[str]
) -> dict[str, str]:
    """Return the mask for each protected column: explicit masks, plus the defaults if the table is tagged as PII."""
    default_masks = {
        column: DEFAULT_MASKS[column.lower()]
        for column in columns
        if column.lower() in DEFAULT_MASKS
    }
    explicit_masks = {
        key.removeprefix(MASK_PREFIX): mask
        for key, mask in properties.items()
        if key.startswith(MASK_PREFIX)
    }
    return (
        {**default_masks, **explicit_masks}
        if properties.get(PII) == "true"
        else explicit_masks
    )


def get_row_policy(properties: Mapping[str, str]) -> dict[str, str] | None:
    """Return the row filter for each permitted group, or None if the table has no row-level policy."""
    return json.loads(properties[ROW_FILTERS]) if ROW_FILTERS in properties else None


def get_raw_line_properties(properties: Mapping[str, str]) -> dict[str, str]:
    """Return the properties for a table's raw input lines. They can't be row-filtered, so any row policy denies all."""
    inherited = {
        name: properties[name]
        for name in (PII, READERS, RETENTION, CLASSIFICATION)
        if name in properties
    }
    return {**inherited, ROW_FILTERS: "{}"} if ROW_FILTERS in properties else inherited
