"""Monetary casts and ratios that return null instead of failing on overflow or division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price(amount: Column) -> Column:
    """Cast an amount to ``decimal(10,2)``, rounding half away from zero. Return null on overflow."""
    return amount.try_cast("decimal(10,2)")


def to_balance(amount: Column) -> Column:
    """Cast an amount like ``price``, but to ``decimal(20,2)`` so that totals fit."""
    return amount.try_cast("decimal(20,2)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if either is null or ``total`` is zero."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def percentage_of_total(part: Column, remainder: Column) -> Column:
    """Return ``part`` as a percentage of ``part + remainder``, adding them as doubles to avoid overflow."""
    return percentage(part, part.cast("double") + remainder)
