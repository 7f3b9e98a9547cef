"""Reconciliation of orders against the finance ledger in an external warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import to_balance


def find_ledger_mismatches(orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the orders that differ between the shop and the ledger, with the mismatch type in ``finding``.

    Bookings should sum to the order amount for a completed order, and to zero for any other order. The ledger has no
    unique constraints, so exact duplicate entries are removed before summing.
    """
    expected_amount = F.col("expected_amount")
    booked_amount = F.col("booked_amount")
    amount_due = F.when(
        F.col("order_status") == "COMPLETED", F.col("amount")
    ).otherwise(0)
    expected = orders.select(
        "order_id",
        to_balance(amount_due).alias("expected_amount"),
        F.lit(True).alias("is_order"),
    )
    booked = (
        bookings.filter(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(to_balance(F.zeroifnull(F.sum(booked_amount))).alias("booked_amount"))
    )
    mismatch_type = (
        F.when(F.col("is_order").isNull(), "only_in_warehouse")
        .when(booked_amount.isNull() & ~expected_amount.eqNullSafe(0), "not_booked")
        .when(
            booked_amount.isNotNull() & ~expected_amount.eqNullSafe(booked_amount),
            "amount_differs",
        )
    )
    return (
        expected.join(booked, "order_id", "full")
        .select(
            "order_id", mismatch_type.alias("finding"), expected_amount, booked_amount
        )
        .filter(F.col("finding").isNotNull())
    )
