"""Order history queries. All take valid order changes, which may still contain duplicates and conflicting versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.numbers import to_balance
from cupel.functions.times import MICROS_PER_HOUR, day_of, micros_between, timestamp
from cupel.operators.changes import (
    END_AT,
    START_AT,
    max_row_per_key,
    latest_rows,
    drop_unchanged_versions,
)
from cupel.operators.medians import summarize
from cupel.operators.ordered import Timeline, apply_over_timelines

_ORDER_STATE_COLUMNS = (
    "customer_id",
    "product_id",
    "amount",
    "country_code",
    "order_status",
)


def get_state_as_of(changes_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each order effective at ``as_of``, flagged as ``restated`` if it was only ingested later.

    A single aggregation finds the last version up to ``as_of`` and the first after it, without building the history.
    """
    as_of_ts = timestamp(as_of)
    updated_at = F.col("updated_at")
    is_effective = updated_at <= as_of_ts
    return (
        changes_df.groupBy("order_id")
        .agg(
            F.max(
                F.when(
                    is_effective,
                    F.struct(updated_at.alias(START_AT), *_ORDER_STATE_COLUMNS),
                )
            ).alias("version"),
            F.min(F.when(~is_effective, updated_at)).alias(END_AT),
            F.max(
                F.when(is_effective & (F.col("ingestion_ts") <= as_of_ts), updated_at)
            ).alias("known_then"),
        )
        .filter(F.col("version").isNotNull())
        .select("order_id", "version.*", END_AT, "known_then")
        .withColumn("restated", ~F.col("known_then").eqNullSafe(F.col(START_AT)))
        .select("order_id", *_ORDER_STATE_COLUMNS, START_AT, END_AT, "restated")
    )


def compute_status_transitions(changes_df: DataFrame) -> DataFrame:
    """Count each order status transition and summarize the hours spent in the previous status."""

    def get_closed_intervals(df: DataFrame, timeline: Timeline) -> DataFrame:
        versions_df = max_row_per_key(df, ["order_id", "updated_at"]).select(
            "order_id", "updated_at", "order_status"
        )
        status_changes_df = drop_unchanged_versions(
            versions_df.dropna(), timeline, ["order_status"]
        )
        lead_columns = {
            "to_status": F.col("order_status"),
            "left_at": F.col("updated_at"),
        }
        return timeline.with_next(
            status_changes_df, lead_columns, keep=F.col("left_at").isNotNull()
        )

    transitions_df = apply_over_timelines(
        changes_df, ["order_id"], "updated_at", get_closed_intervals
    ).select(
        F.col("order_status").alias("from_status"),
        "to_status",
        micros_between(F.col("updated_at"), F.col("left_at")).alias("micros"),
    )
    return summarize(transitions_df, ["from_status", "to_status"], "micros").select(
        "from_status",
        "to_status",
        F.col("count").alias("transitions"),
        *(
            (F.col(stat) / MICROS_PER_HOUR).alias(f"{stat}_hours")
            for stat in ("mean", "median", "max")
        ),
    )


def compute_status_backlog(changes_df: DataFrame) -> DataFrame:
    """Compute end-of-day snapshots of the order count and gross amount in each status.

    An order adds a positive delta when it enters a status and a negative one when it leaves. Deltas are netted per day
    and accumulated into running totals, so the cost doesn't grow with the number of days an order spends in a status.
    """
    end_of_day_df = latest_rows(
        changes_df.withColumn("day", day_of(F.col("updated_at"))),
        ["order_id", "day"],
        "updated_at",
    )
    intervals_df = end_of_day_df.select(
        "order_status",
        "day",
        F.lead("day")
        .over(Window.partitionBy("order_id").orderBy("day"))
        .alias("left_on"),
        to_balance(F.col("amount")).alias("amount"),
    )
    entry_delta = F.struct("day", F.lit(1).alias("orders"), "amount")
    exit_delta = F.struct(
        F.col("left_on").alias("day"),
        F.lit(-1).alias("orders"),
        (-F.col("amount")).alias("amount"),
    )
    daily_deltas_df = (
        intervals_df.select("order_status", F.inline(F.array(entry_delta, exit_delta)))
        .filter(F.col("day").isNotNull())
        .groupBy("order_status", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    )
    status_window = Window.partitionBy("order_status").orderBy("day")
    last_day = changes_df.agg(day_of(F.max("updated_at"))).scalar()
    running_totals_df = daily_deltas_df.select(
        "order_status",
        "day",
        F.lead("day").over(status_window).alias("next_day"),
        F.sum("orders").over(status_window).alias("order_count"),
        to_balance(F.sum("amount").over(status_window)).alias("gross_amount"),
    ).withColumn("until", F.coalesce(F.date_sub("next_day", 1), last_day))
    return running_totals_df.filter(F.col("order_count") > 0).select(
        F.explode(F.sequence("day", "until")).alias("snapshot_date"),
        "order_status",
        "order_count",
        "gross_amount",
    )
