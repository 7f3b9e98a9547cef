"""Ingestion reports on source files, freshness, late-arriving data and completeness.

A load is the set of bronze rows with the same ``ingestion_ts``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import all_not_null, checksum, quoted
from cupel.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    micros_between,
    seconds_between,
    to_interval_literal,
)
from cupel.operators.expectations import Action, violates_any
from cupel.operators.flow import Flow
from cupel.operators.joins import lookup
from cupel.operators.ordered import SlicedTimeline
from cupel.session import materialize
from cupel.sources.landing import file_name


def file_ledger(bronze: DataFrame) -> DataFrame:
    """Return row counts, load counts and time ranges per source file. A ``load_count`` above 1 indicates a reload."""
    return bronze.groupBy("file_path").agg(
        file_name(F.col("file_path")).alias("file_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("ingestion_ts").alias("load_count"),
        F.min("ingestion_ts").alias("first_loaded_at"),
        F.max("ingestion_ts").alias("last_loaded_at"),
        F.min("updated_at").alias("min_updated_at"),
        F.max("updated_at").alias("max_updated_at"),
    )


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Find archived files, given as one row per line, that duplicate an earlier file (``original_name``).

    Ingestion tracks files by path, so a renamed copy is ingested again. Files are compared by a 64-bit checksum of
    their numbered lines, and each duplicate is matched only to the earliest file with the same content.
    """
    join_keys = ["line_count", "_checksum"]
    files_df = lines_df.groupBy("file_name", "landed_at").agg(
        F.count("*").alias("line_count"),
        checksum(lines_df.select("line_no", "line_text").schema).alias("_checksum"),
    )
    originals_df = files_df.groupBy(join_keys).agg(
        F.min(F.struct("landed_at", "file_name")).alias("_first")
    )
    return (
        lookup(files_df, originals_df, join_keys)
        .select(
            "file_name",
            "landed_at",
            "line_count",
            F.col("_first.file_name").alias("original_name"),
        )
        .filter(~F.col("file_name").eqNullSafe(F.col("original_name")))
    )


def row_accounting(bronze: DataFrame, flow: Flow) -> DataFrame:
    """Count each load's rows by their outcome in a CDC flow. The four counts sum to ``row_count``.

    Each row is rejected, dropped by a rule, a new version, or redundant (a duplicate key and sequence value).
    """
    has_required_values = all_not_null(flow.never_null)
    load_counts_df = bronze.groupBy("ingestion_ts").agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_required_values).alias("rejected_rows"),
        F.count_if(
            has_required_values & violates_any(flow.rules, Action.DROP, Action.FAIL)
        ).alias("dropped_rows"),
    )
    new_version_counts_df = (
        flow.accepted(bronze)
        .groupBy(*map(quoted, (*flow.capture.keys, flow.capture.sequence_by)))
        .agg(F.min("ingestion_ts").alias("ingestion_ts"))
        .groupBy("ingestion_ts")
        .agg(F.count("*").alias("new_versions"))
    )
    return (
        load_counts_df.join(new_version_counts_df, "ingestion_ts", "left")
        .fillna(0, subset="new_versions")
        .withColumn(
            "redundant_rows",
            F.expr("row_count - rejected_rows - dropped_rows - new_versions"),
        )
    )


def daily_freshness(
    bronze: DataFrame, by: str, schedule_offset: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Report the daily load status and high-water mark of each feed in ``by``, from its first load to its last.

    ``lag_hours`` is the time from the high-water mark to the day's scheduled run, ``schedule_offset`` after midnight.
    """
    feed_window = Window.partitionBy(by).orderBy("loaded_on")
    daily_loads_df = (
        bronze.groupBy(by, day_of(F.col("ingestion_ts")).alias("loaded_on"))
        .agg(F.count("*").alias("rows"), F.max("updated_at").alias("newest"))
        .withColumn("high_water_mark", F.max("newest").over(feed_window))
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub(F.lead("loaded_on").over(feed_window), 1), "loaded_on"
            ),
        )
    )
    is_missed = F.col("load_date") != F.col("loaded_on")
    scheduled_run_at = F.col("load_date").cast("timestamp_ntz") + to_interval_literal(
        schedule_offset
    )
    return daily_loads_df.withColumn(
        "load_date", F.explode(F.sequence("loaded_on", "until"))
    ).select(
        by,
        "load_date",
        F.when(is_missed, 0).otherwise(F.col("rows")).alias("rows_loaded"),
        is_missed.alias("missed"),
        "high_water_mark",
        (
            micros_between(F.col("high_water_mark"), scheduled_run_at) / MICROS_PER_HOUR
        ).alias("lag_hours"),
    )


def prior_high_water_marks(bronze: DataFrame) -> DataFrame:
    """Return each load's ``row_count`` and ``mark_at``, the maximum ``updated_at`` across all earlier loads.

    The window processes one row per load, regardless of load size. The result is materialized so that joins are
    planned using its actual size and avoid shuffling the bronze rows.
    """
    load_stats_df = bronze.groupBy("ingestion_ts").agg(
        F.count("*").alias("row_count"), F.max("updated_at").alias("newest")
    )
    high_water_mark = F.max("newest").over(
        Window.orderBy("ingestion_ts").rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        load_stats_df.select(
            "ingestion_ts", "row_count", high_water_mark.alias("mark_at")
        ),
        "marks",
    )


def late_arrivals(bronze: DataFrame, key: str, delay: timedelta) -> DataFrame:
    """Count each load's late rows (behind a watermark of ``delay``) and out-of-sequence rows.

    A row is out of sequence if an earlier load has a newer row for the same key. Both kinds are older than the load's
    prior high-water mark, so only rows below that mark are joined with their key's history.
    """
    updated_at = F.col("updated_at")
    watermarks_df = prior_high_water_marks(bronze).withColumn(
        "watermark_at", F.col("mark_at") - to_interval_literal(delay)
    )
    candidates_df = lookup(bronze, watermarks_df, ["ingestion_ts"], "inner").filter(
        updated_at < F.col("mark_at")
    )
    prior_loads_window = (
        Window.partitionBy(key)
        .orderBy("ingestion_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_sequence_df = (
        bronze.filter(all_not_null([key, "updated_at"]))
        .groupBy(key, "ingestion_ts")
        .agg(F.min(updated_at).alias("oldest"), F.max(updated_at).alias("newest"))
        .withColumn("seen_before", F.max("newest").over(prior_loads_window))
        .filter(F.col("oldest") < F.col("seen_before"))
    )
    is_late = updated_at < F.col("watermark_at")
    metrics_df = (
        lookup(candidates_df, out_of_sequence_df, [key, "ingestion_ts"])
        .groupBy("ingestion_ts")
        .agg(
            F.count_if(is_late).alias("late_rows"),
            F.max(
                F.when(is_late, seconds_between(updated_at, F.col("watermark_at")))
            ).alias("max_late_seconds"),
            F.count_if(updated_at < F.col("seen_before")).alias("out_of_sequence_rows"),
        )
    )
    return (
        watermarks_df.drop("mark_at")
        .join(metrics_df, "ingestion_ts", "left")
        .fillna(0, ["late_rows", "out_of_sequence_rows"])
    )


def offset_gaps(messages_df: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    offset = F.col("message_offset")
    gaps_df = SlicedTimeline.over(
        messages_df, ["partition_no"], "message_offset"
    ).with_next(
        messages_df.select("partition_no", "message_offset", "appended_at"),
        values={"next_offset": offset, "after_at": F.col("appended_at")},
        keep=F.col("next_offset") - offset > 1,
    )
    return gaps_df.select(
        "partition_no",
        (offset + 1).alias("first_missing"),
        (F.col("next_offset") - 1).alias("last_missing"),
        (F.col("next_offset") - offset - 1).alias("missing_count"),
        F.col("appended_at").alias("before_at"),
        "after_at",
    )
