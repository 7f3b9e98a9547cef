"""Tests for physical plans: predicate pushdown, column pruning, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from cupel.audit import queries as audit
from cupel.functions.times import timestamp
from cupel.gold import queries as gold
from cupel.gold.models import with_customer_email
from cupel.operators import changes
from cupel.operators.ordered import as_of_join
from cupel.sources.formats import CsvLines
from tests.support import assert_rows, final_plan, make_df, minute, settings

# Simulate a large cluster on small data: disable automatic broadcast joins and lower the AQE partition size thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def feed(spark, hot_share, interval_micros=10**6):
    """Generate a change feed in which roughly `hot_share` of the rows have the same key."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        f"if(pmod(xxhash64(id), 100) < {100 * hot_share}, 'hot', string(id DIV 3)) AS customer_id",
        f"TIMESTAMP_NTZ '2026-01-01' + INTERVAL '0.000001' SECOND * (id * {interval_micros}) AS updated_at",
        "md5(string(id)) AS note",
    )


def count_shuffles(df):
    return len(re.findall(r"\bExchange \w+partitioning", final_plan(df)))


def max_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (audit.spend_report, "GreaterThanOrEqual(usage_date", "record_id"),
        (audit.slow_queries, "GreaterThanOrEqual(start_time", "read_tables"),
        (audit.expectation_audit, "EqualTo(event_type", "message"),
        (audit.egress_audit, "In(action_name", "user_name"),
        (gold.revenue_rollup, "GreaterThan(amount", "referrer_campaign"),
        (gold.fct_order_versions, "GreaterThan(amount", "file_path"),
    ],
)
def test_query_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    spark, data_dir, query, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(query(spark, data_dir))
    assert pushed in plan
    assert not re.search(f"{unread}|Python|Pandas|Cartesian|NestedLoop", plan)


def test_read_after_skips_files_without_recent_rows(spark, warehouse):
    table = warehouse.table("silver.days")
    for days in ((0, 200), range(90), range(90, 100)):
        table.append(
            make_df(
                spark, [(minute(1440 * day + 1),) for day in days], "at timestamp_ntz"
            ).coalesce(1)
        )

    recent_df = table.read_after("at", timestamp(minute(1440 * 98)))
    assert_rows(
        recent_df,
        [(minute(1440 * 98 + 1),), (minute(1440 * 99 + 1),), (minute(1440 * 200 + 1),)],
    )
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 12


def test_history_without_hot_keys_uses_one_shuffle(spark):
    df = feed(spark, hot_share=0)
    assert count_shuffles(changes.latest_rows(df, ["customer_id"], "updated_at")) == 1
    assert (
        count_shuffles(changes.version_history(df, ["customer_id"], "updated_at")) == 1
    )
    assert (
        count_shuffles(
            changes.tracked_history(df, ["customer_id"], "updated_at", ["note"])
        )
        == 1
    )


@pytest.mark.parametrize(
    "micros_apart", [1, 10**6, 10**10], ids=["burst", "steady", "sparse"]
)
def test_hot_key_history_is_spread_across_partitions(spark, micros_apart):
    with settings(spark, LARGE_SCALE_CONF):
        history_df = changes.version_history(
            feed(spark, 1 / 3, micros_apart), ["customer_id"], "updated_at"
        )
        assert max_partition_fraction(history_df.where("end_at IS NOT NULL")) < 0.08


def test_hot_key_with_zero_padded_sequence_is_spread_across_partitions(spark):
    changes_df = feed(spark, 1 / 3).withColumn(
        "counter", F.lpad(F.date_format("updated_at", "HHmmss"), 30, "0")
    )
    with settings(spark, LARGE_SCALE_CONF):
        history_df = changes.version_history(changes_df, ["customer_id"], "counter")
        assert max_partition_fraction(history_df.where("end_at IS NOT NULL")) < 0.12
        assert history_df.where("customer_id = 'hot' AND end_at IS NULL").count() == 1


def test_as_of_join_splits_hot_key_with_identical_timestamps(spark):
    versions_df = feed(spark, hot_share=0.01).toDF("customer_id", "since", "name")
    skewed_timestamp = F.expr(
        "if(customer_id = 'hot', TIMESTAMP_NTZ '2026-01-01 04:00:00', updated_at)"
    )
    events_df = feed(spark, hot_share=1 / 3).withColumn("updated_at", skewed_timestamp)
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = as_of_join(
            events_df, versions_df, ["customer_id"], "updated_at", "since"
        )
        assert (
            max_partition_fraction(joined_df.where("NOT name <=> reverse(note)")) < 0.1
        )


def test_lookup_uses_skew_join_with_aggregated_lookup_table(spark):
    with settings(spark, LARGE_SCALE_CONF):
        customers_df = (
            feed(spark, hot_share=0.01)
            .groupBy("customer_id")
            .agg(F.max("note").alias("email_address"))
        )
        orders_df = with_customer_email(feed(spark, hot_share=1 / 3), customers_df)
        assert "skew=true" in final_plan(orders_df)


def test_csv_header_join_avoids_shuffle(spark, tmp_path):
    (tmp_path / "large.csv").write_text("id,name\n" + "1,made up\n" * 20_000)
    lines_df = spark.read.text(str(tmp_path))
    lines_df = lines_df.select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert count_shuffles(CsvLines(header=True).records(lines_df)) == 0
