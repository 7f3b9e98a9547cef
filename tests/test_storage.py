"""Tests for table storage: atomic commits, idempotent batch appends, and merges that rewrite only affected partitions."""

from datetime import datetime, timedelta
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from cupel.functions.times import timestamp
from cupel.maintenance import compaction
from cupel.storage import merge
from cupel.storage.partitions import Partitioning
from cupel.storage.table import Batch, ConcurrentWriteError, StagedWrite
from cupel.streaming.runner import append_available_batches
from tests.support import (
    assert_rows,
    at,
    list_data_files,
    make_df,
    local_path,
    stopped_before_commit,
    unreadable,
)

SCHEMA = "key int, value string"


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver.things")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA).coalesce(1)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_define_creates_empty_table_and_preserves_properties(table, rows, warehouse):
    table.define(rows().schema, cluster_by=["key"], properties={"comment": "Things"})
    table.set_properties({"pii": "false"})
    table.define(rows().schema)
    reopened = warehouse.table("silver.things")
    assert reopened.read().dtypes == rows().dtypes
    assert reopened.read().isEmpty()
    assert reopened.state().cluster_by == ["key"]
    assert reopened.state().properties == {"comment": "Things", "pii": "false"}
    assert list(warehouse.tables()) == ["silver.things"]


def test_rejects_invalid_table_names_clustering_keys_and_column_types(
    table, rows, warehouse
):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.table("../elsewhere")
    with pytest.raises(ValueError, match="clustering keys"):
        table.define(rows().schema, cluster_by=["colour"])
    table.append(rows((1, "a")))
    with pytest.raises(TypeError, match="key"):
        table.append(rows((2, "b")).withColumn("key", F.lit("two")))
    assert_rows(table.read(), [(1, "a")])


def test_append_evolves_schema_and_is_idempotent_per_batch(table, rows):
    table.append(rows((1, "a")), Batch("feed", 0))
    table.append(rows((1, "a")), Batch("feed", 0))
    table.append(
        rows((2, "b")).withColumn("note", F.lit("new")), Batch("other feed", 0)
    )
    assert_rows(table.read(), [(1, "a", None), (2, "b", "new")])


def test_existing_reads_keep_snapshot_and_new_reads_see_latest_commit(
    table, rows, warehouse
):
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    warehouse.table("silver.things").replace(
        snapshot_df.withColumn("value", F.upper("value"))
    )
    assert_rows(snapshot_df, [(1, "a")])
    assert_rows(table.read(), [(1, "A")])


def test_interrupted_write_preserves_existing_rows(table, rows):
    table.replace(rows((1, "a")))
    with stopped_before_commit(table):
        table.replace(rows((2, "b")))
    assert_rows(table.read(), [(1, "a")])


def test_commit_fails_after_concurrent_partition_overwrite(table, rows):
    table.replace(rows((1, "a")))
    staged_write = StagedWrite(table).add(rows((3, "c")))
    table.replace(rows((2, "b")))
    with pytest.raises(ConcurrentWriteError):
        staged_write.commit()
    assert_rows(table.read(), [(2, "b")])


def test_append_and_overwrite_modes_are_mutually_exclusive(table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(ValueError, match="not both"):
        table.replace(rows())
    rewritten_table = table.side("rewritten")
    rewritten_table.replace(rows((1, "a")))
    with pytest.raises(ValueError, match="not both"):
        rewritten_table.append(rows())
    with pytest.raises(ValueError, match="append-only"):
        rewritten_table.read_stream()


def test_rename_fails_if_destination_exists(table):
    for name in ("first", "second"):
        table.folder.write(f"{name}-note", name.encode())
    with pytest.raises(FileExistsError):
        table.folder.rename("second-note", "first-note")
    assert table.folder.read("first-note") == b"first"


def test_write_overwrites_file_even_if_filesystem_rename_cannot(table):
    folder = table.folder
    folder.write("note", b"first")
    with patch.object(
        folder, "_system", Mock(wraps=folder._system, rename=lambda *_: False)
    ):
        folder.write("note", b"second")
    assert folder.read("note") == b"second"


def test_metadata_does_not_grow_with_files_or_writes(spark, table):
    def get_metadata_file_sizes(tbl):
        return {
            path.name: path.stat().st_size
            for path in local_path(tbl.path).iterdir()
            if path.is_file()
        }

    merged_table = table.side("merged")
    table.append(spark.range(1))
    merged_table.replace(spark.range(1))
    initial_sizes = get_metadata_file_sizes(table), get_metadata_file_sizes(
        merged_table
    )
    for _ in range(2):
        table.append(spark.range(8, numPartitions=8))
        merge.upsert(merged_table, spark.range(8, numPartitions=8), ["id"])
    assert (
        get_metadata_file_sizes(table),
        get_metadata_file_sizes(merged_table),
    ) == initial_sizes
    assert spark.read.parquet(f"{table.path}/appended/*").count() == 17


@pytest.mark.parametrize("kind", ["appended", "merged"])
def test_bigint_column_widens_to_double(spark, table, kind):
    write = (
        table.append
        if kind == "appended"
        else lambda df: merge.upsert(table, df, ["key"])
    )
    write(make_df(spark, [(1, 5)], "key int, amount bigint"))
    write(make_df(spark, [(2, 19.99)], "key int, amount double"))
    assert table.read().dtypes == [("key", "int"), ("amount", "double")]
    assert_rows(table.read(), [(1, 5.0), (2, 19.99)])


def test_upsert_replaces_by_key_and_is_idempotent(table, rows):
    merge.upsert(table, rows((1, "a"), (2, "b"), (None, "c")), ["key"])
    for _ in range(2):
        merge.upsert(table, rows((2, "B"), (3, "d"), (None, "C")), ["key"])
    assert_rows(table.read(), [(1, "a"), (2, "B"), (3, "d"), (None, "C")])


@pytest.fixture
def monthly(spark, table):
    timestamps = [
        at("2026-01-31T23:59"),
        at("2026-02-01"),
        at("2026-02-02"),
        at("2026-03-05"),
        None,
    ]
    initial_df = make_df(
        spark, list(enumerate(timestamps)), "key int, at timestamp_ntz"
    )
    table.define(initial_df.schema, partition_by=Partitioning("at")).replace(initial_df)
    return table


def test_upsert_rewrites_only_affected_partitions(spark, monthly):
    unaffected_files = list_data_files(monthly, "2026-02-01", "undated")
    updates_df = make_df(
        spark, [(0, at("2026-03-06")), (9, datetime.max)], "key int, at timestamp_ntz"
    )
    merge.upsert(monthly, updates_df, ["key"])
    assert sorted(monthly.state().partitions) == [
        "2026-02-01",
        "2026-03-01",
        "9999-12-01",
        "undated",
    ]
    assert list_data_files(monthly, "2026-02-01", "undated") == unaffected_files
    assert_rows(
        monthly.read(["2026-03-01"]), [(0, at("2026-03-06")), (3, at("2026-03-05"))]
    )


def test_high_water_mark_and_incremental_read_scan_only_latest_partition(
    spark, monthly
):
    with unreadable(list_data_files(monthly, "2026-01-01", "2026-02-01")):
        high_water_mark = merge.high_water_mark(monthly, "at", timedelta(days=1))
        assert (
            spark.range(1)
            .filter(high_water_mark == timestamp(at("2026-03-04")))
            .count()
            == 1
        )
        assert_rows(monthly.read_after("at", high_water_mark), [(3, at("2026-03-05"))])


def test_delete_keeps_rows_where_condition_is_null(monthly):
    unaffected_files = list_data_files(monthly, "2026-03-01", "undated")
    merge.delete_rows(monthly, F.col("at") < timestamp(at("2026-02-02")))
    assert_rows(monthly.read().select("key"), [(2,), (3,), (4,)])
    assert unaffected_files < list_data_files(monthly)


def test_skewed_clustering_key_is_split_across_files(spark, table):
    skewed_df = spark.range(6000).selectExpr(
        "if(id < 3000, 0, id) AS key", "id AS value"
    )
    StagedWrite(table.define(skewed_df.schema, cluster_by=["key"])).add(
        skewed_df, file_count=6
    ).commit()
    assert (
        max(
            row["count"]
            for row in table.read().groupBy("_metadata.file_path").count().collect()
        )
        < 1500
    )


def test_lagging_stream_reads_each_row_exactly_once_after_maintenance(
    table, rows, warehouse
):
    sink = warehouse.table("silver.copy")
    table.append(rows((1, "a")))
    append_available_batches(table.read_stream(), sink)
    table.append(rows((2, "b")))
    compaction.maintain(table, retain=timedelta(0))
    assert table.side(compaction.UNUSED_FILES).read().isEmpty()
    table.append(rows((3, "c")))
    append_available_batches(table.read_stream(), sink)
    assert_rows(sink.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_stream_skips_rows_that_expired_before_being_read(spark, table, warehouse):
    sink = warehouse.table("silver.copy")
    days = [at(f"2026-01-0{day}") for day in (1, 2, 3)]
    table.append(make_df(spark, [(days[0],)], "at timestamp_ntz").coalesce(1))
    (fully_expired_file,) = list_data_files(table)
    table.append(
        make_df(spark, [(days[1],), (days[2],), (None,)], "at timestamp_ntz").coalesce(
            1
        )
    )
    table.expire("at", days[2])
    table.expire("at", days[0])
    append_available_batches(table.read_stream(), sink)
    for tbl in (table, sink):
        assert_rows(tbl.read(), [(days[2],), (None,)])
    unused_files = compaction.list_unused_files(table, days[2]).collect()
    assert [local_path(row["path"]) for row in unused_files] == [
        local_path(fully_expired_file)
    ]
