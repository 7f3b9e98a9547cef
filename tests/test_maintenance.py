"""Tests for file layout, compaction and unused file detection."""

from datetime import timedelta

import pytest

from cupel.maintenance import compaction
from cupel.maintenance.layout import file_layout, layout_summary
from cupel.storage.partitions import Partitioning
from cupel.storage.table import StagedWrite
from tests.support import (
    assert_rows,
    at,
    list_data_files,
    local_path,
    stopped_before_commit,
)


@pytest.fixture
def stored(spark, warehouse):
    """Return a factory that builds a table clustered by ``id``, with one file per inclusive ID range."""

    def build_table(*id_ranges):
        table = warehouse.table("gold.things")
        staged_write = StagedWrite(
            table.define(spark.range(0).schema, cluster_by=["id"])
        )
        for min_id, max_id in id_ranges:
            staged_write.add_unshuffled(
                spark.range(min_id, max_id + 1, numPartitions=1)
            )
        staged_write.commit()
        return table

    return build_table


def test_files_overlap_only_if_they_share_more_than_a_boundary_key(stored):
    table = stored(
        (0, 9), (3, 4), (8, 10), (10, 13), (13, 13), (13, 13), (11, 11), (20, 24)
    )
    expected = [(10, 2), (2, 1), (3, 1), (4, 1), (1, 0), (1, 0), (1, 1), (5, 0)]
    assert_rows(file_layout(table).select("rows", "overlaps"), expected)


def test_compaction_merges_and_sorts_small_files_and_is_idempotent(stored):
    table = stored((5, 9), (0, 6), (2, 2))
    assert layout_summary(table).first()["needs_rewrite"]
    result = compaction.maintain(table)
    assert (result.files_before, result.files_after) == (3, 1)
    assert [row["id"] for row in table.read().collect()] == sorted(
        [*range(5, 10), *range(7), 2]
    )
    assert not layout_summary(table).first()["needs_rewrite"]
    compacted_state = table.state()
    compaction.maintain(table)
    assert table.state() == compacted_state


def test_compaction_skips_large_non_overlapping_files(stored):
    table = stored((0, 9_999), (10_000, 19_999))
    files_before = list_data_files(table)
    compaction.compact(
        table, target_file_bytes=min(row["bytes"] for row in table.files().collect())
    )
    assert list_data_files(table) == files_before


def test_compaction_reclusters_large_overlapping_files(stored):
    table = stored((0, 9_999), (5_000, 14_999))
    target_bytes = max(row["bytes"] for row in table.files().collect())
    compaction.compact(table, target_file_bytes=target_bytes)
    assert_rows(
        file_layout(table, target_bytes).select("overlaps", "settled"),
        [(0, True), (0, True)],
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    def make_day_df(date_str):
        return spark.range(3, numPartitions=1).selectExpr(
            "id", f"DATE '{date_str}' AS day"
        )

    table = warehouse.table("gold.days").define(
        make_day_df("2026-01-01").schema, partition_by=Partitioning("day")
    )
    staged_write = StagedWrite(table)
    for date_str in (
        "2026-01-01",
        "2026-02-01",
        "2026-02-02",
        "2026-03-01",
        "2026-03-02",
    ):
        staged_write.add_unshuffled(make_day_df(date_str))
    staged_write.commit()
    january_files = list_data_files(table, "2026-01-01")
    assert compaction.maintain(table) == compaction.MaintenanceResult(
        files_before=5, files_after=3
    )
    assert january_files < list_data_files(table)


def test_interrupted_or_corrupt_rewrite_leaves_table_unchanged(stored, monkeypatch):
    table = stored((0, 1), (1, 2))
    state_before = table.state()
    original_add = StagedWrite.add_unshuffled
    with stopped_before_commit(table):
        compaction.compact(table)
    monkeypatch.setattr(
        StagedWrite,
        "add_unshuffled",
        lambda self, df: original_add(self, df.replace(2, 3)),
    )
    with pytest.raises(compaction.RewriteMismatchError):
        compaction.compact(table)
    assert table.state() == state_before


def test_superseded_files_become_deletable_after_one_week_regardless_of_file_age(
    stored,
):
    def list_deletable_files(hours):
        unused_df = compaction.list_unused_files(
            table, at("2030-01-01") + timedelta(hours=hours)
        )
        return {
            local_path(row["path"]) for row in unused_df.filter("disposable").collect()
        }

    table = stored((0, 1), (2, 3))
    superseded_files = set(map(local_path, list_data_files(table)))
    assert list_deletable_files(0) == set()
    compaction.compact(table)
    assert list_deletable_files(1000) == list_deletable_files(1000 + 167) == set()
    assert list_deletable_files(1000 + 169) == superseded_files
