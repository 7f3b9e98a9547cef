"""Tests for the shared scratch folder and for running Spark actions concurrently."""

import time
from types import SimpleNamespace

import pytest

from cupel.session import (
    SHARED_FOLDER_SETTING,
    run_concurrently,
    materialize,
    new_shared_folder_path,
)
from tests.support import assert_rows


def make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_shared_folder():
    session = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first = new_shared_folder_path(session, "pairs")
    second = new_shared_folder_path(session, "pairs")
    assert first.startswith("hdfs:///shared/pairs-")
    assert first != second


def test_cluster_without_shared_folder_raises():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_shared_folder_path(make_fake_cluster_session({}), "pairs")


def test_materialized_rows_are_read_back_from_files(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.inputFiles()
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_run_concurrently_returns_results_in_order(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
