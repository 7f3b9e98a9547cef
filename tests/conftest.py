"""Shared test fixtures: a small local Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cupel.operators import skew
from cupel.session import build_session, run_concurrently
from cupel.storage.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_datasets
from tests.support import export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone with DST, which must not affect results. Failed tasks are retried once."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "3g",
        # Thousands of tiny jobs finish sooner without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the small dataset export."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Path to the large dataset export, used to evaluate estimates and models."""
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to an export of small edge-case datasets with nulls, duplicates and boundary values."""
    return export(tmp_path_factory.mktemp("odd"), **generate_edge_case_datasets())


@pytest.fixture(scope="session")
def empty_data_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to an export in which every dataset is empty."""
    return export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_every_export(
    spark: SparkSession, data_dir: str, odd_data_dir: str, empty_data_dir: str
) -> Callable:
    """Run ``check(spark, export_dir)`` concurrently on the small, edge-case and empty exports, in separate sessions."""

    def run_check(check: Callable[[SparkSession, str], None], export_dir: str) -> None:
        try:
            check(spark.newSession(), export_dir)
        except Exception as error:
            error.add_note(f"On the export in {export_dir}")
            raise

    export_dirs = (data_dir, odd_data_dir, empty_data_dir)
    return lambda check: run_concurrently(
        spark, *(partial(run_check, check, export_dir) for export_dir in export_dirs)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["ordinary", "hot"])
def either_route(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with all keys below ``MIN_HOT_ROWS``, and with hot keys detected by share of rows alone."""
    if request.param == "hot":
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
