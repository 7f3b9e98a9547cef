"""Shared test helpers for building small inputs, simulating job failures and comparing results."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.sources.datasets import SCHEMAS
from cupel.storage.table import StagedWrite, Table

ORDER_SCHEMA = """
    order_id string, customer_id string, product_id string, amount double, country_code string, order_status string,
    updated_at timestamp_ntz"""

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes into a DST transition day in the test session's time zone."""
    return datetime(2026, 3, 8) + timedelta(minutes=number)


def order(
    order_id: str | None,
    updated_at: datetime | None,
    status: str | None = "PENDING",
    amount: float | None = 10.0,
    country: str | None = "US",
    customer: str | None = "C1",
    product: str | None = "P1",
) -> tuple:
    """Build a row matching ``ORDER_SCHEMA``."""
    return order_id, customer, product, amount, country, status, updated_at


def make_df(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def export(data_dir: Path, **datasets: Sequence[tuple | dict]) -> str:
    """Write every dataset to ``data_dir`` as Parquet. Omitted datasets are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pyarrow.parquet.write_table(
            _to_arrow_table(datasets.get(name, ()), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class MicroBatchSource:
    """A streaming file source that emits one micro-batch per ``deliver`` call, in call order."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: str) -> None:
        source_dir.mkdir(parents=True)
        self._spark = spark
        self._folder = source_dir
        self._schema = schema
        self._clock = int(time.time())

    def deliver(self, *rows: tuple | dict) -> None:
        """Add one micro-batch."""
        self._clock += 1
        path = self._folder / f"{self._clock}.parquet"
        pyarrow.parquet.write_table(_to_arrow_table(rows, self._schema), path)
        os.utime(path, (self._clock, self._clock))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all micro-batches."""
        return (
            self._spark.readStream.schema(self._schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self._folder))
        )


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a job."""


@contextmanager
def stopped_before_commit(table: Table) -> Iterator[None]:
    """Crash the job in the block after it writes data files for ``table`` but before it commits them."""
    original_commit = StagedWrite.commit

    def failing_commit(self: StagedWrite, *args, **kwargs) -> None:
        if self.table.path == table.path:
            raise SimulatedCrash
        original_commit(self, *args, **kwargs)

    with patch.object(StagedWrite, "commit", failing_commit), pytest.raises(
        SimulatedCrash
    ):
        yield


def list_data_files(table: Table, *partitions: str) -> set[str]:
    """Return a table's data files, optionally limited to the given partitions."""
    return set(table.read(partitions or None).inputFiles())


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt ``files`` so that any scan of them fails, proving that the block does not read them."""
    original_contents = {path: path.read_bytes() for path in map(local_path, files)}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def uncommit_last_batch(table: Table) -> None:
    """Delete the last commit from a stream's checkpoint so that Spark replays that batch."""
    commits_dir = local_path(table.checkpoint_path) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def local_path(path: str) -> Path:
    """Return a local file system path with any ``file:`` scheme removed."""
    return Path(path.removeprefix("file:"))


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL over the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.execute(sql).fetchall()


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row}, among {len(actual_rows)} and {len(expected_rows)} rows"
    unmatched_rows = (
        actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :]
    )
    assert (
        not unmatched_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {unmatched_rows[:5]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in run_sql(f"DESCRIBE {sql}", data_dir)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_rows(df, run_sql(sql, data_dir))


def _to_arrow_table(rows: Sequence[tuple | dict], schema: str) -> pyarrow.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    row_tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_indices = {
        index
        for row in row_tuples
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            str(value) for index, value in enumerate(row) if index not in float_indices
        ]
        return non_float_values, [
            -math.inf if row[index] is None else row[index]
            for index in sorted(float_indices)
        ]

    return sorted(row_tuples, key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
