"""Tables stored as plain Parquet directories with atomic commits. There are two kinds::

    <table>/appended/<batch>/*.parquet                     append-only: every directory is part of the table
    <table>/written/<write>/_partition=<name>/*.parquet    overwritten or merged: one active directory per partition
    <table>/_table.json                                    schema, layout, properties and partition locations

An append renames a staged directory into place, where Spark's file stream source picks it up. The directory is named
after its micro-batch, so replays are idempotent. Other changes are copy-on-write: they rewrite whole partitions, then
point the metadata at them. A failed job leaves only an orphaned directory. No data files are overwritten or deleted.
A table supports a single writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cupel.functions.columns import (
    SOURCE_FIELD,
    column,
    create_empty_df,
    quoted,
    row_hash,
)
from cupel.functions.times import day_of, is_after, timestamp
from cupel.storage.folder import Folder
from cupel.storage.partitions import OPEN_PREFIX, UNPARTITIONED, Partitioning

PARTITION = "_partition"

_LOG = logging.getLogger(__name__)
_POINTER = "_table.json"
_APPENDED = "appended"
_WRITTEN = "written"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies the table's data during a rewrite."""


class Batch(NamedTuple):
    """Identifies a stream's micro-batch. A table commits each batch exactly once, even if it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableState:
    """Table metadata from ``_table.json``. Its size depends on columns and partitions, not on files or past writes.

    ``partitions`` maps each partition to its write ID, and ``batch`` is the last merged batch. ``widened`` lists the
    columns widened from bigint to double. ``keep_from`` maps a time column to its retention cutoff.
    """

    schema: StructType = field(default_factory=StructType)
    cluster_by: list[str] = field(default_factory=list)
    partition_by: Partitioning | None = None
    properties: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, str] = field(default_factory=dict)
    batch: Batch | None = None
    widened: list[str] = field(default_factory=list)
    keep_from: dict[str, str] = field(default_factory=dict)

    def with_columns(self, new_schema: StructType) -> TableState:
        """Merge in ``new_schema``, inserting each new column before the existing columns that follow it there."""
        fields, widened, insert_index = (
            list(self.schema),
            list(self.widened),
            len(self.schema),
        )
        index_by_name = {name: index for index, name in enumerate(self.schema.names)}
        for new_field in reversed(new_schema.fields):
            if new_field.name not in index_by_name:
                metadata = (
                    {SOURCE_FIELD: new_field.metadata[SOURCE_FIELD]}
                    if SOURCE_FIELD in new_field.metadata
                    else None
                )
                fields.insert(
                    insert_index,
                    StructField(new_field.name, new_field.dataType, metadata=metadata),
                )
                continue
            insert_index = min(insert_index, index_by_name[new_field.name])
            types = (
                self.schema[index_by_name[new_field.name]].dataType.simpleString(),
                new_field.dataType.simpleString(),
            )
            if types == ("bigint", "double"):
                widened.append(new_field.name)
            elif types[0] != types[1]:
                raise TypeError(
                    f"Column {new_field.name} is stored as {types[0]}, not {types[1]}"
                )
        fields = [
            _with_data_type(f, DoubleType()) if f.name in widened else f for f in fields
        ]
        return replace(self, schema=StructType(fields), widened=widened)


class Table:
    """A table stored under ``path``. The first ``define``, ``append`` or ``replace`` creates it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.checkpoint_path = f"{self.path}/_checkpoint"

    def side(self, name: str) -> Table:
        """Return a side table stored next to this one, for example for rejected rows."""
        return Table(self.spark, f"{self.path}__{name}")

    def exists(self) -> bool:
        """Return whether the table has been defined or written."""
        return self.folder.exists(_POINTER)

    def is_append_only(self) -> bool:
        """Return whether rows were ever appended. Such a table is never rewritten, as streams may need its files."""
        return self.folder.exists(_APPENDED)

    def is_loaded(self) -> bool:
        """Return whether the table has any committed data directories."""
        return self.is_append_only() or bool(self.state().partitions)

    def state(self) -> TableState:
        """Load the current table metadata. A missing table has an empty schema."""
        if not self.exists():
            return TableState()
        metadata = json.loads(self.folder.read(_POINTER))
        tuple_types = {"partition_by": Partitioning, "batch": Batch}
        metadata |= {
            name: tuple_type(*metadata[name])
            for name, tuple_type in tuple_types.items()
            if metadata[name]
        }
        return TableState(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether a micro-batch is already committed. Spark replays only the most recent one."""
        return batch is not None and (
            self.folder.exists(_appended_folder(batch)) or self.state().batch == batch
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        state = self.state()
        if not (state.partition_by and state.partitions):
            return list(state.partitions)
        names = df.select(state.partition_by.name(df)).distinct().collect()
        return [name for (name,) in names if name in state.partitions]

    def partitions_since(self, df: DataFrame, time_column: str) -> list[str]:
        """Return the existing partitions, excluding those whose period ended by the earliest time in ``df``."""
        state = self.state()
        if not (state.partition_by and state.partitions):
            return list(state.partitions)
        [(min_period,)] = df.agg(
            F.min(state.partition_by.period(df, time_column))
        ).collect()
        return [name for name in state.partitions if min_period and name >= min_period]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given ``partitions``. Later writes don't affect the result."""
        state = self._existing()
        return self._scan(state, self._folders(state, partitions))

    def read_after(self, time_column: str, cutoff: Column | None) -> DataFrame:
        """Read the rows after a literal ``cutoff``, or all rows if None. Older partitions and appends are pruned."""
        state = self._existing()
        spec = self.state().partition_by
        if cutoff is None:
            df = self.read()
        elif spec and time_column == (spec.open_by or spec.column):
            cutoff_df = self.spark.sql("VALUES (0)").select(cutoff.alias("at"))
            [(min_period,)] = cutoff_df.select(spec.period(cutoff_df, "at")).collect()
            df = self.read(
                [
                    name
                    for name in state.partitions
                    if name.removeprefix(OPEN_PREFIX) >= min_period
                ]
            )
        elif self.is_append_only() and (
            date_column := _date_pruning_columns(state.schema).get(time_column)
        ):
            scan_state = replace(
                state,
                schema=StructType(
                    [*state.schema, StructField(date_column, DateType())]
                ),
            )
            df = (
                self._scan(scan_state, self._folders(state))
                .filter(column(date_column) >= day_of(cutoff))
                .drop(date_column)
            )
        else:
            df = self.read()
        return df.filter(is_after(column(time_column), cutoff))

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows of an append-only table.

        By default a backlog is processed as a single batch. Event-time jobs rely on this: if the backlog were split,
        the watermark would advance between batches, and older rows in later batches would be dropped as late data.
        """
        state = self._existing()
        if state.partitions:
            raise ValueError(
                f"Only append-only tables can be streamed, and {self.path} is none"
            )
        reader = self.spark.readStream.schema(_stored_schema(state)).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _from_stored(reader.parquet(f"{self.path}/{_APPENDED}/*"), state)

    def files(self, live: bool = True) -> DataFrame:
        """List the ``path`` and ``bytes`` of the active data files, or of all data files if ``live`` is false."""
        data_roots = [
            f"{self.path}/{name}"
            for name in (_APPENDED, _WRITTEN)
            if self.folder.exists(name)
        ]
        paths = self._folders(self._existing()) if live else data_roots
        if not paths:
            return create_empty_df(
                self.spark, StructType.fromDDL("path string, bytes bigint")
            )
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr(
            "_metadata.file_path AS path", "_metadata.file_size AS bytes"
        )

    def define(
        self,
        schema: StructType,
        *,
        cluster_by: Sequence[str] = (),
        partition_by: Partitioning | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> Table:
        """Create the table empty, or give an existing one these columns, clustering keys and properties.

        A table that has rows keeps the partitioning that they were written with.
        """
        current_state = self.state()
        new_state = replace(
            current_state.with_columns(schema),
            cluster_by=list(cluster_by or current_state.cluster_by),
            partition_by=(
                partition_by
                if partition_by and not self.is_loaded()
                else current_state.partition_by
            ),
            properties={**current_state.properties, **(properties or {})},
        )
        if unknown_keys := [
            key for key in cluster_by if key not in new_state.schema.names
        ]:
            raise ValueError(f"Unknown clustering keys {unknown_keys} for {self.path}")
        if new_state != current_state:
            self._point_at(new_state)
        return self

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update properties of an existing table, such as its comment and tags."""
        self.define(self._existing().schema, properties=properties)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. New columns are added to the schema and read as null in existing rows."""
        if not self.has_taken(batch):
            StagedWrite(self.define(df.schema), appending=True).add(df).commit(
                batch=batch
            )

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table's data and schema. ``df`` may be derived from the table itself."""
        if not self.has_taken(batch):
            StagedWrite(self, from_scratch=True).add(df).commit(batch=batch)

    def expire(self, time_column: str, cutoff: datetime) -> None:
        """Hide rows older than ``cutoff`` from batch and streaming reads, without rewriting any data."""
        state = self._existing()
        effective_cutoff = max(cutoff.isoformat(), state.keep_from.get(time_column, ""))
        self._point_at(
            replace(state, keep_from={**state.keep_from, time_column: effective_cutoff})
        )

    def _existing(self) -> TableState:
        if not self.exists():
            raise FileNotFoundError(f"No table at {self.path}")
        return self.state()

    def _folders(
        self, state: TableState, partitions: Collection[str] | None = None
    ) -> list[str]:
        if self.is_append_only():
            return [f"{self.path}/{_APPENDED}"]
        names = (
            state.partitions.keys()
            if partitions is None
            else state.partitions.keys() & partitions
        )
        return [
            f"{self.path}/{_WRITTEN}/{state.partitions[name]}/{PARTITION}={name}"
            for name in sorted(names)
        ]

    def _scan(self, state: TableState, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, state.schema)
        reader = self.spark.read.schema(_stored_schema(state))
        return _from_stored(reader.parquet(*paths, recursiveFileLookup=True), state)

    def _point_at(self, state: TableState) -> None:
        self.folder.write(
            _POINTER,
            json.dumps({**vars(state), "schema": state.schema.jsonValue()}).encode(),
        )


class StagedWrite:
    """A write staged in a new table directory, invisible to readers until ``commit``.

    By default it replaces whole partitions. ``from_scratch`` replaces all data and the schema; ``appending`` appends.
    """

    def __init__(
        self, table: Table, *, from_scratch: bool = False, appending: bool = False
    ) -> None:
        state = table.state()
        if (
            state.partition_by or state.partitions
            if appending
            else table.is_append_only()
        ):
            raise ValueError(
                f"{table.path} can be appended to or rewritten, but not both"
            )
        self.table = table
        self._appending = appending
        self._name = uuid.uuid4().hex
        self._based_on = state.partitions
        self._state = (
            replace(state, schema=StructType(), widened=[], partitions={})
            if from_scratch
            else state
        )

    def add(self, df: DataFrame, file_count: int | None = None) -> StagedWrite:
        """Write rows so that each file holds its own range of the clustering keys."""
        spec = self._state.partition_by
        count_args = [file_count] if file_count else []
        if not self._state.cluster_by:
            return (
                self.add_unshuffled(df.repartition(*count_args))
                if count_args
                else self.add_by_partition(df)
            )
        # Range boundaries fall only between distinct values, so add a row hash to spread a skewed key across files.
        range_columns = [
            *([spec.name(df)] if spec else []),
            *map(column, self._state.cluster_by),
        ]
        return self.add_unshuffled(
            df.repartitionByRange(*count_args, *range_columns, row_hash(df.schema))
        )

    def add_by_partition(self, df: DataFrame) -> StagedWrite:
        """Stage rows in a few sorted files per partition. Unlike ``add``, this needs no key sampling pass."""
        if spec := self._state.partition_by:
            df = (
                df.withColumn(PARTITION, spec.name(df))
                .hint("rebalance", PARTITION)
                .drop(PARTITION)
            )
        return self.add_unshuffled(df)

    def add_unshuffled(self, df: DataFrame) -> StagedWrite:
        """Stage rows without a shuffle, sorting each file by the clustering keys."""
        state = self._state = self._state.with_columns(df.schema)
        renames = {name: _widened_name(name) for name in state.widened}
        staging_path = f"{self.table.path}/{_WRITTEN}/{self._name}"
        partition_columns = []
        if self._appending:
            df = df.withColumns(
                {
                    date_column: day_of(column(name))
                    for name, date_column in _date_pruning_columns(df.schema).items()
                }
            )
        elif state.partition_by:
            df, partition_columns = df.withColumn(
                PARTITION, state.partition_by.name(df)
            ), [PARTITION]
        else:
            staging_path += f"/{PARTITION}={UNPARTITIONED}"
        if state.cluster_by:
            df = df.sortWithinPartitions(
                *partition_columns, *map(quoted, state.cluster_by)
            )
        df.withColumnsRenamed(renames).write.parquet(
            staging_path, mode="append", partitionBy=partition_columns or None
        )
        return self

    def partitions(self) -> list[str]:
        """List the partitions that have staged data."""
        names = self.table.folder.names(f"{_WRITTEN}/{self._name}/{PARTITION}=*")
        return [name.removeprefix(f"{PARTITION}=") for name in names]

    def read(self) -> DataFrame:
        """Read the rows staged so far."""
        state = replace(
            self._state, partitions=dict.fromkeys(self.partitions(), self._name)
        )
        return self.table._scan(state, self.table._folders(state))

    def commit(
        self, drop_partitions: Collection[str] = (), batch: Batch | None = None
    ) -> None:
        """Commit the staged rows. Partitions in ``drop_partitions`` are dropped unless they have staged data."""
        table = self.table
        if self._appending:
            table.folder.rename(
                f"{_WRITTEN}/{self._name}",
                _appended_folder(batch or Batch(self._name, 0)),
            )
        else:
            current_state = table.state()
            if current_state.partitions != self._based_on:
                raise ConcurrentWriteError(
                    f"Another job rewrote {table.path}; run this one again"
                )
            retained = {
                name: write_id
                for name, write_id in self._state.partitions.items()
                if name not in drop_partitions
            }
            new_state = replace(
                self._state,
                partitions=retained | dict.fromkeys(self.partitions(), self._name),
            )
            table._point_at(
                replace(
                    new_state,
                    batch=batch or current_state.batch,
                    properties=current_state.properties,
                )
            )
        _LOG.info("Committed %s%s", table.path, f" for {batch}" if batch else "")


def _appended_folder(batch: Batch) -> str:
    return f"{_APPENDED}/{batch.stream}-{batch.number}"


def _date_pruning_columns(schema: StructType) -> dict[str, str]:
    """Map each TIMESTAMP_NTZ column to the hidden date column written alongside it in appended files.

    Spark can prune Parquet row groups on date columns, but not on TIMESTAMP_NTZ columns.
    """
    return {
        f.name: f"_day_of_{f.name}"
        for f in schema
        if isinstance(f.dataType, TimestampNTZType)
    }


def _with_data_type(
    struct_field: StructField, data_type: DoubleType | LongType
) -> StructField:
    return StructField(struct_field.name, data_type, metadata=struct_field.metadata)


def _widened_name(name: str) -> str:
    """Return the physical column name for a widened column's double values.

    Parquet bigint values can't be read as doubles, so they stay under the original name.
    """
    return f"_double_{name}"


def _stored_schema(state: TableState) -> StructType:
    base_fields = [
        _with_data_type(f, LongType()) if f.name in state.widened else f
        for f in state.schema
    ]
    return StructType(
        [
            *base_fields,
            *(StructField(_widened_name(name), DoubleType()) for name in state.widened),
        ]
    )


def _from_stored(df: DataFrame, state: TableState) -> DataFrame:
    for name in state.widened:
        df = df.withColumn(
            name, F.coalesce(column(_widened_name(name)), column(name).cast("double"))
        )
        df = df.drop(_widened_name(name)).withMetadata(
            name, state.schema[name].metadata
        )
    for name, cutoff in state.keep_from.items():
        df = df.filter(
            column(name).isNull()
            | (column(name) >= timestamp(datetime.fromisoformat(cutoff)))
        )
    return df
