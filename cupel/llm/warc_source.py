"""The ``warc`` format, a Python data source that reads and writes web archives.

The reader plans partitions from file sizes and supports predicate pushdown on the record type and the other header
columns. Headers are parsed first, so the payloads of filtered-out records are never decompressed or copied. Files
are accessed through ``pyarrow.fs``, so a path may be on a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import operator
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.warc_records import (
    Block,
    WarcError,
    encode_record,
    scan_records,
    split_http,
)

# Maps each string column to the WARC header it holds.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "file": "string",
    "file_offset": "long",
    "headers": "map<string, string>",
    "http_head": "binary",
    "payload": "binary",
}

_SCALARS = ("string", "long")
_BLOCK_COLUMNS = {"http_head", "payload"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, in_values: value in in_values
    or (None if None in in_values else False),
}
_BATCH_BYTES = 4 << 20
_OFFSET_INDEX_INTERVAL_BYTES = 1 << 16


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
    **options: Any,
) -> DataFrame:
    """Read an archive, or all ``.warc`` and ``.warc.gz`` files under a directory, with one row per record.

    ``headers`` holds every header, keyed by lowercase name. A header column is null if its header is missing. The block
    of an HTTP record is split into ``http_head`` and ``payload``; any other block is all payload. Blocks are read only
    if ``columns`` includes one of the two. A directory without archives returns no rows, and a corrupt archive raises
    an error that includes its path. The ``partition_bytes`` option sets the input size per task.

    ``where`` filters records, and its predicates on header columns are pushed down. Filters on the result are not:
    Spark keeps one set of pushed predicates per load, so two queries with different filters would get the same rows.
    """
    _register(spark)
    ddl_fields = [
        f"{name} {dtype}"
        for name, dtype in COLUMN_TYPES.items()
        if name in columns or dtype in _SCALARS
    ]
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    filtered_df = (
        spark.read.format("warc")
        .schema(", ".join(ddl_fields))
        .options(**options)
        .load(path)
        .where(where)
    )
    # The generator prevents downstream filters from being pushed down.
    return filtered_df.select(F.inline(F.array(F.struct(*columns))))


def write_warc(df: DataFrame, path: str, **options: Any) -> None:
    """Append archives to a directory. ``df`` has any of the header columns, ``headers``, ``http_head`` and ``payload``.

    Options are ``compression`` (``gzip`` or ``none``) and ``file_bytes``, the size at which a task starts a new file.
    Files are committed only after the whole job succeeds, so task retries do not create duplicates.
    """
    _register(df.sparkSession)
    df.write.format("warc").options(**options).mode("append").save(path)


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python data sources through the thread's active session, which may be unset in a worker thread.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


class WarcDataSource(datasource.DataSource):
    """Spark entry point for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    """The byte range from ``start`` to ``end`` in a file of ``size`` bytes."""

    path: str
    start: int
    end: int
    size: int


class WarcReader(datasource.DataSourceReader):
    """Plans and reads the partitions of one scan."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._location = options["path"]
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = int(options.get("partition_bytes", 64 << 20))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported predicates on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack small files into partitions and split large files that have a sidecar offset index."""
        file_sizes = _list_files(*_resolve_filesystem(self._location))
        archives = {
            path: size
            for path, size in sorted(file_sizes.items())
            if path.endswith((".warc", ".warc.gz"))
        }
        target_bytes = min(
            self._partition_bytes,
            max(sum(archives.values()) // self._min_partitions, 1 << 20),
        )
        partitions: list[list[FileRange]] = [[]]
        current_bytes = 0
        for path, size in archives.items():
            split_bytes = (
                target_bytes if _offsets_path(path) in file_sizes else max(size, 1)
            )
            for start in range(0, size, split_bytes):
                split = FileRange(path, start, min(start + split_bytes, size), size)
                if current_bytes and current_bytes + split.end - start > target_bytes:
                    partitions.append([])
                    current_bytes = 0
                partitions[-1].append(split)
                current_bytes += split.end - start
        return [datasource.InputPartition(splits) for splits in partitions]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the records that match the pushed filters, in batches of bounded size."""
        filesystem, _ = _resolve_filesystem(self._location)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, split) for split in partition.value
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 100 * len(row["headers"])
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(
        self, filesystem: fs.FileSystem, split: FileRange
    ) -> Iterator[dict[str, Any]]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        with io.BufferedReader(filesystem.open_input_file(split.path), 1 << 16) as file:
            try:
                for offset, headers, block in scan_records(
                    file, *_align_to_record_offsets(filesystem, split)
                ):
                    row = {
                        column: headers.get(name.lower())
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row.update(
                        content_length=block.unread,
                        file=split.path,
                        file_offset=offset,
                        headers=headers,
                    )
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._filters
                    ):
                        yield (
                            row | _decode(block, row["content_type"])
                            if needs_block
                            else row
                        )
            except WarcError as error:
                raise WarcError(
                    f"{split.path}, near byte {file.tell()}: {error}"
                ) from error


@dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    """Commit message with the final names of the files staged by one task."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files in each task and renames those from successful attempts on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        compression = options.get("compression", "gzip")
        if compression not in ("gzip", "none"):
            raise ValueError("compression must be 'gzip' or 'none'")
        self._location = options["path"]
        self._compress = compression == "gzip"
        self._file_bytes = int(options.get("file_bytes", 1 << 30))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        """Write a task's records to archives, each with a sidecar index of offsets at which readers may split it."""
        filesystem, directory = _resolve_filesystem(self._location)
        filesystem.create_dir(directory)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for first_record in records:
            name, offsets = (
                f"{uuid.uuid4().hex}.warc{'.gz' if self._compress else ''}",
                [0],
            )
            with filesystem.open_output_stream(
                f"{directory}/.{name}", compression=None, buffer_size=1 << 20
            ) as archive:
                for record in chain([first_record], records):
                    if archive.tell() >= offsets[-1] + _OFFSET_INDEX_INTERVAL_BYTES:
                        offsets.append(archive.tell())
                    archive.write(record)
                    if archive.tell() >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                f"{directory}/.{_offsets_path(name)}"
            ) as index_file:
                index_file.write("".join(f"{offset}\n" for offset in offsets).encode())
            names += [_offsets_path(name), name]
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        """Rename the staged files to make them visible to readers."""
        filesystem, directory = _resolve_filesystem(self._location)
        filesystem.create_dir(directory)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{directory}/.{name}", f"{directory}/{name}")

    def _encode(self, row: dict[str, Any]) -> bytes:
        headers = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        reserved = {"content-length", *map(str.lower, headers)}
        extra = {
            name: value
            for name, value in row.get("headers") or ()
            if value and name.lower() not in reserved
        }
        return encode_record(
            headers | extra,
            (row.get("http_head") or b"") + (row.get("payload") or b""),
            self._compress,
        )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in location:
        return fs.LocalFileSystem(), location.rstrip("/")
    return fs.FileSystem.from_uri(
        quote(location.rstrip("/").replace("s3a://", "s3://"), safe=":/@")
    )


def _list_files(filesystem: fs.FileSystem, root: str) -> dict[str, int]:
    """Return sizes by path for a file or directory tree, skipping nested names that start with ``.`` or ``_``."""
    if filesystem.get_file_info(root).is_file:
        entries = filesystem.get_file_info([root, _offsets_path(root)])
    else:
        listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        entries = [
            info
            for info in listing
            if not any(prefix in info.path[len(root) :] for prefix in ("/.", "/_"))
        ]
    return {info.path: info.size for info in entries if info.is_file}


def _offsets_path(archive_path: str) -> str:
    return f"{archive_path}.offsets"


def _align_to_record_offsets(
    filesystem: fs.FileSystem, split: FileRange
) -> tuple[int, int]:
    """Round both ends of a split up to an indexed record offset, so adjacent splits stay contiguous."""
    if (split.start, split.end) == (0, split.size):
        return 0, split.size
    with filesystem.open_input_stream(_offsets_path(split.path)) as index_file:
        offsets = [*map(int, index_file.read().split()), split.size]
    return (
        offsets[bisect_left(offsets, split.start)],
        offsets[bisect_left(offsets, split.end)],
    )


def _decode(block: Block, content_type: str | None) -> dict[str, bytes]:
    if (content_type or "").lower().startswith("application/http"):
        return dict(zip(("http_head", "payload"), split_http(block.read())))
    return {"payload": block.read()}


def _is_header_predicate(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_predicate(predicate.child)
    is_supported = type(predicate) in (
        *_COMPARISONS,
        datasource.IsNull,
        datasource.IsNotNull,
        datasource.EqualNullSafe,
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and COLUMN_TYPES.get(predicate.attribute[0]) in _SCALARS
    )


def _evaluate_predicate(
    predicate: datasource.Filter, row: Mapping[str, Any]
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    if isinstance(predicate, datasource.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
