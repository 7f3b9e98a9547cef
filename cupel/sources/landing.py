"""Streaming file sources for landing directories."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.sources.formats import (
    CsvLines,
    JsonLines,
    RecordFormat,
    TextLines,
    TypedFiles,
)
from cupel.storage.folder import Folder


class SchemaEvolutionMode(StrEnum):
    """How to handle source fields that are not in the table's schema."""

    ADD_COLUMNS = "addNewColumns"
    RESCUE = "rescue"
    FAIL = "failOnNewColumns"
    IGNORE = "none"


@dataclass(frozen=True)
class LandingSource:
    """A file source that recursively reads a landing directory or glob pattern.

    Without a ``schema`` (DDL string), columns and types are inferred; plain text defaults to a single ``value`` column.
    ``reader_options`` are passed to Spark's reader, e.g. ``rowTag`` for XML.
    """

    path: str
    file_format: str = "json"
    schema: str | None = None
    evolution: SchemaEvolutionMode = SchemaEvolutionMode.ADD_COLUMNS
    csv_header: bool = False
    max_files_per_batch: int = 10_000
    reader_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.file_format == "text" and not self.schema:
            object.__setattr__(self, "schema", "value string")

    def has_files(self, spark: SparkSession) -> bool:
        """Check whether the landing path contains any files, including those already loaded."""
        return Folder(spark, self.path).has_files()

    def record_format(self, table_schema: StructType) -> RecordFormat:
        """Return the reader for this file format, given the target table's current schema."""
        if self.file_format == "json":
            return JsonLines(table_schema)
        if self.file_format == "csv":
            return CsvLines(self.csv_header, table_schema.names)
        if self.file_format == "text":
            return TextLines(*table_schema.names[:1])
        return TypedFiles(self.file_format, self.reader_options)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the raw content of the files.

        Without a schema, pending files are read in one micro-batch so that type inference covers all of them.
        ``maxFileAge`` is raised because late-arriving files keep their original modification time when moved in, and
        by default Spark skips files more than a week older than the newest one.
        """
        options = {
            **self.reader_options,
            "recursiveFileLookup": "true",
            "maxFileAge": "36500d",
        }
        if self.schema:
            options["maxFilesPerTrigger"] = str(self.max_files_per_batch)
        return self.record_format(StructType()).stream(spark, self.path, options)


def file_name(file_path: Column) -> Column:
    """Extract the file name from a path."""
    return F.substring_index(file_path, "/", -1)
