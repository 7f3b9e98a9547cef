"""SQL models: gold tables defined by a query over other tables."""

from __future__ import annotations

from collections import UserString
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

THIS, MARK = "this", "mark"

_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '-200000-01-01 00:00:00'"


@dataclass(frozen=True)
class IncrementalConfig:
    """Incremental load settings: upsert on ``keys`` only the rows whose ``sequence_by`` is after the high-water mark.

    The high-water mark is the stored maximum minus ``lookback``. ``new_rows_of`` maps input tables to a time column
    used to read them from the high-water mark onward, so that their older files are skipped.
    """

    keys: tuple[str, ...]
    sequence_by: str
    lookback: timedelta = timedelta(0)
    new_rows_of: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class SqlModel:
    """A Spark SQL template in which ``{name}`` references a table and literal braces are escaped by doubling.

    Without ``increment``, every run is a full refresh. With it, the query may use ``{mark}``, the high-water mark, and
    ``{this}``, the model's existing rows. On the first run, ``{mark}`` is a minimum timestamp and ``{this}`` is an
    empty table with the columns in ``schema``.
    """

    sql: str
    increment: IncrementalConfig | None = None
    schema: str | None = None

    @property
    def names(self) -> set[str]:
        """The names of all placeholders in the query."""
        return {
            name for _, name, _, _ in Formatter().parse(self.sql) if name is not None
        }

    @property
    def inputs(self) -> list[str]:
        """The names of the upstream tables that the query reads."""
        return sorted(self.names - {THIS, MARK})

    def rows(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        high_water_mark: str | None = None,
    ) -> DataFrame:
        """Return the result of the query over ``tables``. ``high_water_mark`` is a SQL expression."""
        # Use UserString because Spark would quote a plain str as a string literal.
        return spark.sql(
            self.sql,
            **tables,
            **{MARK: UserString(high_water_mark or _MIN_TIMESTAMP_SQL)},
        )
