"""External data sources: databases, other warehouses and exported files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ExternalSource:
    """A Spark batch source defined by a format and options. Options may contain passwords, so ``repr`` omits them."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_config(cls, config: Mapping[str, object]) -> ExternalSource:
        """Create a source from a mapping containing ``format`` (default ``parquet``) and its reader options."""
        options = {name: str(value) for name, value in config.items()}
        return cls(options.pop("format", "parquet"), options)

    @classmethod
    def file(cls, path: str, file_format: str = "parquet") -> ExternalSource:
        """Create a source for an exported file or directory."""
        return cls(file_format, {"path": path})

    @classmethod
    def database(
        cls,
        url: str,
        table: str,
        partition_col: str,
        num_partitions: int,
        **options: str,
    ) -> ExternalSource:
        """A JDBC table, read over ``splits`` connections in ranges of a number, date or timestamp column."""
        partition_options = {
            "partitionColumn": partition_col,
            "numPartitions": str(num_partitions),
        }
        return cls(
            "jdbc",
            {
                "url": url,
                "dbtable": table,
                "fetchsize": "10000",
                **partition_options,
                **options,
            },
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source. For a partitioned JDBC read without bounds, query the database for them first."""
        options = dict(self.options)
        if (
            self.format == "jdbc"
            and "partitionColumn" in options
            and "lowerBound" not in options
        ):
            col_name = options.pop("partitionColumn")
            bounds_query = f"(SELECT MIN({col_name}) AS low, MAX({col_name}) AS high FROM {options['dbtable']}) bounds"
            lower_bound, upper_bound = spark.read.load(
                format="jdbc", **{**options, "dbtable": bounds_query}
            ).first()
            if lower_bound is not None:
                options.update(
                    partitionColumn=col_name,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                )
        return spark.read.load(format=self.format, **options)
