"""A warehouse directory of tables, addressed as ``layer.table``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cupel.session import new_shared_folder_path
from cupel.storage.folder import Folder
from cupel.storage.table import Table

_TABLE_NAME = re.compile(r"\w+\.\w+")


@dataclass(frozen=True)
class Warehouse:
    """Keeps ``gold.fct_orders`` under ``<root>/gold/fct_orders``, and likewise every other table."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory, for ad hoc runs."""
        return cls(spark, new_shared_folder_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return the table with the given name, whether or not it exists yet."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"A table name has the form layer.table, got {name!r}")
        return Table(self.spark, f"{self.root.rstrip('/')}/{name.replace('.', '/')}")

    def tables(self) -> dict[str, Table]:
        """Return all existing tables keyed by name, including side tables."""
        root = Folder(self.spark, self.root)
        names = [
            f"{layer}.{name}"
            for layer in root.names("*")
            for name in root.names(f"{layer}/*")
        ]
        candidates = {
            name: self.table(name) for name in names if _TABLE_NAME.fullmatch(name)
        }
        return {name: table for name, table in candidates.items() if table.exists()}
