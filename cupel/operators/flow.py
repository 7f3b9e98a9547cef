"""Processing steps for a silver table: required-column checks, data quality rules and CDC, in that order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cupel.functions.columns import all_not_null
from cupel.operators import expectations
from cupel.operators.changes import ChangeCapture
from cupel.operators.expectations import Rule, ValidationResult


@dataclass(frozen=True)
class Flow:
    """The transformation from a bronze table to a silver table.

    Rows with a null in a ``required`` column, or in a key or sequence column of ``capture``, are rejected. The rest are
    validated against ``rules``. Accepted rows are merged using ``capture``, or appended if it is not set.
    """

    name: str
    rules: tuple[Rule, ...] = ()
    capture: ChangeCapture | None = None
    required: tuple[str, ...] = ()

    @property
    def never_null(self) -> tuple[str, ...]:
        """The columns in which a null causes the row to be rejected."""
        return (
            (*self.required, *self.capture.keys, self.capture.sequence_by)
            if self.capture
            else self.required
        )

    def check(self, df: DataFrame) -> ValidationResult:
        """Count the rows that would be rejected and accepted, and the violations of each rule."""
        return expectations.check(df, self.rules, self.never_null)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows with a null in any ``never_null`` column."""
        return df.filter(~all_not_null(self.never_null))

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that are neither rejected nor dropped."""
        return expectations.accepted(df, self.rules, self.never_null)

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``accepted`` filters out."""
        return expectations.refused(df, self.rules, self.never_null)

    def result(self, df: DataFrame) -> DataFrame:
        """Compute, in batch mode, the silver table that streaming all of ``df`` would produce."""
        return (
            self.capture.apply(self.accepted(df)) if self.capture else self.accepted(df)
        )
