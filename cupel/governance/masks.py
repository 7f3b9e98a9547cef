"""Column masking based on the user's group memberships.

Groups are resolved before query planning, so a mask is a plain expression for most users and adds no overhead for
privileged users. Each mask is defined once in SQL and shared by the DataFrame API and the SQL functions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import quoted

# Mask templates for unprivileged users. The salted hash hides emails but is deterministic, so joins still work.
MASKS = {
    "email": "sha2(concat({value}, {salt}), 256)",
    "phone": "concat('XXX-XXX-', right({value}, 4))",
    "redact": "if({value} IS NULL, NULL, 'REDACTED')",
}


@dataclass(frozen=True)
class Masking:
    """Masking settings: the secret ``salt`` used for hashing, and the group whose members see unmasked data."""

    salt: str = field(repr=False)
    privileged_group: str = "payroll_admins"

    def __post_init__(self) -> None:
        if not self.salt:
            raise ValueError(
                "Without a salt, anyone could test a guessed address against its hash"
            )

    def masked(self, column: str, mask: str, groups: Collection[str]) -> Column:
        """Return ``column`` with ``mask`` applied, or unmasked if ``groups`` includes the privileged group."""
        return F.expr(self._sql(mask, quoted(column), groups))

    def apply(
        self, df: DataFrame, masks: Mapping[str, str], groups: Collection[str]
    ) -> DataFrame:
        """Replace each column in ``masks`` with its masked value. Downstream operations see only the masked values."""
        return df.withColumns(
            {
                column: self.masked(column, mask, groups)
                for column, mask in masks.items()
            }
        )

    def register_functions(self, spark: SparkSession, groups: Collection[str]) -> None:
        """Register the SQL functions ``mask_email``, ``mask_phone`` and ``mask_redact`` in a user's session."""
        for mask in MASKS:
            signature = f"mask_{mask}(value STRING) RETURNS STRING"
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {self._sql(mask, 'value', groups)}"
            )

    def _sql(self, mask: str, value_expr: str, groups: Collection[str]) -> str:
        masked_expr = MASKS[mask].format(
            value=value_expr, salt=f"CAST(X'{self.salt.encode().hex()}' AS STRING)"
        )
        return value_expr if self.privileged_group in set(groups) else masked_expr
