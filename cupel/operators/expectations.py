"""Row-level data quality rules that warn, drop or fail.

Every rule is evaluated on every row, and a null condition counts as a violation. A FAIL rule therefore also fires on
a row that a DROP rule would have removed, and counts are always computed before rows are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import all_of, all_not_null, any_of


class Action(StrEnum):
    """The action taken on a rule violation: only count the row, drop it, or abort the update."""

    WARN = "WARN"
    DROP = "DROP"
    FAIL = "FAIL"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that rows are expected to meet."""

    name: str
    condition: str
    action: Action

    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule and is never null."""
        return ~F.coalesce(F.expr(self.condition), F.lit(False))


class RuleViolation(RuntimeError):
    """Raised when rows violate a FAIL rule, in which case no part of the update may be written."""


@dataclass(frozen=True)
class ValidationResult:
    """Row counts for one update. ``rejected`` rows had a null required column; the rest were ``checked`` by rules."""

    rejected: int
    checked: int
    accepted: int
    failures: dict[Rule, int]

    def raise_if_fatal(self) -> None:
        """Raise ``RuleViolation`` listing the violated FAIL rules, if there are any."""
        fatal = {
            rule.name: count
            for rule, count in self.failures.items()
            if count and rule.action == Action.FAIL
        }
        if fatal:
            raise RuleViolation(
                "; ".join(
                    f"{count} rows break rule {name}" for name, count in fatal.items()
                )
            )


def check(
    df: DataFrame, rules: Sequence[Rule], required: Sequence[str] = ()
) -> ValidationResult:
    """Count an update's rejected rows, accepted rows and rule violations in a single pass.

    The counts come from an aggregation rather than accumulators, so they stay exact when tasks are retried.
    """
    complete = all_not_null(required)
    conditions = [
        ~complete,
        complete,
        complete & _passes_enforced_rules(rules),
        *(complete & rule.broken() for rule in rules),
    ]
    rejected, checked, passed, *failures = df.agg(
        *map(F.count_if, conditions)
    ).collect()[0]
    return ValidationResult(rejected, checked, passed, dict(zip(rules, failures)))


def accepted(
    df: DataFrame, rules: Sequence[Rule], required: Sequence[str] = ()
) -> DataFrame:
    """Return rows with non-null ``required`` columns and no DROP or FAIL violations. The filter is pushed down."""
    return df.filter(all_not_null(required) & _passes_enforced_rules(rules))


def refused(
    df: DataFrame, rules: Sequence[Rule], required: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that ``accepted`` filters out."""
    return df.filter(
        ~all_not_null(required) | violates_any(rules, Action.FAIL, Action.DROP)
    )


def get_quarantined_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate a DROP or FAIL rule, with all their ``failed_rules`` and the ``worst_action``."""
    failed_rules = [
        F.when(rule.broken(), rule.name)
        for rule in sorted(rules, key=lambda rule: rule.name)
    ]
    worst_action = F.when(
        violates_any(rules, Action.FAIL), Action.FAIL.value
    ).otherwise(Action.DROP.value)
    return refused(df, rules).withColumns(
        {"failed_rules": F.concat_ws(",", *failed_rules), "worst_action": worst_action}
    )


def rule_counts(df: DataFrame, rules: Sequence[Rule], by: Sequence[str]) -> DataFrame:
    """Return one row per group and rule, with its ``passed_records`` and ``failed_records`` counts."""
    counts_df = df.groupBy(*by).agg(
        F.count("*").alias("_rows"),
        F.array(*(F.count_if(rule.broken()) for rule in rules)).alias("_failed"),
    )
    results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action.value).alias("rule_action"),
            (F.col("_rows") - F.col("_failed")[index]).alias("passed_records"),
            F.col("_failed")[index].alias("failed_records"),
        )
        for index, rule in enumerate(rules)
    ]
    return counts_df.select(*by, F.inline(F.array(*results)))


def violates_any(rules: Sequence[Rule], *actions: Action) -> Column:
    """Return a predicate that is true for rows that violate a rule with one of the given actions."""
    return any_of(rule.broken() for rule in rules if rule.action in actions)


def _passes_enforced_rules(rules: Sequence[Rule]) -> Column:
    return all_of(
        F.expr(rule.condition) for rule in rules if rule.action != Action.WARN
    )
