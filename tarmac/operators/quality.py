"""Ordered validity rules, first-failure reasons and the valid/rejected split.

A rule holds or fails for a row.  A rule whose predicate cannot be decided
(evaluates to NULL, e.g. ``status IN (...)`` on a NULL status) fails, so no row is
lost between the valid and the rejected side: both sides are filtered on one
reason column, never on a predicate and its negation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    reason: str
    holds: Column


def first_failure(rules: list[Rule]) -> Column:
    """The reason of the first rule that does not hold, NULL when all hold."""
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        reason = F.when(~F.coalesce(rule.holds, F.lit(False)), F.lit(rule.reason)).otherwise(reason)
    return reason


def tag(df: DataFrame, rules: list[Rule], reason_column: str) -> DataFrame:
    """Append the first-failure reason column."""
    return df.withColumn(reason_column, first_failure(rules))


def valid_rows(tagged: DataFrame, reason_column: str) -> DataFrame:
    return tagged.filter(F.col(reason_column).isNull()).drop(reason_column)


def rejected_rows(tagged: DataFrame, reason_column: str) -> DataFrame:
    return tagged.filter(F.col(reason_column).isNotNull())


def split(df: DataFrame, rules: list[Rule], reason_column: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``; rejected rows carry the reason column."""
    tagged = tag(df, rules, reason_column)
    return valid_rows(tagged, reason_column), rejected_rows(tagged, reason_column)


def all_hold(rules: list[Rule]) -> Column:
    """True when every rule holds; undecidable counts as failing."""
    return first_failure(rules).isNull()
