"""Validation rules and results, with helpers for listing and counting failures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.logic import all_of, is_false_or_null

_MAX_EXAMPLES = 10
_MAX_EXAMPLE_LENGTH = 200


@dataclass(frozen=True, eq=False)
class Rule:
    """A named check on ``column``. A row fails if ``passes`` is false or null."""

    column: str
    name: str
    passes: Column


class Refused(Exception):
    """Raised when a validation failure blocks a load."""


@dataclass(frozen=True)
class Verdict:
    """The result of a validation check: all failures and their count."""

    subject: str
    failures: DataFrame
    failure_count: int

    @classmethod
    def of(cls, subject: str, failures: DataFrame) -> "Verdict":
        return cls(subject, failures, failures.count())

    @property
    def passed(self) -> bool:
        return self.failure_count == 0

    def require(self) -> None:
        """Raise :class:`Refused` with example failures if the check failed."""
        if not self.passed:
            examples = self.failures.take(_MAX_EXAMPLES)
            lines = [f"  {row.asDict()!s:.{_MAX_EXAMPLE_LENGTH}}" for row in examples]
            raise Refused("\n".join([str(self), *lines]))

    def __str__(self) -> str:
        outcome = "passed" if self.passed else f"failed in {self.failure_count} cases"
        return f"{self.subject} {outcome}"


def list_failures(
    df: DataFrame, rules: Sequence[Rule], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed rule.

    The output contains the ``keep`` columns, ``column_name``, ``check_name`` and ``failure_case``
    (the failing value as a string).
    """
    rule_results = [
        F.struct(
            is_false_or_null(rule.passes).alias("failed"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("check_name"),
            F.col(rule.column).cast("string").alias("failure_case"),
        )
        for rule in rules
    ]
    return (
        df.filter(is_false_or_null(all_of(rule.passes for rule in rules)))
        .select(*keep, F.inline(F.array(*rule_results)))
        .filter("failed")
        .drop("failed")
    )


def count_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its failure count, computed in a single pass over ``df``."""
    counts = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("check_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_false_or_null(rule.passes)).alias("failure_count"),
        )
        for rule in rules
    ]
    return (
        df.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("passes", F.col("failure_count") == 0)
    )
