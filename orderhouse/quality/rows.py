"""Layer one of validation: rules that each order row passes or fails on its own."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.cells import is_non_empty, parse_cell
from orderhouse.functions.logic import all_of, is_false_or_null
from orderhouse.operators.columns import compute_once
from orderhouse.operators.skew import lookup
from orderhouse.quality.rules import Rule, list_failures
from orderhouse.runtime import cached, materialize
from orderhouse.schemas import ORDER_COLUMNS, ORDER_SCHEMA, PRODUCT_IDS, STATUSES, TEXT

_PARSED_COLUMN_TYPES = {
    field.name: field.dataType for field in ORDER_SCHEMA if field.dataType != TEXT
}


def _raw_column_name(column: str) -> str:
    """The name under which a screened row keeps the text that ``column`` came as."""
    return f"_raw_{column}" if column in _PARSED_COLUMN_TYPES else column


@dataclass(frozen=True)
class RowRules:
    """A valid row has nine readable fields, positive numbers, and an allowed product and status.

    Attributes:
        extra: The caller's own rules, checked after those. They see typed values.
    """

    product_ids: Sequence[str] = PRODUCT_IDS
    statuses: Sequence[str] = STATUSES
    extra: Sequence[Rule] = ()

    def screen(self, rows: DataFrame) -> "Screened":
        """Apply the rules to order rows, raw or typed, in a table or a stream.

        Columns other than the nine are carried along.
        """
        typed = rows.withColumns(
            {
                _raw_column_name(name): F.col(name).cast(TEXT)
                for name in _PARSED_COLUMN_TYPES
            }
        )
        if any(
            rows.schema[name].dataType != kind
            for name, kind in _PARSED_COLUMN_TYPES.items()
        ):
            typed = compute_once(typed.drop(*_PARSED_COLUMN_TYPES), self._parsed_cells)
        return Screened(
            self, typed.withColumn("is_valid", self._is_valid), tuple(rows.columns)
        )

    @cached_property
    def errors(self) -> list[Column]:
        """For a screened row: its first error as a struct, and its number of errors."""
        first_error = F.coalesce(
            *(
                F.when(is_false_or_null(r.passes), _describe_failure(r))
                for r in self._rules
            )
        )
        error_count = sum(
            is_false_or_null(rule.passes).cast("int") for rule in self._rules
        )
        return [first_error.alias("first_error"), error_count.alias("error_count")]

    @cached_property
    def _parsed_cells(self) -> dict[str, Column]:
        return {
            name: parse_cell(F.col(_raw_column_name(name)), kind)
            for name, kind in _PARSED_COLUMN_TYPES.items()
        }

    @cached_property
    def _is_valid(self) -> Column:
        return ~is_false_or_null(all_of(rule.passes for rule in self._rules))

    @cached_property
    def _rules(self) -> list[Rule]:
        """One rule per field, in field order, and then the extra ones."""
        value_rules = [
            Rule(
                "product_id",
                "not_allowed",
                F.col("product_id").isin(list(self.product_ids)),
            ),
            Rule("quantity", "not_positive", F.col("quantity") > 0),
            Rule("unit_price", "not_positive", F.col("unit_price") > 0),
            Rule("order_date", "unreadable", F.isnotnull("order_date")),
            Rule("status", "not_allowed", F.col("status").isin(list(self.statuses))),
        ]
        by_column = {rule.column: rule for rule in value_rules}
        standard = [
            by_column.get(name) or Rule(name, "missing", is_non_empty(F.col(name)))
            for name in ORDER_COLUMNS
        ]
        return [*standard, *self.extra]


def _describe_failure(rule: Rule) -> Column:
    """What to report when ``rule`` fails. A cell that is missing or unreadable is only that."""
    cell = F.col(_raw_column_name(rule.column)).cast(TEXT)
    kind = (
        F.when(~is_non_empty(cell), "missing")
        .when(F.isnull(rule.column), "unreadable")
        .otherwise(rule.name)
    )
    return F.struct(
        F.lit(rule.column).alias("error_column"),
        kind.alias("error_kind"),
        cell.alias("error_value"),
    )


@dataclass(frozen=True)
class Screened:
    """Rows after layer one. Every input row is in exactly one of ``valid`` and ``rejected``.

    Attributes:
        marked: All rows, typed, with an ``is_valid`` flag.
    """

    rules: RowRules
    marked: DataFrame
    columns: tuple[str, ...]

    @property
    def valid(self) -> DataFrame:
        """The rows that passed, typed."""
        return self.marked.filter("is_valid").select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        """The other rows as they came, with their first error and their ``error_count``.

        ``error_column``, ``error_kind`` and ``error_value`` name the first failing field, what is
        wrong with it, and its text.
        """
        as_sent = [F.col(_raw_column_name(name)).alias(name) for name in self.columns]
        described = self.marked.filter("NOT is_valid").select(
            *as_sent, *self.rules.errors
        )
        return described.select(*self.columns, "first_error.*", "error_count")

    def stored(self) -> "Screened":
        """Parse the input once into shared scratch space, for all later uses."""
        return replace(self, marked=materialize(self.marked, "screened"))

    @contextmanager
    def cached(self) -> Iterator["Screened"]:
        """Read and parse the input only once for all uses within a ``with`` block."""
        with cached(self.marked):
            yield self


STANDARD_RULES = RowRules()


def check_custom_rules(
    rows: DataFrame, rules: Sequence[Rule], catalogue: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """List the failures of a caller's own rules, each applied apart from the others.

    Besides the row's columns, a rule may use ``in_catalogue``, which tells whether the row's
    ``product_id`` is among those of ``catalogue``.
    """
    listed = (
        catalogue.select("product_id")
        .distinct()
        .withColumn("in_catalogue", F.lit(True))
    )
    flagged = lookup(rows, listed, "product_id").fillna(False, ["in_catalogue"])
    failures = list_failures(flagged, rules, keep)
    return failures.select(
        *keep, F.col("check_name").alias("rule_name"), "failure_case"
    )
