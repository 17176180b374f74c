"""Increment-level validation: reject increments with duplicate order IDs or oversized strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.cells import is_integer_text, parse_integer
from orderhouse.functions.logic import is_false_or_null
from orderhouse.operators.skew import lookup
from orderhouse.quality.rules import Rule, list_failures
from orderhouse.runtime import materialize_if_large
from orderhouse.schemas import ORDER_COLUMNS, TEXT_WIDTHS


def max_length_rules() -> list[Rule]:
    """Build rules that enforce the staging table's string length limits, in code points."""
    return [
        Rule(name, "too_long", is_false_or_null(F.char_length(name) > max_length))
        for name, max_length in TEXT_WIDTHS.items()
    ]


def repeated_order_ids(orders: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one failure for each duplicated order ID within each ``per`` group."""
    counts = orders.filter(F.isnotnull("order_id")).groupBy(*per, "order_id").count()
    return counts.filter(F.col("count") > 1).select(
        *per,
        "order_id",
        F.lit("order_id").alias("column_name"),
        F.lit("unique").alias("check_name"),
        F.col("order_id").alias("failure_case"),
    )


def validate_increments(valid_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return all uniqueness and length failures among rows that passed row-level validation.

    Args:
        per: Columns that identify an increment, so that several can be validated in one job.
    """
    length_failures = list_failures(
        valid_df, max_length_rules(), keep=[*per, "order_id"]
    )
    return repeated_order_ids(valid_df, per).unionByName(length_failures)


def exclude_rejected_increments(
    valid_df: DataFrame, failures: DataFrame, increment_column: str
) -> DataFrame:
    """Return only the rows from increments with no failures."""
    rejected_keys = materialize_if_large(
        failures.select(increment_column).distinct(), "refused"
    )
    return lookup(valid_df, rejected_keys, increment_column, "left_anti")


def summarize_duplicates(valid_df: DataFrame) -> DataFrame:
    """Summarize duplicate orders per delivery. A ``version_count`` of 1 means exact duplicates."""
    versions = valid_df.groupBy("delivery_date", *ORDER_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("line_id").alias("line_id")
    )
    orders = versions.groupBy("delivery_date", "order_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("line_id").alias("first_line_id"),
    )
    return orders.filter(F.col("row_count") > 1)


def find_oversized_values(raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Find raw values, in valid or invalid rows, that exceed a length limit or the int32 range."""
    range_rules = [
        Rule(
            name,
            "out_of_range",
            is_false_or_null(is_integer_text(col) & parse_integer(col).isNull()),
        )
        for name, col in (
            ("quantity", F.col("quantity")),
            ("unit_price", F.col("unit_price")),
        )
    ]
    return list_failures(raw_df, max_length_rules() + range_rules, keep).select(
        *keep,
        "column_name",
        F.col("check_name").alias("problem"),
        F.char_length("failure_case").alias("value_length"),
    )
