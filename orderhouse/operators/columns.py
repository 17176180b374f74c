"""Helpers for adding columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns``, evaluating each once per row even if downstream filters reference it.

    With ``withColumns``, predicate pushdown inlines the expression into every filter, which
    doubles the cost of validating a feed. A generator acts as an optimisation barrier, and a
    single-row generator still runs within whole-stage codegen.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
