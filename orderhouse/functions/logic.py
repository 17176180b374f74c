"""Boolean helpers for null-safe checks under SQL's three-valued logic."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def is_false_or_null(condition: Column) -> Column:
    """True where ``condition`` is false or null, so every row either passes or fails a check."""
    return ~condition.eqNullSafe(True)
