"""Mergeable sketches, sized by the caller's error tolerance."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_DISTINCT_PRECISION_BITS = 14
# A frequent-items sketch tracking m items has a maximum error of 3.5 / m of the row count.
_FREQUENT_ERROR_FACTOR = 3.5


def distinct_sketch(value: Column) -> Column:
    """Aggregate distinct values into a HyperLogLog sketch, ignoring nulls and empty strings."""
    return F.hll_sketch_agg(value, _DISTINCT_PRECISION_BITS)


def frequent_items(value: Column, min_share: float, error: float) -> Column:
    """Aggregate into a top-k array of ``item`` and estimated ``count``, most frequent first.

    The array is sized to fit every value occurring in at least ``min_share`` of the rows, and may
    include less frequent ones. Each count is accurate to within ``error`` times the row count.
    """
    k = math.ceil(1 / min_share)
    max_items_tracked = math.ceil(_FREQUENT_ERROR_FACTOR / error)
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(max_items_tracked))
