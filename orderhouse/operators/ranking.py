"""Global ranking without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators.skew import shuffle_partitions

_MAX_RANGE_BOUNDARIES = 4096


def rank_descending(df: DataFrame, by: str, name: str) -> DataFrame:
    """Add rank column ``name``: 1 plus the number of rows with a greater ``by`` value.

    Rows are range-partitioned by quantile and ranked in parallel, then offset by the row count of
    all higher ranges. A hot value becomes a range boundary; its rows all tie, so they can be
    salted across tasks. ``df`` is scanned three times and should be cheap to read, and ``by``
    must be a non-null integer column.
    """
    value = F.col(by)
    bucket_count = min(2 * shuffle_partitions(df.sparkSession), _MAX_RANGE_BOUNDARIES)
    fractions = [step / bucket_count for step in range(bucket_count + 1)]
    (quantiles,) = df.agg(
        F.percentile_approx(value, fractions, accuracy=10 * bucket_count)
    ).first()
    boundaries = _long_array(sorted(set(quantiles or []), reverse=True))

    is_boundary = F.get(boundaries, F.col("_cuts_above")).eqNullSafe(value)
    with_ranges = df.withColumn(
        "_cuts_above", _count_greater(boundaries, value)
    ).withColumns(
        {
            "_range": 2 * F.col("_cuts_above") + is_boundary.cast("int"),
            "_salt": F.when(
                is_boundary, F.pmod(F.hash(*df.columns), F.lit(bucket_count))
            ),
        }
    )

    range_sizes = dict(with_ranges.groupBy("_range").count().collect())
    rank_offsets = [0]
    for index in range(max(range_sizes, default=0)):
        rank_offsets.append(rank_offsets[-1] + range_sizes.get(index, 0))

    rank_in_range = F.rank().over(
        Window.partitionBy("_range", "_salt").orderBy(value.desc())
    )
    rank = F.get(_long_array(rank_offsets), F.col("_range")) + rank_in_range
    return with_ranges.select(*df.columns, rank.alias(name))


def _long_array(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _count_greater(sorted_desc: Column, value: Column) -> Column:
    """Count the elements of a descending array that exceed ``value``, using binary search."""
    strides = [
        2**power for power in reversed(range(_MAX_RANGE_BOUNDARIES.bit_length()))
    ]

    def advance(count: Column, stride: Column) -> Column:
        candidate = count + stride
        return F.when(F.get(sorted_desc, candidate - 1) > value, candidate).otherwise(
            count
        )

    return F.aggregate(F.lit(strides), F.lit(0), advance)
