"""Skew-resistant joins for tables dominated by a hot key, such as a guest account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.sketches import frequent_items
from orderhouse.runtime import is_broadcastable

_MIN_HOT_SHARE = 0.001
_MIN_HOT_ROWS = 10_000
_SALTS_PER_TASK = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Find the non-null values of ``key`` that are frequent enough to skew a shuffle.

    A key is hot once it fills half an average partition, subject to minimum thresholds. A
    frequent-items sketch finds hot keys in one pass without shuffling by key. The estimate only
    affects partitioning, so approximation error never changes query results.
    """
    min_share = max(_MIN_HOT_SHARE, 0.5 / shuffle_partitions(rows.sparkSession))
    frequent_keys = frequent_items(F.col(key), min_share=min_share, error=min_share / 2)
    row_count, candidates = rows.agg(F.count("*"), frequent_keys).first()
    threshold = max(_MIN_HOT_ROWS, min_share * row_count)
    return [
        value for value, count in candidates if value is not None and count >= threshold
    ]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    count_keys_in: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per ``key``.

    Spark broadcasts a table within the broadcast threshold, so ``rows`` is not shuffled. A larger
    table uses a shuffle join, with hot and null keys salted across all partitions.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        count_keys_in: DataFrame to scan for hot keys, if it is cheaper to read than ``rows``.
        spread_by: Columns to salt by, which distinguish rows sharing a key. Defaults to all.
    """
    if is_broadcastable(table):
        return rows.join(table, key, how)
    hot_keys = find_hot_keys(rows if count_keys_in is None else count_keys_in, key)
    return salted_join(rows, table, key, hot_keys, how, spread_by)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: list,
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join on ``key``, salting rows with ``hot_keys`` and replicating their ``table`` row per salt.

    The salt hashes the row and its partition id, which spreads even exact duplicates. Unlike a
    random salt, it sends each row to the same partition when a failed task is retried.
    """
    salt_count = _SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    is_hot = F.col(key).isin(hot_keys)
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *(spread_by or rows.columns)), F.lit(salt_count)
    )
    row_salt = F.when(is_hot | F.isnull(key), salt).otherwise(0)
    table_salts = F.sequence(F.lit(0), F.when(is_hot, salt_count - 1).otherwise(0))
    return (
        rows.withColumn("_salt", row_salt)
        .join(table.withColumn("_salt", F.explode(table_salts)), [key, "_salt"], how)
        .drop("_salt")
    )
