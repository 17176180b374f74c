"""Key-based deduplication and upserts as pure DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls rank lowest.

    ``aggs`` are additional aggregates over all rows for the key. Using an aggregate instead of a
    window means each task shuffles one candidate per key, however many versions the key has.
    """
    values = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest"), *aggs
    )
    return latest.select(
        *("_latest.*" if name == "_latest" else name for name in latest.columns)
    )


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``source`` rows replacing matching keys and inserting new ones."""
    return (
        target.join(source, list(key), "left_anti")
        .unionByName(source)
        .select(*target.columns)
    )


def with_upsert_actions(
    after: DataFrame, before: DataFrame, written: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column to ``after`` describing how the upsert affected each row.

    It is ``inserted`` for a new key, ``updated`` if a value changed, ``unchanged`` if the row was
    overwritten with equal values (null-safe), and ``kept`` if the key is not in ``written``.
    """
    values = F.struct(*(name for name in after.columns if name not in key))
    action = (
        F.when(F.isnull("_old"), "inserted")
        .when(F.col("_old") != values, "updated")
        .when(F.col("_written"), "unchanged")
        .otherwise("kept")
    )
    return (
        after.join(before.select(*key, values.alias("_old")), list(key), "left")
        .join(written.select(*key, F.lit(True).alias("_written")), list(key), "left")
        .select(*after.columns, action.alias("action"))
    )
