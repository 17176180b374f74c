"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected copy count, usually fractional. The cumulative sum
of these counts, starting from a random offset, assigns each document an interval, and it is sampled
once per integer in that interval (Madow, "On the theory of systematic sampling", 1949). Documents
are sorted by size, so a source deviates from its target by less than its largest document.
If the error still exceeds the tolerance, the offset is rejected and redrawn (Fuller, "Some design
properties of a rejective sampling procedure", 2009).
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.frames import (
    group_key,
    text_udf,
    select_documents,
    row_key,
    clean_text,
)
from orderhouse.llm.words import split_words
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize

# Adds a non-negative ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_MAX_DRAWS = 64


def weights_by_name(
    weights: Mapping[str, float], otherwise: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources default to ``otherwise``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source") == name, float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(otherwise))))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed_df = _with_row_index(
            sources, F.lit(0), [F.col("source").asc_nulls_last()]
        )
        weight_index = (F.col("rows_before") % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
        return indexed_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    A document's ``size`` is its whitespace-separated word count, or 0 for null or empty text.
    A null ``source`` is treated as its own source. Sources with no words get no copies. Returns
    one row per input row; size ties are broken by a row hash, and duplicate rows are sampled
    separately. The plan is deterministic for a given input and seed, regardless of partitioning.

    Args:
        budget: Target word count of the mix, as a multiple of the word count of ``docs``.
        max_repeats: Maximum number of times a source may be repeated. Any shortfall is
            redistributed among the other sources by weight.
        tolerance: Allowed relative error from a source's target. Each source uses its first random
            offset within tolerance, or else the best of 64. Infinity always accepts the first.

    Returns:
        ``doc_id``, its row ``key``, ``source``, ``size``, ``source_size``, the source's ``target``
        in words, and ``copies``.
    """
    count_words = text_udf(lambda texts: np.diff(split_words(texts).bounds), "long")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            row_key("source").alias("key"),
            "source",
            group_key("source").alias("source_key"),
            count_words(clean_text()).alias("size"),
        ),
        "sizes",
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.max("size").alias("largest")
    )
    targets = _allocate_word_budget(
        materialize(weights(sources), "sources"), budget, max_repeats
    )

    sort_cols = [F.col("size"), F.xxhash64(F.lit(seed), "key"), F.col("key")]
    indexed_docs = _with_row_index(doc_sizes, F.col("source_key"), sort_cols)

    def join_to_docs(sources: DataFrame) -> DataFrame:
        return lookup(
            indexed_docs, sources, "source_key", "inner", count_keys_in=doc_sizes
        )

    # Any offset is acceptable for a source whose largest document is within the tolerance.
    target = F.col("target")
    large_doc_sources = targets.filter(
        (target > 0) & (F.col("largest") > tolerance * target)
    )
    draws = _select_draws(join_to_docs(large_doc_sources), seed, tolerance)
    source_plans = materialize(
        targets.join(draws, "source_key", "left").fillna(0, ["draw"]), "draws"
    )
    return join_to_docs(source_plans).select(
        "doc_id",
        "key",
        "source",
        "size",
        "source_size",
        "target",
        _copy_count(seed).alias("copies"),
    )


def mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Replicate each document according to :func:`plan_mix`, with a zero-based ``copy`` index.

    All columns are preserved, except an existing ``copy`` column. Rows with the same id, source
    and text are deduplicated to one row, which receives their combined copy count.
    """
    plan = plan_mix(docs, weights, budget, max_repeats, seed, tolerance)
    copy_index = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    return select_documents(docs.drop("copy"), row_key("source"), plan).select(
        "row.*", copy_index
    )


def _copy_count(seed: int) -> Column:
    """Count the integers in a document's sampling interval, given its source's ``draw``."""
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key", "draw"), F.lit(2**32)) / 2**32
    # The integer part is always sampled. Accumulate only the fractional part to preserve precision.
    fraction = expected_copies % 1
    row_index = F.col("rows_before")
    extra_copy = F.floor(offset + fraction * (row_index + 1)) - F.floor(
        offset + fraction * row_index
    )
    return F.floor(expected_copies) + extra_copy


def _select_draws(indexed_docs: DataFrame, seed: int, tolerance: float) -> DataFrame:
    """Evaluate all candidate offsets in one pass and return the selected ``draw`` per source."""
    target = F.col("target")
    clamped_error = F.greatest(F.abs(F.col("taken") - target), tolerance * target)
    return (
        indexed_docs.withColumn(
            "draw", F.explode(F.sequence(F.lit(0), F.lit(_MAX_DRAWS - 1)))
        )
        .groupBy("source_key", "target", "draw")
        .agg(F.sum(_copy_count(seed) * F.col("size")).alias("taken"))
        .groupBy("source_key")
        .agg(F.min_by("draw", F.struct(clamped_error, "draw")).alias("draw"))
    )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate words by weight, redistributing the excess from capped sources (water-filling)."""
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = (max_repeats * size).cast("double")
    level = 0.0
    while True:
        is_capped = level * weight >= capacity
        remaining_budget = budget * F.sum(size) - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            target = F.least(capacity, level * weight).alias("target")
            return sources.select("source_key", size, "largest", target)
        level = next_level


def _with_row_index(
    df: DataFrame, group_col: Column, sort_cols: Sequence[Column]
) -> DataFrame:
    """Add ``rows_before``, the zero-based row index within each group, ordered by ``sort_cols``.

    Range partitioning splits a large group into partitions that are indexed in parallel, each
    offset by the group's row count in earlier partitions. The sorted rows are materialized because
    partition boundaries are chosen by random sampling.
    """
    sorted_df = materialize(
        df.withColumn("group", group_col)
        .orderBy("group", *sort_cols)
        .withColumns(
            {"run": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        ),
        "in-order",
    )
    partition_stats = sorted_df.groupBy("group", "run").agg(
        F.count("*").alias("length"), F.min("place").alias("first")
    )
    running_count = F.sum("length").over(Window.partitionBy("group").orderBy("run"))
    offsets = partition_stats.select(
        "group", "run", (running_count - F.col("length") - F.col("first")).alias("by")
    )
    row_index = (F.col("place") + F.col("by")).alias("rows_before")
    return sorted_df.join(offsets, ["group", "run"]).select(*df.columns, row_index)
