"""Quality rules with cutoffs calibrated per stratum to limit the false rejection rate."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import sizes_to_offsets
from orderhouse.llm.frames import (
    group_key,
    join_documents,
    text_udf,
    clean_text,
    with_struct_fields,
)
from orderhouse.llm.risk_control import (
    RiskGuarantee,
    Threshold,
    broken_rules,
    calibrate,
)
from orderhouse.llm.words import TokenisedTexts, as_bytes, split_words

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3

THRESHOLDS = (
    Threshold(
        "symbols",
        "try_divide(n_symbols, n_words)",
        (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5),
    ),
    Threshold("repeated_words", "try_divide(n_repeat_words, n_words)", (0.2, 0.3, 0.4)),
    Threshold("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0.2, 0.3, 0.5)),
    Threshold("long_words", "try_divide(word_chars, n_words)", (8, 10, 15)),
)


@dataclass(frozen=True)
class QualityRules:
    """A fixed base rule, and calibrated rules for the documents that pass it.

    Attributes:
        min_words: Minimum word count required by the base rule.
        max_repeat_percent: Maximum percentage of repeated words allowed by the base rule.
        strata: Columns to stratify by, with separate cutoffs per stratum. Null is a distinct value.
        thresholds: The calibrated rules, over the columns added by :func:`with_quality_metrics`.
        guarantee: Bound on their rejection rate among good documents that pass the base rule.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    strata: Sequence[str] = ("lang",)
    thresholds: Sequence[Threshold] = THRESHOLDS
    guarantee: RiskGuarantee = RiskGuarantee()

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        too_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | too_repetitive


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add or replace the metrics used by the quality rules. All are 0 for null or empty text.

    Words are split on ASCII whitespace and lines on line feeds. The metrics are ``n_words``;
    ``word_chars``, code points in words; ``n_symbols``, characters in ``#*$%&|<>``; ``n_lines``,
    non-blank lines; ``n_dup_lines``, non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, words in any trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    return with_struct_fields(docs, text_udf(_compute_metrics, schema)(clean_text()))


def calibrate_rules(
    metrics_df: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Calibrate cutoffs per stratum on all labelled documents that pass the base rule.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good). Null labels are ignored, and an id with
    conflicting labels counts as good. Returns the result of :func:`.risk_control.calibrate`.
    """
    doc_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy(F.col("doc_id").alias("key"))
        .agg((F.max(F.col("quality").cast("int")) > 0).alias("good"))
    )
    passing_df = metrics_df.filter(~rules.base_failed())
    labelled_df = join_documents(passing_df, F.col("doc_id"), doc_labels, "inner")
    stratum = group_key(*(f"row.{name}" for name in rules.strata)).alias("stratum")
    holdout_df = labelled_df.select(
        stratum, "good", *(f"row.{name}" for name in QUALITY_METRICS)
    )
    return calibrate(holdout_df, rules.thresholds, rules.guarantee)


def with_quality_flags(
    metrics_df: DataFrame, cutoffs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add or replace ``base_failed``, ``broken_rules`` (failed calibrated rule names) and ``kept``.

    Returns one row per input row. A metric equal to its cutoff passes. Only the base rule applies
    to a stratum without cutoffs, such as one with no labels.
    """
    stratum_cutoffs = cutoffs.select(F.col("stratum").alias("key"), "cutoffs")
    input_df = metrics_df.drop("base_failed", "broken_rules", "kept")
    joined_df = join_documents(
        input_df, group_key(*rules.strata), stratum_cutoffs, "left"
    )
    violations = broken_rules(rules.thresholds, F.col("cutoffs"))
    return joined_df.select(
        "row", "cutoffs", *(f"row.{name}" for name in QUALITY_METRICS)
    ).select(
        "row.*",
        rules.base_failed().alias("base_failed"),
        violations.alias("broken_rules"),
        (~rules.base_failed() & (F.size(violations) == 0)).alias("kept"),
    )


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[words.bounds])

    text_bytes = as_bytes(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in text_bytes
    ]
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in text_bytes
        ],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sum_per_text(_in_repeated_window(words)),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in QUALITY_METRICS], QUALITY_METRICS
    )


def _in_repeated_window(words: TokenisedTexts) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in its text."""
    text_ids = words.text_numbers()
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WINDOW] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    # Encode n-grams one word at a time, starting from the text id, so the ids are collision-free.
    ngram_ids = text_ids[starts].astype(np.int64)
    for offset in range(_REPEAT_WINDOW):
        _, ngram_ids = np.unique(
            ngram_ids << 32 | words.codes[starts + offset], return_inverse=True
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(text_ids), dtype=bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
