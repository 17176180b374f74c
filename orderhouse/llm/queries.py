"""Predefined corpus reports. Each takes a Spark session and the corpus directory.

The directory contains the ``documents``, ``labels`` and ``benchmark`` tables as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import identifiers, quality
from orderhouse.llm.backoff import score_leave_one_out
from orderhouse.llm.decontamination import measure_contamination
from orderhouse.llm.licences import with_licences
from orderhouse.llm.mixing import plan_mix, round_robin_weights
from orderhouse.llm.phrase_index import build_index
from orderhouse.llm.sanitisation import format_spans, sanitise
from orderhouse.llm.simhash import group_near_duplicates
from orderhouse.llm.token_lengths import (
    length_histogram,
    vocabulary_path,
    with_token_counts,
)
from orderhouse.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from orderhouse.runtime import materialize
from orderhouse.sources.snapshot import table_path

SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])
_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 20% of document ids whose toxicity labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the corpus, excluding the held-out labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's personal identifiers and list all redacted spans."""
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitise(docs).select(
        "row.doc_id",
        *map(count_spans, identifiers.IDENTIFIER_KINDS),
        F.sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        count_spans("generalised"),
        count_spans("removed"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    index = build_index(read_corpus_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document when sources are mixed at weights 5, 2, 1, ..."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    scores = score_leave_one_out(
        read_corpus_table(spark, data_dir, "documents"), order=3
    )
    names = ("n_unseen", "n_unigram", "n_bigram", "n_trigram")
    match_counts = (
        F.col("n_matched")[order].alias(name) for order, name in enumerate(names)
    )
    return scores.select("doc_id", "n_words", "log_score", "perplexity", *match_counts)


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by token length, with the tokens retained when truncating at each length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return length_histogram(with_token_counts(docs, vocabulary or vocabulary_path()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = with_toxicity(docs, corpus_toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document declares or quotes."""
    matches = with_licences(read_corpus_table(spark, data_dir, "documents"))
    licence_count = F.size("licences").cast("long").alias("n_licences")
    licence_names = F.array_join("licences", ",").alias("licences")
    return matches.select("doc_id", "licence", "dice", licence_count, licence_names)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents using cutoffs calibrated on per-language labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metrics = quality.with_quality_metrics(docs).select(
        "doc_id", "lang", *quality.QUALITY_METRICS
    )
    stored_metrics = materialize(metrics, "measures")
    cutoffs = quality.calibrate_rules(
        stored_metrics, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.with_quality_flags(stored_metrics, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )
