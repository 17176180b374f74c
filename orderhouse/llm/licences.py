"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

A licence rarely spans the whole document, so each *passage* is compared: the full text and each of
its paragraphs, lines and sentences. Rows are processed independently, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.frames import (
    nested_literal,
    evaluate_once,
    clean_text,
    with_struct_fields,
)
from orderhouse.llm.licence_templates import TEMPLATES

# Delimiters for paragraphs (including those inside comment blocks), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[ \t\r#*/;%-]*+\n", r"\n", r"[.!?]\s|\n")
_TEMPLATE_TYPE = "array<struct<licence: string, bigrams: array<long>>>"


def with_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add or replace each document's ``licences``, and its best match's ``licence`` and ``dice``.

    Text is normalised to lower-case words, with "licence" spelt "license". Each passage matches
    only its most similar template; ties go to the greatest licence id. Documents with no match,
    including null or empty ones, get an empty ``licences`` array and null in the other two columns.
    Returns one row per input row.

    Args:
        templates: (licence id, template text) pairs. They are embedded in the query plan.
        min_dice: Minimum Dice coefficient between a passage and a template: twice the number of
            shared distinct bigrams, over the sum of their distinct bigram counts. Must be positive.
    """
    prepared_templates = _prepare_templates(docs.sparkSession, templates)
    # To reach min_dice, the intersection must cover at least this fraction of each set.
    min_overlap = min_dice / (2 - min_dice) - 1e-9

    def match_passages(candidates: Column) -> Column:
        full_text = F.array(clean_text())
        passages = F.array_distinct(
            F.concat(
                full_text, *(F.split(clean_text(), sep) for sep in _PASSAGE_DELIMITERS)
            )
        )
        bigram_sets = F.transform(
            F.transform(passages, _normalised_words), _distinct_bigrams
        )
        best_matches = F.transform(
            bigram_sets, lambda bigrams: _best_match(bigrams, candidates, min_overlap)
        )
        matches = F.filter(best_matches, lambda match: match.dice >= min_dice)
        return F.when(F.size(candidates) > 0, matches).otherwise(F.array())

    def summarise_matches(matches: Column) -> Column:
        best = F.array_max(matches)
        licences = F.sort_array(F.array_distinct(matches.licence)).alias("licences")
        return F.struct(
            licences, best.licence.alias("licence"), best.dice.alias("dice")
        )

    candidates = _candidate_templates(clean_text(), prepared_templates, min_overlap)
    return with_struct_fields(
        docs,
        evaluate_once(evaluate_once(candidates, match_passages), summarise_matches),
    )


def _candidate_templates(
    text: Column, templates: list[dict], min_overlap: float
) -> Column:
    """Prefilter to templates sharing enough bigrams with the full text for a passage to match."""
    template_bigrams = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )

    def filter_by_overlap(shared_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_count = min_overlap * F.size(template.bigrams)
            overlap_count = F.size(F.array_intersect(template.bigrams, shared_bigrams))
            return (F.size(shared_bigrams) >= min_count) & (overlap_count >= min_count)

        return F.filter(nested_literal(templates, _TEMPLATE_TYPE), has_min_overlap)

    bigrams = evaluate_once(_normalised_words(text), _bigram_hashes)
    return evaluate_once(
        F.array_distinct(F.filter(bigrams, lambda x: x.isin(template_bigrams))),
        filter_by_overlap,
    )


def _best_match(bigrams: Column, templates: Column, min_overlap: float) -> Column:
    """Return the highest ``dice`` and its ``licence`` among templates that pass the size filter."""
    size = F.size(bigrams)

    def has_compatible_size(template: Column) -> Column:
        return F.size(template.bigrams).between(size * min_overlap, size / min_overlap)

    def score_template(template: Column) -> Column:
        overlap_count = F.size(F.array_intersect(bigrams, template.bigrams))
        dice = 2 * overlap_count / (size + F.size(template.bigrams))
        return F.struct(dice.alias("dice"), template.licence.alias("licence"))

    return F.array_max(
        F.transform(F.filter(templates, has_compatible_size), score_template)
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute template bigrams with the same Spark expressions used for documents."""
    records = [{"licence": licence, "text": text} for licence, text in templates]
    templates_df = spark.range(1).select(
        F.inline(
            nested_literal(records, "array<struct<licence: string, text: string>>")
        )
    )
    bigrams_df = templates_df.select(
        "licence", _distinct_bigrams(_normalised_words(F.col("text"))).alias("bigrams")
    )
    return [row.asDict() for row in bigrams_df.collect() if row.bigrams]


def _normalised_words(text: Column) -> Column:
    normalised_text = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.array_remove(F.split(normalised_text, r"[^a-z0-9\p{L}]+"), "")


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_bigram_hashes(words))


def _bigram_hashes(words: Column) -> Column:
    """Hash each pair of adjacent words."""
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda next_word, i: F.xxhash64(words[i], next_word))
