"""A character 4-gram language model trained on the words of a corpus."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.frames import (
    Columns,
    Rows,
    map_arrow_partitions,
    text_chunks,
    clean_text,
)
from orderhouse.llm.words import split_terms

NGRAM_ORDER = 4
# Symbols: the word boundary, a to z, four buckets for all other letters, and one for digits.
NUM_SYMBOLS = 32
GAP, _OTHER_LETTERS, _DIGIT = 0, 27, 31
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)


def encode_characters(text: str) -> np.ndarray:
    """Map each character to its symbol id. Expects only lowercase letters, digits and spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
    return np.select(
        [
            code_points == ord(" "),
            code_points <= ord("9"),
            (code_points >= ord("a")) & (code_points <= ord("z")),
        ],
        [GAP, _DIGIT, code_points - ord("a") + 1],
        _OTHER_LETTERS + code_points % (_DIGIT - _OTHER_LETTERS),
    )


def encode_char_ngrams(words: Sequence[str]) -> np.ndarray:
    """Return the ids of the 4-grams ending at each word's characters and trailing boundary."""
    padding = " " * (NGRAM_ORDER - 1)
    symbols = encode_characters(f"{padding}{padding.join(words)} ")
    ngram_ids = np.zeros(len(symbols) - NGRAM_ORDER + 1, dtype=np.int32)
    for offset in range(NGRAM_ORDER):
        ngram_ids = ngram_ids * NUM_SYMBOLS + symbols[offset : offset + len(ngram_ids)]
    return ngram_ids[ngram_ids % NUM_SYMBOLS**2 != 0]


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on the words of ``docs``, with Witten-Bell smoothing.

    The model is 4 MB regardless of corpus size. An empty corpus yields a uniform distribution.

    Returns:
        An array indexed by 4-gram id, holding the cost (negative log probability, in nats) of the
        last symbol given the previous three.
    """

    def count_partition(batches: Iterator[Rows]) -> Iterator[Columns]:
        totals = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS)
        for chunk in text_chunks(batches):
            words = split_terms(chunk["text"])
            ngram_ids = encode_char_ngrams(
                words.vocabulary.to_numpy(zero_copy_only=False)
            )
            lengths = pc.utf8_length(words.vocabulary).to_numpy()
            weights = np.repeat(np.bincount(words.codes), lengths + 1)
            totals += np.bincount(ngram_ids, weights, len(totals))
        observed_ids = np.flatnonzero(totals)
        yield {"gram": observed_ids, "count": totals[observed_ids]}

    partial_counts = map_arrow_partitions(
        docs.select(clean_text().alias("text")),
        count_partition,
        "gram int, count double",
    )
    total_counts = (
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS)
    counts[total_counts["gram"].to_numpy()] = total_counts["count"].to_numpy()

    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for n in range(1, NGRAM_ORDER + 1):
        ngram_counts = counts.reshape(-1, *[NUM_SYMBOLS] * n).sum(axis=0)
        n_continuations = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + n_continuations * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_continuations
        )
    return -np.log(probs).astype(np.float32).ravel()
