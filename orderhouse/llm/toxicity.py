"""Scoring documents for toxicity after undoing attempts to disguise their words.

Texts are restored by :mod:`orderhouse.llm.deobfuscation` and then scored by a sparse logistic
model of which words and word beginnings they contain. Beginnings carry an insult over to forms
that no labelled text had. A rejoined word counts along with its pieces, so a wrong join hides no
insult. Only a document's text enters its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import distinct_pairs, extend_hash
from orderhouse.llm.characters import fit_character_model
from orderhouse.llm.deobfuscation import deobfuscate
from orderhouse.llm.frames import (
    Columns,
    Rows,
    map_arrow_partitions,
    text_udf,
    text_chunks,
    clean_text,
)
from orderhouse.llm.words import hash_words, split_terms, to_utf8_buffer
from orderhouse.runtime import materialize

# The lengths, in bytes, of the word beginnings that are features.
_PREFIX_LENGTHS = range(4, 11)
_NO_FEATURE = 0
_MAX_STEP = 1.0
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """The ``character_costs`` that restore a text, and ``weights`` of sorted ``features``."""

    character_costs: Broadcast
    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 2048,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Learn a character model from all of ``docs``, and a classifier from the labelled ones.

    Labels with a null id or value are ignored, and an id that is labelled both ways is toxic.
    Without any toxic example, the model scores every text below one half.

    Args:
        labels: ``doc_id`` and ``toxic``, which is 0 or 1.
        max_examples: The classifier is fitted on at most this many ids, drawn by their hash.
        max_features: How many features, those most tied to the label, the classifier chooses from.
            The examples are collected as one bit per feature: 13 MB with the defaults.
        penalty: The strength of the L1 penalty, which leaves most features without weight.
    """
    costs = docs.sparkSession.sparkContext.broadcast(fit_character_model(docs))
    sample = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    restored = text_udf(
        lambda texts: deobfuscate(texts, costs.value, keep_pieces=True), "string"
    )
    examples = materialize(
        labelled.withColumn("text", restored(clean_text())), "examples"
    )

    features = _select_features(examples, max_features)
    holders, is_toxic = _collect_examples(examples, features)
    weights, bias = _fit_sparse_logistic(holders, is_toxic, penalty)
    return ToxicityModel(costs, features[weights > 0], weights[weights > 0], bias)


def with_deobfuscated_text(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``restored``: the lower-case, undisguised text that the model scores."""
    restored = text_udf(
        lambda texts: deobfuscate(texts, model.character_costs.value), "string"
    )
    return docs.withColumn("restored", restored(clean_text()))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a document is toxic.

    Rows are scored one by one, so equal texts score the same. A null or empty text gets the lowest
    score, like any text without a telling word.
    """
    return docs.withColumn("score", _make_scoring_udf(model)(clean_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return docs.filter(_make_scoring_udf(model)(clean_text()) < threshold)


def _make_scoring_udf(model: ToxicityModel):
    def score(texts: pa.Array) -> np.ndarray:
        restored = deobfuscate(texts, model.character_costs.value, keep_pieces=True)
        text, feature = _text_feature_pairs(restored, model.features)
        return _sigmoid(
            model.bias + np.bincount(text, model.weights[feature], len(texts))
        )

    return text_udf(score, "double")


def _hash_features(vocabulary: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hash of each whole word, and then of its beginning for each length."""
    yield hash_words(vocabulary).view(np.int64)
    data, bounds = to_utf8_buffer(vocabulary)
    hashes = np.ones(len(vocabulary), dtype=np.uint64)
    for length in range(1, _PREFIX_LENGTHS.stop):
        hashes = extend_hash(hashes, data.take(bounds[:-1] + length - 1, mode="clip"))
        if length in _PREFIX_LENGTHS:
            yield np.where(
                np.diff(bounds) >= length, hashes.view(np.int64), _NO_FEATURE
            )


def _text_feature_pairs(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a text's number and the number of one of ``features`` that it has."""
    words = split_terms(texts)
    hashes = np.stack(list(_hash_features(words.vocabulary)), axis=1)
    numbers = np.searchsorted(features, hashes)
    is_known = (np.append(features, _NO_FEATURE)[numbers] == hashes) & (
        hashes != _NO_FEATURE
    )
    telling = is_known.any(axis=1)[words.codes]
    text, code = distinct_pairs(words.text_numbers()[telling], words.codes[telling])
    pair, kind = np.nonzero(is_known[code])
    return distinct_pairs(text[pair], numbers[code[pair], kind])


def _select_features(examples: DataFrame, count: int) -> np.ndarray:
    """The features whose texts are most significantly more often toxic than all examples are."""

    def tally(pieces: Iterator[Rows]) -> Iterator[Columns]:
        for chunk in text_chunks(pieces):
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            words = split_terms(chunk["text"])
            texts, codes = distinct_pairs(words.text_numbers(), words.codes)
            for hashes in _hash_features(words.vocabulary):
                features, numbers = np.unique(hashes, return_inverse=True)
                text, number = distinct_pairs(texts, numbers[codes])
                toxic = np.bincount(number[is_toxic[text]], minlength=len(features))
                yield {
                    "feature": features,
                    "texts": np.bincount(number),
                    "toxic": toxic,
                }

    (base_rate,) = examples.agg(F.avg(F.col("toxic").cast("int"))).first()
    texts, toxic = F.col("texts"), F.col("toxic")
    expected = texts * (base_rate or 1.0)
    best = (
        map_arrow_partitions(examples, tally, "feature long, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum(texts).alias("texts"), F.sum(toxic).alias("toxic"))
        .filter((F.col("feature") != _NO_FEATURE) & (toxic > 1) & (toxic > expected))
        .orderBy(F.desc(toxic * F.log(toxic / expected) - toxic + expected), "feature")
        .limit(count)
    )
    return np.sort(best.toArrow()["feature"].to_numpy())


def _collect_examples(
    examples: DataFrame, features: np.ndarray
) -> tuple[list, np.ndarray]:
    """For each feature the numbers of the examples that have it, and which examples are toxic."""

    def as_bits(texts: pa.Array) -> list[bytes]:
        has = np.zeros((len(texts), len(features)), dtype=bool)
        has[_text_feature_pairs(texts, features)] = True
        return [row.tobytes() for row in np.packbits(has, axis=1)]

    # One row per id, so that repeated rows cannot push the examples beyond their bound.
    table = (
        examples.select(
            "doc_id", "toxic", text_udf(as_bits, "binary")("text").alias("bits")
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("bits").alias("bits"))
        .toArrow()
        .sort_by("doc_id")
    )
    packed = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8)
    by_byte = packed.reshape(len(table), -(-len(features) // 8)).T.copy()
    holders = [
        np.flatnonzero(by_byte[n // 8] & (128 >> n % 8)) for n in range(len(features))
    ]
    return holders, table["toxic"].to_numpy()


def _fit_sparse_logistic(
    holders: list[np.ndarray], is_toxic: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent, until the loss stops falling.

    No word can then excuse an insult, however long the text. One imagined harmless text and a
    tenth of a toxic one keep the bias finite when the examples are all of one kind.
    """
    weights, bias = np.zeros(len(holders)), 0.0
    targets = np.append(is_toxic, 0.1)
    margins = np.zeros(len(targets))

    def newton_step(rows: np.ndarray | slice, pull: float) -> float:
        predicted = _sigmoid(margins[rows])
        gradient = (predicted - targets[rows]).sum() + pull
        curvature = (predicted * (1 - predicted)).sum() + 1e-9
        return min(max(-gradient / curvature, -_MAX_STEP), _MAX_STEP)

    best_loss = np.inf
    while True:
        step = newton_step(slice(None), 0.0)
        bias += step
        margins += step
        for feature, rows in enumerate(holders):
            step = max(newton_step(rows, penalty), -weights[feature])
            weights[feature] += step
            margins[rows] += step
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty * weights.sum()
        if loss > best_loss - _TOLERANCE:
            return weights, bias
        best_loss = loss


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
