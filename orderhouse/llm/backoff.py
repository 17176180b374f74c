"""Scoring documents with a stupid-backoff language model.

Follows Brants and others, "Large language models in machine translation" (EMNLP 2007). A word
scores the relative frequency of the longest n-gram that ends in it and has been seen, times a
fixed factor for each word of context that had to be given up.

The plan is relational, and the same for each n-gram length:

1. Explode the documents into n-grams, each hashed to a *shard*.
2. Sum them per shard into a count table. No n-gram is pruned and no table is broadcast.
3. Join the exploded n-grams to the count table, shard by shard.
4. Take the counts back to their documents and sum the scores.

A corpus has several n-grams per word, and a shuffled row for each would be many times its size.
So documents travel in *segments* of a few megabytes, and one row holds all distinct n-grams of a
segment and shard. That also tames frequent n-grams, which a segment sends only once.

An n-gram is identified by its shard and 48 bits of its hash. Shards have a bounded size, so about
one n-gram in a hundred million shares its count with another.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import (
    sizes_to_offsets,
    concatenated_ranges,
    extend_hash,
    run_offsets,
)
from orderhouse.llm.frames import (
    Columns,
    Rows,
    map_arrow_partitions,
    materialize_large_rows,
    materialize_segments,
    text_chunks,
    clean_text,
)
from orderhouse.llm.words import hash_words, split_terms
from orderhouse.runtime import eager_shuffle_cleanup

WORDS_PER_SHARD = 1_500_000
_PACKED_BYTES = 6

_SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary, n_words long"
_SCORES_SCHEMA = "doc_id long, n_words long, log_score double, n_matched array<long>"


@dataclass(frozen=True)
class NgramCounts:
    """The count ``tables`` of a corpus of ``n_words``, from unigrams up, in so many ``shards``."""

    tables: Sequence[DataFrame]
    n_words: int
    shards: int


def count_ngrams(
    docs: DataFrame, order: int = 3, words_per_shard: int = WORDS_PER_SHARD
) -> NgramCounts:
    """Count all n-grams of up to ``order`` words, and store the tables in shared scratch space.

    Words are lower-cased runs of letters and digits, and no n-gram spans two documents. Null and
    empty texts add nothing. Repeated rows count each time.
    """
    counts = _build_ngram_counts(_build_segments(docs), order, words_per_shard)
    with eager_shuffle_cleanup(docs.sparkSession):
        tables = [
            materialize_large_rows(table, "ngram-counts") for table in counts.tables
        ]
    return NgramCounts(tables, counts.n_words, counts.shards)


def score_documents(
    docs: DataFrame, counts: NgramCounts, backoff: float = 0.4
) -> DataFrame:
    """Score ``docs`` under the counts of another corpus, such as one of trusted quality.

    A word that has never been seen backs off once more, to one occurrence in the corpus. There is
    one row per input row, whatever its id. A text without words scores 0 and has no perplexity.

    Returns:
        ``doc_id``; ``n_words``; ``log_score``, the sum of the words' base-10 log scores;
        ``n_matched``, how many words were scored by an n-gram of 0 (unseen), 1, 2, ... words; and
        ``perplexity``. Scores are not normalised, so perplexities only compare with each other.
    """
    return _score_segments(_build_segments(docs), counts, backoff, leave_out_own=False)


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Score each document like :func:`score_documents`, under the counts of all other rows.

    Counts that included the document would hold all its n-grams, and gibberish would score best.
    """
    segments = _build_segments(docs)
    return _score_segments(
        segments,
        _build_ngram_counts(segments, order, words_per_shard),
        backoff,
        leave_out_own=True,
    )


def _build_segments(docs: DataFrame) -> DataFrame:
    """Split the texts once, and store their words as ``codes`` into a ``vocabulary`` of hashes."""

    def encode(pieces: Iterator[Rows]) -> Iterator[Columns]:
        for chunk in text_chunks(pieces):
            words = split_terms(chunk["text"])
            yield {
                "doc_ids": [chunk["doc_id"].to_pylist()],
                "lengths": [np.diff(words.bounds)],
                "vocabulary": [hash_words(words.vocabulary).astype("<u8").tobytes()],
                "codes": [words.codes.astype("<u4").tobytes()],
                "n_words": [len(words.codes)],
            }

    rows = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    return materialize_segments(
        map_arrow_partitions(rows, encode, _SEGMENT_SCHEMA), "segments"
    )


def _total_words(segments: DataFrame) -> int:
    return segments.agg(F.sum("n_words")).first()[0] or 0


def _build_ngram_counts(
    segments: DataFrame, order: int, words_per_shard: int
) -> NgramCounts:
    def sum_shard(ngrams: pa.Table) -> pa.Table:
        keys, where = np.unique(_unpack(ngrams["keys"]), return_inverse=True)
        totals = np.bincount(where, _unpack(ngrams["counts"]))
        whole = np.array([0, len(keys)])
        packed = {"keys": _pack(keys, whole), "counts": _pack(totals, whole)}
        return pa.table({"shard": ngrams["shard"][:1], **packed})

    n_words = _total_words(segments)
    cores = segments.sparkSession.sparkContext.defaultParallelism
    shards = max(cores, math.ceil(n_words / words_per_shard))
    tables = [
        _explode_ngrams(segments, n, shards)
        .groupBy("shard")
        .applyInArrow(sum_shard, "shard long, keys binary, counts binary")
        for n in range(1, order + 1)
    ]
    return NgramCounts(tables, n_words, shards)


def _explode_ngrams(segments: DataFrame, n: int, shards: int) -> DataFrame:
    """The distinct n-grams of each segment and shard, with their counts in the segment."""

    def explode(pieces: Iterator[Rows]) -> Iterator[Columns]:
        for segment in (row for piece in pieces for row in piece.to_struct_array()):
            _, hashes = _hash_ngrams(segment, n)
            keys, counts = np.unique(hashes, return_counts=True)
            shard = (
                (keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            ).astype(np.int64)
            bounds = run_offsets(shard)
            yield {
                "shard": shard[bounds[:-1]],
                "segment": np.full(len(bounds) - 1, segment["segment"].as_py()),
                "keys": _pack(keys, bounds),
                "counts": _pack(counts, bounds),
            }

    return map_arrow_partitions(
        segments, explode, "shard long, segment long, keys binary, counts binary"
    )


def _join_counts(ngrams: DataFrame, table: DataFrame) -> DataFrame:
    """Replace each row's n-grams by their counts in ``table``, or by 0."""

    def join_shard(ngrams: pa.Table, table: pa.Table) -> pa.Table:
        wanted = _unpack(ngrams["keys"])
        keys = np.append(_unpack(table["keys"]), np.iinfo(np.int64).max)
        place = np.searchsorted(keys, wanted)
        counts = np.where(
            keys[place] == wanted, np.append(_unpack(table["counts"]), 0)[place], 0
        )
        packed = _pack(counts, _packed_offsets(ngrams["keys"]))
        return ngrams.select(["segment", "shard"]).append_column("counts", packed)

    by_shard = ngrams.groupBy("shard").cogroup(table.groupBy("shard"))
    return by_shard.applyInArrow(join_shard, "segment long, shard long, counts binary")


def _score_segments(
    segments: DataFrame, counts: NgramCounts, backoff: float, leave_out_own: bool
) -> DataFrame:
    order = len(counts.tables)
    corpus_words = counts.n_words

    def score_segment(rows: pa.Table, joined: pa.Table) -> pa.Table:
        (segment,) = rows.to_struct_array()
        lengths = segment["lengths"].values.to_numpy()
        document = np.repeat(np.arange(len(lengths)), lengths)

        # What the n-gram that ends at each word is divided by: at first the size of the corpus.
        context = np.maximum(corpus_words - leave_out_own * lengths, 1)[document]
        frequency = 1 / context
        matched = np.zeros(len(document), dtype=np.int8)
        for n in range(1, order + 1):
            in_key_order = joined.filter(pc.field("n") == n).sort_by("shard")
            ends, hashes = _hash_ngrams(segment, n)
            _, ngram = np.unique(hashes, return_inverse=True)
            count = np.zeros(len(document), dtype=np.int64)
            count[ends] = _unpack(in_key_order["counts"])[ngram]
            if leave_out_own:
                count[ends] -= _occurrence_counts(document[ends] << 32 | ngram)
            seen = (count > 0) & (context > 0)
            frequency[seen], matched[seen] = count[seen] / context[seen], n
            context = np.roll(count, 1)

        given_up = np.minimum(_word_positions(lengths) + 1, order) - matched
        scores = np.log10(frequency) + given_up * math.log10(backoff)
        tally = np.bincount(
            document * (order + 1) + matched, minlength=len(lengths) * (order + 1)
        )
        return pa.table(
            {
                "doc_id": segment["doc_ids"].values,
                "n_words": lengths,
                "log_score": np.bincount(document, scores, len(lengths)).astype(float),
                "n_matched": list(tally.reshape(-1, order + 1)),
            }
        )

    joined = []
    # One length at a time, and the largest first, keeps the least on disk at once.
    with eager_shuffle_cleanup(segments.sparkSession):
        for n in range(order, 0, -1):
            found = _join_counts(
                _explode_ngrams(segments, n, counts.shards), counts.tables[n - 1]
            )
            joined.append(
                materialize_large_rows(found.withColumn("n", F.lit(n)), "joined-counts")
            )
    all_lengths = reduce(DataFrame.unionByName, joined)
    by_segment = segments.groupBy("segment").cogroup(all_lengths.groupBy("segment"))
    perplexity = F.pow(10, -F.try_divide("log_score", "n_words"))
    return by_segment.applyInArrow(score_segment, _SCORES_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _hash_ngrams(segment: pa.StructScalar, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mark the words of a segment at which an n-gram ends, and give those n-grams' hashes."""
    vocabulary = np.frombuffer(segment["vocabulary"].as_buffer(), "<u8")
    hashes = words = vocabulary[np.frombuffer(segment["codes"].as_buffer(), "<u4")]
    for _ in range(n - 1):
        hashes = extend_hash(np.roll(hashes, 1), words)
    ends = _word_positions(segment["lengths"].values.to_numpy()) >= n - 1
    return ends, hashes[ends]


def _word_positions(lengths: np.ndarray) -> np.ndarray:
    """For each word, how many words of its document come before it."""
    return concatenated_ranges(np.zeros_like(lengths), lengths)


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[which]


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The low 48 bits of each value, as one byte string per stretch between ``bounds``."""
    data = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PACKED_BYTES].tobytes()
    )
    offsets = (bounds * _PACKED_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    """The values of all rows of a packed column, end to end."""
    data = np.frombuffer(b"".join(packed.to_numpy()), np.uint8).reshape(
        -1, _PACKED_BYTES
    )
    return np.pad(data, [(0, 0), (0, 8 - _PACKED_BYTES)]).view("<i8").ravel()


def _packed_offsets(packed: pa.ChunkedArray) -> np.ndarray:
    return sizes_to_offsets(pc.binary_length(packed).to_numpy() // _PACKED_BYTES)
