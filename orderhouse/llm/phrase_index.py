"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document: each row is a *segment* with the posting lists of a few
megabytes of text. Neither building nor searching it shuffles a posting, and however frequent a
word is, none of its lists is longer than a segment.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import bounds_of, concatenated_ranges, slices_within
from orderhouse.llm.frames import (
    Columns,
    Rows,
    map_rows,
    row_key,
    store_segments,
    text_chunks,
    text_of,
)
from orderhouse.llm.words import ALPHANUMERIC, Words, split_words
from orderhouse.runtime import materialize

_SEGMENT = """
    documents array<struct<doc_id: long, key: string, n_words: long>>,
    terms array<string>, list_sizes array<int>, postings binary
"""
_MATCH = "segment long, document int, doc_id long, item_id string, start long, end long"

_ITEM_BLOCK_BYTES = 2 << 20
_CANDIDATES_AT_ONCE = 1_000_000


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of ``docs`` and store the index in shared scratch space.

    ``postings`` holds one list after the other, in the order of ``terms``: the ascending places of
    a term among the words of the segment's ``documents``, as 32-bit integers. Every input row is a
    document of its own, whatever its id. A null or empty text has no words.
    """

    def invert(pieces: Iterator[Rows]) -> Iterator[Columns]:
        for chunk in text_chunks(pieces):
            words = _split(chunk["text"])
            documents = pa.StructArray.from_arrays(
                [chunk["doc_id"], chunk["key"], np.diff(words.bounds)],
                ["doc_id", "key", "n_words"],
            )
            by_term = np.sort(
                words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
            )
            yield {
                "documents": _one_list(documents),
                "terms": _one_list(words.vocabulary),
                "list_sizes": _one_list(pa.array(np.bincount(words.codes))),
                "postings": [by_term.astype("<u4").tobytes()],
            }

    columns = [
        F.col("doc_id").cast("long"),
        row_key().alias("key"),
        text_of().alias("text"),
    ]
    return store_segments(map_rows(docs.select(columns), invert, _SEGMENT), "index")


def indexed_documents(index: DataFrame) -> DataFrame:
    """The ``doc_id``, row ``key`` and ``n_words`` of each ``document`` of each ``segment``."""
    listed = index.select(
        "segment", F.posexplode("documents").alias("document", "fields")
    )
    return listed.select("segment", "document", "fields.*")


def search(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = _ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find the passages of the indexed documents that match the ``text`` of ``items``.

    An item without words matches nothing. Items that share an ``item_id`` are reported as one,
    and a null id as the empty string.

    Args:
        window: Look for every run of this many words of an item, rather than for the whole item.
            A shorter item is looked for whole.
        slop: How many other words may stand between those of a phrase, in all. 0 is an exact match.
        block_bytes: Items are sent to the tasks in blocks of about this size. Each block takes one
            pass over the index, so there is no limit to their number.

    Returns:
        One row per passage: ``segment``, ``document``, ``doc_id``, ``item_id`` as a string, and
        the word numbers ``start`` and ``end`` (exclusive). Overlapping matches are one passage.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = materialize(
        items.select(item_id, text_of().alias("text")).distinct(), "items"
    )
    (size,) = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()
    blocks = max(1, math.ceil((size or 0) / block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [
        _search_block(index, items.filter(block == n), window, slop)
        for n in range(blocks)
    ]
    return reduce(DataFrame.unionByName, found)


class _Phrases(NamedTuple):
    """Phrase ``i`` is ``lengths[i]`` of the ``words`` from ``starts[i]``, of item ``items[i]``."""

    item_ids: pa.Array
    words: Words
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class _Postings:
    """The posting lists of one segment. The term after the last stands for any absent word."""

    def __init__(self, segment: pa.StructScalar):
        self.terms = segment["terms"].values
        self.sizes = np.append(segment["list_sizes"].values.to_numpy(), 0)
        self.list_starts = bounds_of(self.sizes)
        self.places = np.frombuffer(segment["postings"].as_buffer(), "<u4").astype(
            np.int64
        )
        self.document_bounds = bounds_of(
            segment["documents"].values.field("n_words").to_numpy()
        )
        by_term = np.repeat(np.arange(len(self.sizes)), self.sizes) << 32 | self.places
        self._by_term = np.append(by_term, np.iinfo(np.int64).max)

    def next_place(self, terms: np.ndarray, earliest: np.ndarray) -> np.ndarray:
        """Where each term first occurs from ``earliest`` on. Beyond the segment if it does not."""
        found = self._by_term[np.searchsorted(self._by_term, terms << 32 | earliest)]
        return np.minimum(found - (terms << 32), 1 << 31)


def _search_block(
    index: DataFrame, items: DataFrame, window: int | None, slop: int
) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_segments(pieces: Iterator[Rows]) -> Iterator[Columns]:
        phrases = _phrases_of(shared.value, window)
        for segment in (row for piece in pieces for row in piece.to_struct_array()):
            postings = _Postings(segment)
            item, start, end = _passages(postings, phrases, slop)
            document = np.searchsorted(postings.document_bounds, start, "right") - 1
            first_word = postings.document_bounds[document]
            yield {
                "segment": np.full(len(item), segment["segment"].as_py()),
                "document": document,
                "doc_id": segment["documents"].values.field("doc_id").take(document),
                "item_id": phrases.item_ids.take(item),
                "start": start - first_word,
                "end": end - first_word,
            }

    try:
        return materialize(map_rows(index, search_segments, _MATCH), "matches")
    finally:
        shared.destroy()


def _phrases_of(items: pa.Table, window: int | None) -> _Phrases:
    words = _split(items["text"].combine_chunks())
    ids = items["item_id"].combine_chunks().dictionary_encode()
    sizes = np.diff(words.bounds)
    lengths = sizes if window is None else np.minimum(sizes, window)
    counts = np.where(sizes > 0, sizes - lengths + 1, 0)
    return _Phrases(
        item_ids=ids.dictionary,
        words=words,
        items=np.repeat(ids.indices.to_numpy().astype(np.int64), counts),
        starts=concatenated_ranges(words.bounds[:-1], counts),
        lengths=np.repeat(lengths, counts),
    )


def _passages(postings: _Postings, phrases: _Phrases, slop: int) -> np.ndarray:
    """The item, start and end of each matching passage of a segment, as three rows."""
    known = pc.index_in(
        phrases.words.vocabulary, postings.terms.cast(pa.large_string())
    )
    terms = (
        known.fill_null(len(postings.terms))
        .to_numpy()
        .astype(np.int64)[phrases.words.codes]
    )
    absent_before = bounds_of(postings.sizes[terms] == 0)
    possible = (
        absent_before[phrases.starts + phrases.lengths] == absent_before[phrases.starts]
    )

    passages = np.empty((3, 0), dtype=np.int64)
    for length in np.unique(phrases.lengths[possible]):
        chosen = np.flatnonzero(possible & (phrases.lengths == length))
        phrase_terms = terms[phrases.starts[chosen, None] + np.arange(length)]
        for phrase, start in _intersect_from_rarest(postings, phrase_terms, slop):
            end = (
                _ends(postings, phrase_terms, phrase, start) if slop else start + length
            )
            bounds = postings.document_bounds
            document_end = bounds[np.searchsorted(bounds, start, "right")]
            matches = np.stack([phrases.items[chosen[phrase]], start, end])
            fits = end <= np.minimum(start + length + slop, document_end)
            passages = _merge_overlaps(np.hstack([passages, matches[:, fits]]))
    return passages


def _intersect_from_rarest(
    postings: _Postings, phrase_terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield phrases and starts at which every term is at most ``slop`` words behind its offset.

    The shortest posting list of a phrase, moved back by its term's offset, gives the candidates.
    Each next longer list then thins them out, so frequent words are only ever probed.
    """
    by_rarity = np.argsort(postings.sizes[phrase_terms], axis=1)
    rarest = phrase_terms[np.arange(len(phrase_terms)), by_rarity[:, 0]]
    sizes = postings.sizes[rarest]
    for part in slices_within(sizes * (slop + 1), _CANDIDATES_AT_ONCE):
        listed = concatenated_ranges(postings.list_starts[rarest[part]], sizes[part])
        phrase = np.repeat(np.arange(part.start, part.stop), sizes[part] * (slop + 1))
        start = (
            postings.places[listed, None] - np.arange(slop + 1)
        ).ravel() - by_rarity[phrase, 0]
        phrase = phrase[start >= 0]
        start = start[start >= 0]
        for offsets in by_rarity.T[1:]:
            if not len(phrase):
                break
            due = start + offsets[phrase]
            is_near = (
                postings.next_place(phrase_terms[phrase, offsets[phrase]], due)
                <= due + slop
            )
            phrase, start = phrase[is_near], start[is_near]
        yield phrase, start


def _ends(
    postings: _Postings, phrase_terms: np.ndarray, phrase: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Where a phrase ends at the earliest if it begins at ``start`` and keeps its word order."""
    begins = postings.next_place(phrase_terms[phrase, 0], start) == start
    end = np.where(begins, start, 1 << 31) + 1
    for terms in phrase_terms.T[1:]:
        end = postings.next_place(terms[phrase], end) + 1
    return end


def _merge_overlaps(passages: np.ndarray) -> np.ndarray:
    if not passages.size:
        return passages
    item, start, end = passages[:, np.lexsort(passages[::-1])]
    reach = np.maximum.accumulate(item << 32 | end)
    first = np.flatnonzero(np.append(True, (item << 32 | start)[1:] >= reach[:-1]))
    return np.stack([item[first], start[first], np.maximum.reduceat(end, first)])


def _split(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
