"""Removing personal identifiers, and the words that would give them away once they are gone.

Follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(JASIST 2016). An entity ``e`` carries ``-log p(e)`` of information, and a term ``t`` reveals
``log p(e | t) / p(e)`` of it. The ratio of the two is the term's *disclosure*: 0 for a term that
is independent of the entity, 1 for a term that occurs nowhere else. All probabilities are shares
of the documents of the whole corpus, wherever in a document the term and the entity stand.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.arrays import distinct_pairs
from orderhouse.llm.frames import (
    Columns,
    Rows,
    map_arrow_partitions,
    text_udf,
    materialize_large_rows,
    text_chunks,
    clean_text,
)
from orderhouse.llm.identifiers import Span, find_identifiers, normalise_identifier
from orderhouse.llm.words import normalise_texts, split_terms
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize, eager_shuffle_cleanup

_TERM_PATTERN = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_CONTENT_TYPE = (
    "struct<entities: array<string>, terms: array<string>, "
    "covered: array<string>, remnants: array<string>>"
)
# Counted as a term of every document, which makes its counts the totals.
_ANY_TERM = ""


@dataclass(frozen=True)
class SanitisationPolicy:
    """What to protect, and how strictly.

    Attributes:
        max_disclosure: The share of an entity's information that a term may reveal.
        min_texts: In how many different texts a term must occur with an entity to be judged.
            At 1, even a word that occurs just once counts: whoever can search the original corpus
            finds the entity by it. Raise this to spare such words.
        protected_terms: Lower-case terms, such as surnames, that are entities themselves.
        taxonomy: The broader term for a lower-case term, such as a town's region.
        prefix_length: Any other term generalises to this many characters and a ``*``.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    protected_terms: frozenset[str] = frozenset()
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    prefix_length: int = 3

    def broader(self, term: str) -> str:
        """What stands for ``term`` once it is generalised. This is never itself a term."""
        if term in self.taxonomy:
            return f"[{self.taxonomy[term]}]"
        return f"{term[: self.prefix_length]}*"


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Find what has to go from each document, and rewrite its text.

    Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``, and protected terms
    ``[ENTITY]``. Where a term anywhere in the same document discloses too much about one of them,
    all its occurrences in that document are generalised, or ``[REMOVED]`` if the broader term
    still discloses too much.

    A document that mentions no entity, a null or empty one included, keeps its text and has no
    spans. Every input row gives one output row; repeated rows count as documents but as one text.

    Returns:
        ``row``, a struct of all input columns; the rewritten ``text``; and ``spans`` of ``kind``,
        ``start`` and ``end`` in the original text. The kinds come in the order ``email``, ``ip``,
        ``card``, ``phone``, ``entity``, ``generalised``, ``removed`` and ``exposed``. The last
        are identifiers that only take their form once the other spans are cut out.
    """

    def rewrite(texts: pa.Array, revealing: pa.Array) -> list[dict]:
        return [
            _redact_text(text, folded, set(terms or ()), policy)
            for (text, folded), terms in zip(
                _zip_with_normalised(texts), revealing.to_pylist()
            )
        ]

    text = clean_text("row.text")
    rows = docs.select(F.struct("*").alias("row"))
    is_affected = _mentions_entity(text, policy)
    affected = materialize(
        rows.filter(is_affected).withColumn("digest", F.md5(text)), "mentions"
    )

    with eager_shuffle_cleanup(docs.sparkSession):
        revealing = _find_disclosing_terms(
            docs, _parse_distinct_texts(affected.select("row.text"), policy), policy
        )
    edit = text_udf(rewrite, f"struct<text: string, spans: {_SPANS_TYPE}>")
    rewritten = (
        lookup(affected, revealing, "digest", spread_by=["row.doc_id"])
        .select("row", edit(text, "terms").alias("edited"))
        .select("row", "edited.*")
    )
    # Only affected documents take part in a join. All others go straight from scan to output.
    no_spans = F.array().cast(_SPANS_TYPE).alias("spans")
    return (
        rows.filter(~is_affected)
        .select("row", "row.text", no_spans)
        .unionByName(rewritten)
    )


def measure_disclosure(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """List the ``disclosure`` of each ``term`` about each ``entity``, to help choose a threshold.

    Entities are given as digests. Broader terms are listed too. An entity that every document
    mentions carries no information, so its disclosures are null.
    """
    contents = _parse_distinct_texts(
        docs.filter(_mentions_entity(clean_text(), policy)), policy
    )
    terms, corpus_size = _document_frequencies(docs, contents, policy)
    mentions = _explode_entities(contents)
    entities = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    mentions = lookup(mentions, materialize(entities, "entities"), "entity", "inner")
    return _aggregate_disclosures(
        _term_occurrences(contents, terms).join(mentions, "number"), corpus_size, policy
    )


def _find_disclosing_terms(
    docs: DataFrame, contents: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each text's ``digest``, its ``terms`` that disclose too much about one of its entities.

    A term and an entity share at most the documents of the rarer one. Pairs that would be harmless
    even then are left out before they are counted, which cannot change the result.
    """
    terms, corpus_size = _document_frequencies(docs, contents, policy)
    at_most = _disclosure_score(F.least("with_entity", "with_term"), corpus_size)
    pair = F.concat("entity", "term").alias("pair")
    candidates = materialize(
        _term_occurrences(contents, terms)
        .join(_representative_mentions(contents), "number")
        .filter(at_most > policy.max_disclosure),
        "candidates",
    )
    too_revealing = _aggregate_disclosures(candidates, corpus_size, policy).filter(
        F.col("disclosure") > policy.max_disclosure
    )
    pairs = materialize(too_revealing.select(pair), "revealing-pairs")
    revealing = (
        lookup(candidates.select("digest", "term", pair), pairs, "pair", "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("term").alias("terms"))
    )
    return materialize(revealing, "revealing")


def _aggregate_disclosures(
    paired: DataFrame, corpus_size: int, policy: SanitisationPolicy
) -> DataFrame:
    """Sum up rows of a text, an entity and a term. Mere parts of identifiers are not listed."""
    together = F.sum("copies").alias("together")
    texts = F.count("*").alias("texts")
    disclosure = _disclosure_score(F.col("together"), corpus_size).alias("disclosure")
    return (
        paired.groupBy("entity", "term", "with_entity", "with_term")
        .agg(together, texts, F.every("is_covered").alias("is_covered"))
        .filter((F.col("texts") >= policy.min_texts) & ~F.col("is_covered"))
        .select("entity", "term", "together", disclosure)
    )


def _disclosure_score(together: Column, corpus_size: int) -> Column:
    information = F.log(F.lit(corpus_size) / F.col("with_entity"))
    return F.try_divide(information + F.log(together / F.col("with_term")), information)


def _explode_entities(contents: DataFrame) -> DataFrame:
    """One row per text and ``entity``, which is given as a digest."""
    mentions = contents.select(
        "number", "digest", "copies", F.explode("entities").alias("entity")
    )
    return mentions.withColumn("entity", F.md5("entity"))


def _representative_mentions(contents: DataFrame) -> DataFrame:
    """The mentions of one of any entities that are in just the same texts, and ``with_entity``.

    Each term discloses the same about all of them, so a long list of addresses costs as one.
    """
    mentions = _explode_entities(contents)
    hashes = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "digest")) for seed in range(2))
    )
    representatives = (
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), hashes.alias("texts_digest"))
        .groupBy("texts_digest", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts_digest")
    )
    chosen = lookup(
        mentions, materialize(representatives, "entities"), "entity", "inner"
    )
    return materialize(chosen, "representatives")


def _term_occurrences(contents: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per text and ``term``, with the term's number of documents as ``with_term``."""
    held = contents.select(
        "number",
        F.size("terms").alias("uncovered"),
        F.posexplode(F.concat("terms", "covered")).alias("place", "term"),
    ).select(
        "number", "term", (F.col("place") >= F.col("uncovered")).alias("is_covered")
    )
    # Until they are stored, the planner takes these rows to be as few as the texts.
    return lookup(
        materialize(held, "occurrences", compression="zstd"), terms, "term", "inner"
    )


def _document_frequencies(
    docs: DataFrame, contents: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, int]:
    """How many documents hold each term and each broader term, and how many there are in all."""

    def count(pieces: Iterator[Rows]) -> Iterator[Columns]:
        for chunk in text_chunks(pieces):
            words = split_terms(chunk["text"])
            terms = words.vocabulary.to_numpy(zero_copy_only=False)
            broader = pc.dictionary_encode(
                pa.array(map(policy.broader, terms), pa.string())
            )
            texts, codes = distinct_pairs(words.text_numbers(), words.codes)
            _, broader_codes = distinct_pairs(texts, broader.indices.to_numpy()[codes])
            yield {"term": words.vocabulary, "documents": np.bincount(codes)}
            yield {"term": broader.dictionary, "documents": np.bincount(broader_codes)}
            yield {"term": [_ANY_TERM], "documents": [len(chunk)]}

    counts = map_arrow_partitions(
        docs.select(clean_text().alias("text")), count, "term string, documents long"
    )
    counts = counts.union(contents.select(F.explode("remnants"), "copies"))
    terms = materialize(
        counts.groupBy("term").agg(F.sum("documents").alias("with_term")), "terms"
    )
    (corpus_size,) = (
        terms.filter(F.col("term") == _ANY_TERM).agg(F.sum("with_term")).first()
    )
    return terms, corpus_size or 0


def _parse_distinct_texts(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """The content of each distinct text, with its ``digest``, ``copies`` and a ``number``."""

    def find(texts: pa.Array) -> list[dict]:
        return [
            _extract_entities_and_terms(*pair, policy)
            for pair in _zip_with_normalised(texts)
        ]

    contents = (
        docs.groupBy(F.md5(clean_text()).alias("digest"))
        .agg(F.count("*").alias("copies"), F.first(clean_text()).alias("text"))
        .select(
            "digest", "copies", text_udf(find, _CONTENT_TYPE)("text").alias("content")
        )
        .select(
            F.monotonically_increasing_id().alias("number"),
            "digest",
            "copies",
            "content.*",
        )
    )
    return materialize_large_rows(contents, "contents")


def _mentions_entity(text: Column, policy: SanitisationPolicy) -> Column:
    def test(texts: pa.Array) -> list[bool]:
        return [
            bool(_find_mentions(*pair, policy)) for pair in _zip_with_normalised(texts)
        ]

    return text_udf(test, "boolean")(text)


def _zip_with_normalised(texts: pa.Array) -> Iterator[tuple[str, str]]:
    return zip(texts.to_pylist(), normalise_texts(texts).to_pylist())


def _find_mentions(text: str, folded: str, policy: SanitisationPolicy) -> list[Span]:
    spans = find_identifiers(text)
    if policy.protected_terms:
        terms = _TERM_PATTERN.finditer(_mask_spans(folded, spans))
        spans += [
            Span("entity", *t.span()) for t in terms if t[0] in policy.protected_terms
        ]
    return spans


def _extract_entities_and_terms(
    text: str, folded: str, policy: SanitisationPolicy
) -> dict:
    """A text's ``entities``, its ``terms`` outside them, and those that are ``covered`` by them.

    ``remnants`` are those of the terms that only arise once a mention is cut out of a longer word.
    """

    def terms_of(folded: str) -> set[str]:
        terms = set(_TERM_PATTERN.findall(folded))
        return terms.union(map(policy.broader, terms))

    mentions = _find_mentions(text, folded, policy)
    written = terms_of(folded)
    outside = terms_of(_mask_spans(folded, mentions))
    return {
        "entities": sorted(
            {normalise_identifier(text, mention) for mention in mentions}
        ),
        "terms": sorted(outside),
        "covered": sorted(written - outside),
        "remnants": sorted(outside - written),
    }


def _redact_text(
    text: str, folded: str, revealing: set[str], policy: SanitisationPolicy
) -> dict:
    spans = _find_mentions(text, folded, policy)
    if revealing:
        spans += sorted(
            Span(
                "removed" if policy.broader(term[0]) in revealing else "generalised",
                *term.span(),
            )
            for term in _TERM_PATTERN.finditer(_mask_spans(folded, spans))
            if term[0] in revealing
        )
    spans += sorted(
        span._replace(kind="exposed")
        for span in find_identifiers(_mask_spans(text, spans))
    )

    pieces, position = [], 0
    for kind, start, end in _merge_overlapping_spans(spans):
        label = (
            policy.broader(folded[start:end])
            if kind == "generalised"
            else f"[{kind.upper()}]"
        )
        pieces += [text[position:start], label]
        position = end
    return {"text": "".join(pieces) + text[position:], "spans": spans}


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Overwrite the spans with a character that is part of no term and no identifier."""
    pieces, position = [], 0
    for _, start, end in _merge_overlapping_spans(spans):
        pieces += [text[position:start], "#" * (end - start)]
        position = end
    return "".join(pieces) + text[position:]


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """The spans in text order. Overlapping ones become one, of the kind that starts first."""
    merged = []
    for span in sorted(spans, key=lambda span: span.start):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def format_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")
