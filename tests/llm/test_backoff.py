import math
import re
from collections import Counter

import pytest

from orderhouse.llm.backoff import count_ngrams, score_leave_one_out, score_documents
from orderhouse.llm.queries import language_model_scores
from tests.llm.corpus import (
    collect_by_id,
    documents,
    open_corpus,
    random_text,
    with_conflicting_columns,
)


def words_of(text):
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def reference_ngram_counts(texts, order):
    """Count n-grams up to length ``order``. The empty n-gram is counted once per word."""
    return Counter(
        words[end - n : end]
        for words in map(words_of, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def assert_matches_reference_score(row, text, get_count, order):
    words = words_of(text)
    log_score = 0.0
    n_matched = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        backoff_factor = 1.0
        while ngram and not get_count(ngram):
            ngram = ngram[1:]
            backoff_factor = backoff_factor * 0.4
        frequency = (
            get_count(ngram) / get_count(ngram[:-1])
            if ngram
            else 1 / max(get_count(()), 1)
        )
        log_score += math.log10(backoff_factor * frequency)
        n_matched[len(ngram)] += 1
    assert (row.n_words, row.log_score) == (len(words), pytest.approx(log_score))
    assert row.asDict().get("n_matched", n_matched) == n_matched


def assert_leave_one_out_scores(rows, texts, order):
    corpus_counts = reference_ngram_counts(texts.values(), order)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        doc_counts = reference_ngram_counts([text], order)
        assert_matches_reference_score(
            rows[doc_id],
            text,
            lambda ngram: corpus_counts[ngram] - doc_counts[ngram],
            order,
        )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_across_segments_and_shards(spark, monkeypatch, order):
    monkeypatch.setattr("orderhouse.llm.words.CHUNK_BYTES", 500)
    texts = [f"{random_text(n, n, vocabulary=7)} only{n % 40}" for n in range(60)]
    rows = collect_by_id(
        score_leave_one_out(documents(spark, texts), order, words_per_shard=80)
    )
    assert_leave_one_out_scores(rows, dict(enumerate(texts)), order)


def test_scores_new_corpus_with_precomputed_counts(spark):
    train_texts = ["The cat sat on the mat.", "the cat ran", "A dog sat."]
    texts = ["the cat sat", "sat cat the", "“The” unicorn—sat on"]
    rows = collect_by_id(
        score_documents(
            documents(spark, texts), count_ngrams(documents(spark, train_texts))
        )
    )
    assert rows[0].log_score == pytest.approx(math.log10(3 / 12 * 2 / 3 * 1 / 2))
    assert rows[0].perplexity < rows[1].perplexity
    for doc_id, text in enumerate(texts):
        assert_matches_reference_score(
            rows[doc_id], text, reference_ngram_counts(train_texts, 3).__getitem__, 3
        )


def test_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, " ?! "),
        (None, "x"),
        (2, "a b c"),
        (2, "a b c"),
        (3, "la " * 500_000),
    ]
    scored = score_leave_one_out(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(((row.doc_id, row.n_matched) for row in scored), key=str) == [
        (0, [0, 0, 0, 0]),
        (1, [0, 0, 0, 0]),
        *[(2, [0, 1, 1, 1])] * 2,
        (3, [500_000, 0, 0, 0]),
        (None, [1, 0, 0, 0]),
    ]
    assert {(row.log_score, row.perplexity) for row in scored if not row.n_words} == {
        (0, None)
    }


def test_empty_table(spark):
    assert score_leave_one_out(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = dict(
        open_corpus(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert_leave_one_out_scores(
        collect_by_id(language_model_scores(spark, data_dir)), texts, 3
    )
