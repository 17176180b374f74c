import math
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from orderhouse.llm.queries import token_length_histogram
from orderhouse.llm.token_lengths import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    vocabulary_path,
    with_token_counts,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    open_corpus,
    with_conflicting_columns,
)

TEXTS = [None, "", "Hello,  world!\n\n", "it's <|endoftext|> 東京 😀 "]


def reference_token_counts(texts):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def collect_token_counts(spark, texts, vocabulary_file):
    docs = with_conflicting_columns(documents(spark, texts))
    rows = collect_by_id(with_token_counts(docs, vocabulary_path(vocabulary_file)))
    return [rows[doc_id].n_tokens for doc_id in range(len(texts))]


def test_token_counts_for_each_vocabulary_format(spark):
    assert collect_token_counts(
        spark, TEXTS, "byte_bpe_50k.tiktoken"
    ) == reference_token_counts(TEXTS)
    assert collect_token_counts(
        spark, TEXTS, "byte_bpe_50k.json"
    ) == reference_token_counts(TEXTS)
    tokenizer = sentencepiece.SentencePieceProcessor(
        vocabulary_path("piece_bpe_32k.model")
    )
    expected = [len(tokenizer.encode(text or "")) for text in TEXTS]
    assert collect_token_counts(spark, TEXTS, "piece_bpe_32k.model") == expected
    with pytest.raises(ValueError, match="vocabulary file"):
        collect_token_counts(spark, TEXTS, "words.txt")


def test_very_long_texts_and_whitespace_runs(spark):
    texts = ["word " * 150_000, f"a{' ' * 1_200_000}b"]
    assert collect_token_counts(spark, texts, "byte_bpe_50k.tiktoken") == [
        150_001,
        1_200_001,
    ]


def test_suffix_sums_give_exact_truncated_totals_and_quantiles(spark):
    rng = random.Random(0)
    groups = {
        name: [rng.randrange(70) ** 2 for _ in range(200)] for name in ("a", None)
    }
    rows = [(name, length) for name, lengths in groups.items() for length in lengths]
    histogram = length_histogram(
        spark.createDataFrame(rows, "g string, n_tokens long"), ["g"]
    )
    for row in histogram.collect():
        lengths, limit = groups[row.g], row.n_tokens
        assert row.documents == lengths.count(limit)
        assert row.tokens_at_least == sum(n for n in lengths if n >= limit)
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert (row.total_documents, row.total_tokens) == (200, sum(lengths))

    limits = [0, 1000, 1024, 10**6]
    quantiles = [0.25, 0.5, 0.999, 1.0]
    assert set(truncated_totals(histogram, limits, ["g"]).collect()) == {
        (
            name,
            limit,
            sum(n > limit for n in lengths),
            sum(min(n, limit) for n in lengths),
        )
        for name, lengths in groups.items()
        for limit in limits
    }
    assert set(length_quantiles(histogram, quantiles, ["g"]).collect()) == {
        (name, quantile, sorted(lengths)[math.ceil(200 * quantile) - 1])
        for name, lengths in groups.items()
        for quantile in quantiles
    }


def test_histogram_counts_duplicates_and_handles_empty_table(spark):
    def build_histogram(rows):
        return length_histogram(
            with_token_counts(documents(spark, rows), vocabulary_path())
        )

    assert build_histogram([(None, "a"), (1, "a"), (1, "a")]).first()[:2] == (1, 3)
    assert build_histogram([]).isEmpty()


def test_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = [
        text
        for (text,) in open_corpus(data_dir)
        .sql("SELECT text FROM documents")
        .fetchall()
    ]
    rows = token_length_histogram(spark, data_dir).collect()
    assert {row.n_tokens: row.documents for row in rows} == Counter(
        reference_token_counts(texts)
    )
