import pytest

from orderhouse.llm.decontamination import drop_contaminated, measure_contamination
from orderhouse.llm.phrase_index import build_index, search
from orderhouse.llm.queries import benchmark_overlap
from orderhouse.plain_sql import plain_sql
from tests.comparison import assert_same_result
from tests.llm.corpus import (
    collect_by_id,
    documents,
    open_corpus,
    random_text,
    with_conflicting_columns,
)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_passages(text, item, window, slop):
    words, item_words = text.split(), item.split()
    width = min(window or len(item_words), len(item_words))
    matches = []
    for phrase in (
        item_words[i : i + width] for i in range(len(item_words) - width + 1) if width
    ):
        for start in (
            position for position, word in enumerate(words) if word == phrase[0]
        ):
            candidates = iter(enumerate(words[start : start + width + slop], start + 1))
            ends = [
                next((end for end, token in candidates if token == word), None)
                for word in phrase
            ]
            if None not in ends:
                matches.append([start, ends[-1]])
    passages = []
    for start, end in sorted(matches):
        if passages and start < passages[-1][1]:
            passages[-1][1] = max(passages[-1][1], end)
        else:
            passages.append([start, end])
    return passages


@pytest.mark.parametrize("window, slop", [(None, 0), (3, 0), (None, 2), (4, 1)])
def test_phrase_and_proximity_search_match_brute_force(
    spark, monkeypatch, window, slop
):
    monkeypatch.setattr("orderhouse.llm.words.CHUNK_BYTES", 600)
    monkeypatch.setattr("orderhouse.llm.phrase_index._CANDIDATES_AT_ONCE", 50)
    texts = [random_text(n, 2 * n, vocabulary=4) for n in range(40)]
    item_texts = [random_text(100 + n, n % 8, vocabulary=5) for n in range(24)]
    matches_df = search(
        build_index(documents(spark, texts)),
        items(spark, item_texts),
        window,
        slop,
        120,
    )
    expected = [
        (doc_id, str(item_id), start, end)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(item_texts)
        for start, end in reference_passages(text, item, window, slop)
    ]
    assert len(expected) > 100
    assert sorted(
        matches_df.select("doc_id", "item_id", "start", "end").collect()
    ) == sorted(expected)


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = random_text(1, 20)
    excerpt = ", ".join(item.upper().split()[3:16])
    texts = [
        f"{random_text(2, 247)} {excerpt}",
        f"{random_text(2, 248)} {excerpt}",
        excerpt.rpartition(",")[0],
    ]
    benchmark = items(spark, [(10, item), (9, item)])
    rows = collect_by_id(
        measure_contamination(build_index(documents(spark, texts)), benchmark)
    )
    assert [
        (row.n_words, row.n_hit, row.contaminated) for _, row in sorted(rows.items())
    ] == [
        (260, 13, True),
        (261, 13, False),
        (12, 0, False),
    ]
    assert rows[0].item_ids == ["10", "9"]


def test_edge_case_rows(spark, as_if_large):
    benchmark = items(
        spark, [(None, "Naïve café"), (1, None), (2, "?!"), (3, "la " * 40)]
    )
    clean = [
        (0, None),
        (1, ""),
        (None, "fine"),
        (2, "NAÏVE CAFÉ"),
        (3, "twice"),
        (3, "twice"),
    ]
    contaminated = [(None, "naïve café"), (2, "Naïve-Café!"), (4, "la " * 200_000)]
    docs = with_conflicting_columns(documents(spark, clean + contaminated))
    result = drop_contaminated(docs, with_conflicting_columns(benchmark))
    assert result.columns == docs.columns
    assert sorted(map(tuple, result["doc_id", "text"].collect()), key=str) == sorted(
        clean, key=str
    )


def test_empty_tables(spark):
    assert drop_contaminated(documents(spark, []), items(spark, ["a"])).isEmpty()
    assert (
        drop_contaminated(documents(spark, ["a", None]), items(spark, [])).count() == 2
    )


def test_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    result = benchmark_overlap(spark, data_dir)
    assert_same_result(result, open_corpus(data_dir), plain_sql("benchmark_overlap"))
