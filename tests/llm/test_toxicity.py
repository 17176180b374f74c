"""The insults and their obfuscated forms in these tests are synthetic."""

import random
from itertools import groupby, product

import pyarrow as pa
import pytest

from orderhouse.llm.characters import encode_char_ngrams
from orderhouse.llm.deobfuscation import (
    LatticeDecoder,
    _channel_candidates,
    deobfuscate,
)
from orderhouse.llm.queries import toxicity_scores
from orderhouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    with_deobfuscated_text,
    with_toxicity,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    open_corpus,
    with_conflicting_columns,
)

POLITE_WORDS = "you are a good friend and i will see the little room at noon with café people".split()
INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(POLITE_WORDS, k=12) + rng.choices(INSULTS, k=n % 3 == 0))
        for n in range(300)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(300)] + [(None, 1), (1, None), (0, 0)]
    docs = with_conflicting_columns(documents(spark, [*texts, (1, None), (None, "")]))
    return fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("you 1D10T", "you idiot"),
        ("$tup!d l0s3r!!", "stupid loser"),
        ("stuuuupid stuupid st*pid", "stupid stupid stupid"),
        ("you are a l o s e r.", "you are a loser"),
        ("i.d.i.o.t and w-0-r-t-h-l-3-5-5", "idiot and worthless"),
        ("gooooood  friend\nin room 101", "good friend in room 101"),
        ("good,friend Café", "good friend café"),
        ("you id iot", "you idiot"),
        ("a stu pid friend", "a stupid friend"),
        ("you i d ii o t", "you idiot"),
        ("wo rth le ss and 1d 10t", "worthless and idiot"),
        ("s t u pid lo s er.", "stupid loser."),
        ("zqy idiot", "zqy idiot"),
        ("", ""),
    ],
)
def test_deobfuscate_restores_plain_text(model, disguised, plain):
    texts = pa.array(["x y", disguised, "z"])
    assert deobfuscate(texts, model.character_costs.value).to_pylist() == [
        "x y",
        plain,
        "z",
    ]


@pytest.mark.parametrize(
    "texts", [["you id", "", "iot"], ["id. iot"], ["", ""], ["101"], ["id"]]
)
def test_fragments_are_not_merged_across_texts_or_sentences(model, texts):
    assert (
        deobfuscate(pa.array(texts), model.character_costs.value).to_pylist() == texts
    )


def test_split_insult_scores_same_as_plain_text(spark, model):
    texts = ["you idiot", "you id iot", "you i d ii o t"]
    (score,) = {
        row.score for row in with_toxicity(documents(spark, texts), model).collect()
    }
    assert score > 0.5


def test_merging_fragments_does_not_mask_insult(spark):
    docs = documents(spark, ["you loser"] * 20 + ["you closer"] * 200)
    labels = spark.createDataFrame([(n, int(n < 20)) for n in range(220)], LABEL_SCHEMA)
    model = fit_toxicity(docs, labels)
    row = with_deobfuscated_text(
        with_toxicity(documents(spark, ["you c loser"]), model), model
    ).first()
    assert row.restored == "you closer"
    assert row.score > 0.5


@pytest.mark.parametrize(
    "observed", ["l0s3r", "1 d 1 o t", "n000n", "5e3.7h3", "w*ll", "x9-q"]
)
def test_decoder_finds_minimum_cost_path(model, observed):
    costs = model.character_costs.value
    min_costs = {}
    for path in product(
        *(list(_channel_candidates("".join(run))) for _, run in groupby(observed))
    ):
        words = "".join(text for text, _ in path).split()
        path_cost = (
            sum(cost for _, cost in path) + costs[encode_char_ngrams(words)].sum()
        )
        min_costs[" ".join(words)] = min(
            path_cost, min_costs.get(" ".join(words), path_cost)
        )
    assert min_costs[LatticeDecoder(costs).decode(observed)] == pytest.approx(
        min(min_costs.values()), rel=1e-5
    )


def test_obfuscated_insult_scores_same_as_plain_text(spark, model):
    texts = [
        "you idiot",
        "you 1d10t",
        "you i d i o t",
        "you idiooooot",
        "you good friend",
    ]
    rows = collect_by_id(
        with_deobfuscated_text(with_toxicity(documents(spark, texts), model), model)
    )
    assert {(rows[n].restored, rows[n].score) for n in range(4)} == {
        ("you idiot", rows[0].score)
    }
    assert rows[4].score < 0.1 < 0.5 < rows[0].score


def test_edge_case_rows(spark, model):
    long_text = f"{'good friend ' * 600_000} l0ser"
    rows = [
        (0, None),
        (1, ""),
        (None, "😀 \0 \u00a0"),
        (2, "good"),
        (2, "good"),
        (2, "stupid"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (3, long_text)]))
    non_toxic_docs = drop_toxic(docs, model)
    assert non_toxic_docs.columns == docs.columns
    assert [row[:2] for row in non_toxic_docs.collect()] == rows[:5]
    assert all(
        0 < row.score < 1
        for row in with_toxicity(docs, model).select("score").collect()
    )


def test_model_fitted_on_empty_data_flags_nothing(spark):
    empty_model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert drop_toxic(documents(spark, ["1d10t", None]), empty_model).count() == 2
    assert with_toxicity(documents(spark, []), empty_model).isEmpty()


def test_held_out_recall_and_precision_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = collect_by_id(toxicity_scores(spark, data_dir))
    labels = open_corpus(data_dir).sql("SELECT doc_id, toxic FROM labels").fetchall()
    outcomes = [
        (toxic, rows[doc_id].predicted)
        for doc_id, toxic in labels
        if rows[doc_id].held_out
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.95
