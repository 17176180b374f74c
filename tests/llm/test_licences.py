import random
import re
import textwrap

import pytest

from orderhouse.llm.licence_templates import TEMPLATES
from orderhouse.llm.licences import with_licences
from orderhouse.llm.queries import licence_matches
from tests.llm.corpus import (
    collect_by_id,
    documents,
    open_corpus,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


def assert_matches_brute_force(rows, texts, templates, min_dice):
    template_bigrams = [
        (licence, bigrams(template_text)) for licence, template_text in templates
    ]
    for doc_id, text in texts:
        passages = {
            text,
            *text.split("\n\n"),
            *text.split("\n"),
            *re.split(r"[.!?]\s|\n", text),
        }
        best_matches = [
            max(
                (2 * len(passage & template) / (len(passage) + len(template)), name)
                for name, template in template_bigrams
            )
            for passage in map(bigrams, passages)
        ]
        matches = [match for match in best_matches if match[0] >= min_dice]
        assert (rows[doc_id].dice, rows[doc_id].licence) == max(
            matches, default=(None, None)
        )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_bounds_do_not_drop_matches(spark, min_dice):
    rng = random.Random(0)
    templates = [(f"L{n}", random_text(n, 2 + n, vocabulary=6)) for n in range(25)]

    def perturb_template():
        words = rng.choice(templates)[1].split()
        return " ".join(
            word if rng.random() < 0.8 else f"{word} x" for word in words[1:]
        )

    texts = [
        rng.choice(["\n", "\n\n", ". ", " "]).join(
            [perturb_template(), perturb_template()]
        )
        for _ in range(200)
    ]
    rows = collect_by_id(with_licences(documents(spark, texts), templates, min_dice))
    assert sum(row.licence is not None for row in rows.values()) > 20
    assert_matches_brute_force(rows, enumerate(texts), templates, min_dice)


def test_detects_licences_embedded_in_longer_texts(spark):
    mit_text = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    header = textwrap.indent(f"Copyright 2020 Nobody\n\n{mit_text}\n", " * ", bool)
    texts = [
        f"/*\n{header} */\n{random_text(0, 400)}",
        f"{random_text(1, 30)}. LICENCED UNDER CC BY-SA 4.0! {random_text(2, 30)}\nAll rights reserved",
        "Released under the GNU General Public License, version 2.",
        "This work is licensed under the Frobnitz License.",
    ]
    result = with_licences(documents(spark, texts))
    assert [row.licences for row in sorted(result.collect())] == [
        ["MIT"],
        ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved"],
        ["GPL-2.0"],
        [],
    ]
    assert not uses_python_udf(result)


def test_edge_case_rows_and_ties(spark):
    templates = [("A", "free for all"), ("B", "Free, for all."), ("C", "")]
    long_text = f"{random_text(0, 200_000)}\nfree for all"
    rows = [
        (0, None),
        (1, ""),
        (None, "free"),
        *[(2, "free for all")] * 2,
        (3, long_text),
    ]
    result = with_licences(with_conflicting_columns(documents(spark, rows)), templates)
    assert [row.licence for row in result.collect()] == [
        None,
        None,
        None,
        "B",
        "B",
        "B",
    ]
    assert with_licences(documents(spark, []), templates).isEmpty()
    assert with_licences(documents(spark, ["free for all"]), []).first().licences == []


def test_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = (
        open_corpus(data_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    assert_matches_brute_force(
        collect_by_id(licence_matches(spark, data_dir)), texts, TEMPLATES, 0.8
    )
