"""Tests for the corpus pipeline. The toxic text and email address are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderhouse.runtime import materialize
from tests.llm.corpus import documents, random_text, with_conflicting_columns

BENCHMARK_ITEM = random_text(999, 20)


def with_lengths(docs):
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write 60 labelled documents (every third toxic) and one benchmark item; return the path."""
    texts = [random_text(n, 30) + " idiot" * (n % 3 == 0) for n in range(60)]
    docs = with_lengths(documents(spark, texts))
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    toxic_label = (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")
    docs.select("doc_id", toxic_label).write.parquet(f"{path}/labels.parquet")
    benchmark = documents(spark, [BENCHMARK_ITEM]).select(
        F.col("doc_id").alias("item_id"), "text"
    )
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (1, f"{random_text(101, 30)} 1d10t"),
        *[(2, random_text(102, 30), None, None)] * 2,
        (3, random_text(102, 30).upper()),
        (4, f"{random_text(104, 30)} {BENCHMARK_ITEM}"),
        (5, "write to Kim kim@mail.example"),
        (6, None),
        (7, ""),
        (None, f"write to {random_text(108, 200_000)}"),
    ]
    docs = with_conflicting_columns(with_lengths(documents(spark, rows)))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder), name)
        outputs[name] = docs.select(F.zeroifnull("doc_id"), "text", "n_chars").collect()

    ids = {name: sorted(row[0] for row in rows) for name, rows in outputs.items()}
    assert ids["toxicity"] == [0, 2, 2, 3, 4, 5, 6, 7]
    assert ids["near_duplicates"] == [0, 2, 4, 5, 6]
    assert ids["decontamination"] == ids["personal_data"] == [0, 2, 5, 6]
    assert {(5, "write to [REMOVED] [EMAIL]", 26), (6, None, None)} < set(
        outputs["personal_data"]
    )
    assert ids["mixing"].count(2) == 3
    assert set(outputs["mixing"]) <= set(outputs["personal_data"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, folder, name, stage):
    assert stage(spark, with_lengths(documents(spark, [])), folder).isEmpty()


def test_end_to_end_run_keeps_clean_documents(spark, folder):
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert sorted(row.doc_id for row in mixed_df.collect()) == [
        n for n in range(60) if n % 3
    ]
