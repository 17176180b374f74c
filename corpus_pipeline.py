"""Build a training mix: filter toxicity, deduplicate, decontaminate, sanitise PII and resample.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All input columns are preserved, including
extra ones; the last stage adds ``copy``. Null text is treated as empty, ids may be null or
duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.decontamination import drop_contaminated
from orderhouse.llm.mixing import mix
from orderhouse.llm.queries import (
    SOURCE_WEIGHTS,
    corpus_toxicity_model,
    read_corpus_table,
)
from orderhouse.llm.sanitisation import sanitise
from orderhouse.llm.simhash import drop_near_duplicates
from orderhouse.llm.toxicity import drop_toxic
from orderhouse.runtime import materialize, eager_shuffle_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``labels`` table. Empty texts are kept."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the benchmark by 5% or more. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise texts that contain PII and update their ``n_chars``. No rows are dropped."""
    row = F.col("row")
    sanitised_row = row.withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        sanitised_row = sanitised_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.size("spans") > 0, sanitised_row).otherwise(row)
    return sanitise(docs).select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row per ``copy`` of a document."""
    return mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="the folder with the three tables")
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
