import re

from pyspark.sql import functions as F

from orderhouse.llm.frames import select_documents, row_key
from tests.llm.corpus import documents, with_conflicting_columns


def pick_by_length(docs):
    copies_df = docs.select(row_key().alias("key"), F.length("text").alias("copies"))
    return select_documents(docs, row_key(), copies_df)


def test_deduplicates_by_key_and_sums_copies(spark, as_if_large):
    rows = [
        *[(1, "ab")] * 30,
        (1, "c"),
        (2, ""),
        (2, ""),
        (3, None),
        (None, "d"),
        (None, "d"),
    ]
    selected_df = pick_by_length(with_conflicting_columns(documents(spark, rows)))
    actual = sorted(selected_df.select("row.text", "row.doc_id", "copies").collect())
    assert actual == [("ab", 1, 60), ("c", 1, 1), ("d", None, 2)]


def test_distinct_rows_are_scanned_and_shuffled_once(spark, as_if_large, tmp_path):
    documents(spark, ["a", "bc", ""]).write.parquet(str(tmp_path / "documents"))
    selected_df = pick_by_length(spark.read.parquet(str(tmp_path / "documents")))
    plan = selected_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
    # One exchange for each side of the join.
    assert plan.count("Exchange") == 2
