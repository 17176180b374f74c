"""Detect and drop training documents that overlap with benchmark items."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.frames import join_documents, row_key
from orderhouse.llm.phrase_index import build_index, indexed_documents, search
from orderhouse.runtime import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated by a benchmark.

    Attributes:
        window: The number of consecutive words of an item required for a match. Shorter items must
            match in full.
        slop: The maximum number of extra words allowed between the matched words.
        min_percent: The minimum percentage of a document's words that matches must cover.
    """

    window: int = 13
    slop: int = 0
    min_percent: int = 5


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure the overlap between ``benchmark`` and each document in a phrase index.

    The output has one row per indexed row, including duplicates and null ids. A document with no
    words is never flagged, and an empty benchmark flags no documents.

    Returns:
        ``doc_id``, its row ``key``, ``n_words``, ``n_hit`` (the number of words covered by any
        match), the sorted ``item_ids`` that matched, and ``contaminated``.
    """
    matches_df = (
        search(index, benchmark, rule.window, rule.slop)
        .groupBy("segment", "document")
        .agg(
            _count_covered_words(F.collect_set(F.struct("start", "end"))).alias(
                "n_hit"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rule.min_percent * F.col("n_words"))
    return (
        indexed_documents(index)
        .join(matches_df, ["segment", "document"], "left")
        .select(
            "doc_id",
            "key",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            is_contaminated.alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, preserving all columns.

    Each row is evaluated on its own text, even if it shares an id. Null and empty texts are kept.
    """
    index = build_index(docs)
    metrics_df = measure_contamination(index, benchmark, rule)
    contaminated_keys = materialize(
        metrics_df.filter("contaminated").select("key").distinct(), "contaminated"
    )
    clean_df = join_documents(
        docs, row_key(), contaminated_keys, "left_anti", indexed_documents(index)
    )
    return clean_df.select("row.*")


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def accumulate_coverage(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        covered = acc.covered + end - F.greatest(acc.end, span.start)
        return F.struct(covered.alias("covered"), end.alias("end"))

    zero = F.lit(0).cast("long")
    initial_acc = F.struct(zero.alias("covered"), zero.alias("end"))
    return F.aggregate(F.sort_array(spans), initial_acc, accumulate_coverage).covered
