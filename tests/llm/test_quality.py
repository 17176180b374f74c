import math
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from orderhouse.llm.quality import (
    QUALITY_METRICS,
    calibrate_rules,
    with_quality_metrics,
    with_quality_flags,
)
from orderhouse.llm.queries import quality_verdicts
from orderhouse.llm.risk_control import (
    RiskGuarantee,
    Threshold,
    allowed_rejections,
    calibrate,
)
from orderhouse.plain_sql import plain_sql
from tests.comparison import assert_same_result
from tests.llm.corpus import (
    collect_by_id,
    documents,
    open_corpus,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def apply_calibrated_rules(spark, rows, labels):
    metrics_df = with_quality_metrics(with_conflicting_columns(documents(spark, rows)))
    return with_quality_flags(
        metrics_df,
        calibrate_rules(metrics_df, spark.createDataFrame(labels, LABEL_SCHEMA)),
    )


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 300, 1000])
@pytest.mark.parametrize("level", [0.05, 1e-4])
def test_binomial_bound_is_exact(trials, level):
    risk = Fraction(1, 20)
    pmf = (
        math.comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
        for k in range(trials)
    )
    expected = sum(cdf <= level for cdf in accumulate(pmf)) - 1
    assert allowed_rejections(trials, 0.05, level) == expected


def test_risk_guarantee_holds_simultaneously_across_strata(spark):
    """The metric is uniform, so each cutoff's true risk is known. Bad rows favour stricter cutoffs."""
    holdout = spark.range(200_000, numPartitions=4).select(
        (F.col("id") % 50).cast("string").alias("stratum"),
        (F.col("id") < 30_000).alias("good"),
        F.rand(0).alias("x"),
    )
    rule = Threshold("x", "x", [step / 100 for step in range(80, 100)])
    rows = calibrate(holdout, [rule], RiskGuarantee(max_false_rejection=0.1)).collect()
    assert len(rows) == 50
    assert all(0.9 <= row.cutoffs["x"] < 1 for row in rows)
    assert {row.allowed_rejections for row in rows} == {
        allowed_rejections(600, 0.1, 0.05 / 50)
    }


def test_calibrates_cutoffs_per_stratum_from_labels(spark, as_if_large):
    def make_text(seed, has_symbols):
        return random_text(seed, 60) + " #" * has_symbols + " | x" * has_symbols

    specs = (
        [(None, False, 1)] * 200 + [("code", True, 1)] * 200 + [("rare", False, 1)] * 20
    )
    specs += [(lang, True, 0) for lang in (None, "code", "rare")]
    rows = [
        (n, make_text(n, has_symbols), lang)
        for n, (lang, has_symbols, _) in enumerate(specs)
    ]
    results = collect_by_id(
        apply_calibrated_rules(
            spark, rows, [(n, spec[2]) for n, spec in enumerate(specs)]
        )
    )
    rejected = {n: row.broken_rules for n, row in results.items() if not row.kept}
    assert rejected == {420: ["symbols"]}


def test_edge_case_rows(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    rows = [
        (0, None, None),
        (1, "", None),
        (None, "é\u00a0<b>\n \n \né\u00a0<b>\nx x x x"),
        *[(2, half_repeated)] * 2,
        (3, "la " * 500_000),
    ]
    result = apply_calibrated_rules(
        spark, rows, [(None, 1), (2, None), (2, 0), (2, 1), (99, 1)]
    ).collect()
    actual = {
        row.doc_id: (*(row[name] for name in QUALITY_METRICS), row.kept)
        for row in result
    }
    assert len(result) == 6
    assert actual == {
        0: (0, 0, 0, 0, 0, 0, False),
        1: (0, 0, 0, 0, 0, 0, False),
        None: (6, 14, 4, 3, 1, 4, False),
        2: (100, len(half_repeated) - 99, 0, 1, 0, 50, True),
        3: (500_000, 1_000_000, 0, 1, 0, 500_000, False),
    }


def test_empty_tables(spark):
    assert apply_calibrated_rules(spark, [], []).isEmpty()
    assert apply_calibrated_rules(spark, [random_text(0, 50)], []).first().kept


def test_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    conn = open_corpus(data_dir)
    result = quality_verdicts(spark, data_dir)
    assert_same_result(
        result.drop("kept", "broken_rules"), conn, plain_sql("quality_measures")
    )
    rows = collect_by_id(result.filter("NOT base_failed"))
    good_doc_ids = conn.sql("SELECT doc_id FROM labels WHERE quality = 1").fetchall()
    kept_flags = [rows[doc_id].kept for (doc_id,) in good_doc_ids if doc_id in rows]
    assert sum(kept_flags) >= 0.95 * len(kept_flags)


@pytest.mark.parametrize("trials", [10**6, 10**10])
def test_binomial_bound_matches_normal_approximation_for_large_stratum(trials):
    three_sigma_lower_bound = 0.05 * trials - 3 * (trials * 0.05 * 0.95) ** 0.5
    assert (
        abs(allowed_rejections(trials, 0.05, 0.001349898) - three_sigma_lower_bound) < 2
    )
