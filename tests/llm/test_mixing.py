import math
import random
from collections import Counter, defaultdict
from functools import partial

import pytest

from orderhouse.llm.mixing import mix, plan_mix, weights_by_name, round_robin_weights
from orderhouse.llm.queries import source_mix
from tests.llm.corpus import documents, with_conflicting_columns


def make_sized_documents(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark, [(n, "w " * size, "en", name) for n, (name, size) in enumerate(pairs)]
    )


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        expected = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(expected),
            math.ceil(expected),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - expected * len(source_rows))
            < 1 + 1e-9
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(
            row.size for row in source_rows
        )


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs = make_sized_documents(
        spark, {"B": [10], "a": [60], "é": [400, 30], None: [250, 250]}
    )
    rows = plan_mix(docs, round_robin_weights([5, 2, 1])).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    )
    assert_near_targets(rows)


def test_skewed_source_sampling_is_independent_of_partitioning(
    spark, configure, as_if_large
):
    rng = random.Random(0)
    docs = make_sized_documents(
        spark, {"hot": [rng.randint(1, 5) ** 3 for _ in range(600)], "rare": [90] * 99}
    )
    weights = weights_by_name({"hot": 1, "rare": 1})
    baseline = plan_mix(docs, weights).collect()
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert sorted(plan_mix(docs.repartition(7), weights).collect()) == sorted(baseline)
    assert sorted(plan_mix(docs, weights, seed=1).collect()) != sorted(baseline)
    assert_near_targets(baseline)


def test_resamples_offset_only_for_sources_outside_tolerance(spark):
    uneven = {f"uneven {n}": [size**2 for size in range(1, 21)] for n in range(8)}
    docs = make_sized_documents(spark, uneven | {"even": [2, 3] * 500})
    plan = partial(plan_mix, docs, round_robin_weights([1]), budget=0.3)
    initial = plan(tolerance=math.inf).collect()
    accepted = plan(tolerance=0.03).collect()

    def find_off_target_sources(rows):
        target_ratios = Counter()
        for row in rows:
            target_ratios[row.source] += row.copies * row.size / row.target
        return {
            source for source, ratio in target_ratios.items() if abs(ratio - 1) > 0.03
        }

    assert find_off_target_sources(initial) and not find_off_target_sources(accepted)
    assert {
        row.source for row in set(initial) ^ set(accepted)
    } == find_off_target_sources(initial)
    assert_near_targets(accepted)


def test_edge_case_rows(spark):
    rows = [
        (0, None, None, "blank"),
        (1, "", None, "blank"),
        (None, "a\u00a0b", "en", None),
        *[(2, "a\vb", "en", None)] * 2,
        (3, "w " * 500_000, "en", "unwanted"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix(
        docs.withColumn("copy", docs.lang),
        weights_by_name({"unwanted": 0}, otherwise=1),
    )
    assert mixed_df.columns == [*docs.columns, "copy"]
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 3, 2: 6}


def test_empty_table(spark):
    assert mix(documents(spark, []), round_robin_weights([1])).isEmpty()


def test_sample_corpus(spark, data_root):
    rows = source_mix(spark, f"{data_root}/sf0.01").collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)
    assert_near_targets(rows)
