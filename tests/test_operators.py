"""Compare the skew-resistant operators with naive reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from orderhouse.operators.components import connected_components
from orderhouse.operators.merge import upsert, with_upsert_actions
from orderhouse.operators.ranking import rank_descending
from orderhouse.operators.skew import find_hot_keys, lookup
from orderhouse.reports.changes import transition_summary
from orderhouse.schemas import CHANGE_SCHEMA, LONG, TEXT, schema_of
from tests.orders import change, make_df, make_order, physical_plan, collect_rows


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 7).when(remainder == 1, F.col("id"))
    return spark.range(60_000).withColumn("key", key)


@pytest.fixture
def names(spark):
    return spark.range(1, 30_000, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


def test_only_frequent_keys_are_hot(skewed):
    assert find_hot_keys(skewed, "key") == [7]
    assert find_hot_keys(skewed, "id") == []


def test_lookup_broadcasts_small_table(skewed, names):
    plan = physical_plan(lookup(skewed, names, "key"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_balances_partitions_for_large_table(
    skewed, names, as_if_large, configure, how
):
    configure("spark.sql.adaptive.enabled", "false")
    salted_df = lookup(skewed, names, "key", how)
    unsalted_df = skewed.join(names, "key", how)
    assert collect_rows(salted_df) == collect_rows(unsalted_df)
    assert "Broadcast" not in physical_plan(salted_df)
    assert (
        max_partition_fraction(salted_df)
        < 0.25
        < 1 / 3
        < max_partition_fraction(unsalted_df)
    )


def test_upsert_actions_use_null_safe_comparison(spark):
    target = make_df(spark, [make_order(1), make_order(2, status=None), make_order(3)])
    source = make_df(
        spark, [make_order(2, status=None), make_order(3, status=None), make_order(4)]
    )
    merged_df = with_upsert_actions(
        upsert(target, source, ["order_id"]), target, source, ["order_id"]
    )
    assert [
        row[1:] for row in collect_rows(merged_df, "order_id", "status", "action")
    ] == [
        ("completed", "kept"),
        (None, "unchanged"),
        (None, "updated"),
        ("completed", "inserted"),
    ]


def test_ranks_are_exact_and_large_tie_spans_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    rng = random.Random(0)
    values = [rng.randint(-500, 500) for _ in range(1000)] + [42] * 1000
    values += [2**63 - 1, 2**63 - 2, 2**53 + 1, -(2**63)]
    rows = [{"id": row_id, "value": value} for row_id, value in enumerate(values)]
    ranked_df = rank_descending(
        make_df(spark, rows, schema_of(id=LONG, value=LONG)), "value", "rank"
    )

    descending = sorted(values, reverse=True)
    expected = [
        (n, value, descending.index(value) + 1) for n, value in enumerate(values)
    ]
    assert sorted(collect_rows(ranked_df)) == expected
    assert max_partition_fraction(ranked_df.filter("rank > 0")) < 1 / 3


@pytest.mark.parametrize("links_per_group", [60, 10**6])
def test_connected_components_of_chain_star_and_pairs(spark, links_per_group):
    chain = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(400)]
    star = [(f"hub{n}", "hub") for n in range(200)]
    pairs = [("x", "x "), ("x ", "x"), ("y\0a", "y\0b"), ("alone", "alone")]
    rows = [{"a": a, "b": b} for a, b in chain + star + pairs]

    roots = connected_components(
        make_df(spark, rows, schema_of(a=TEXT, b=TEXT)), links_per_group
    )
    members = roots.groupBy("root").agg(F.collect_list("node"))
    actual = sorted(sorted(nodes) for _, nodes in members.collect())
    components = [chain, star, pairs[:2], pairs[2:3]]
    assert actual == sorted(
        sorted({node for edge in edges for node in edge}) for edges in components
    )


@pytest.mark.parametrize("longest_stay", [1, 5, 120])
def test_range_partitioning_hot_order_preserves_transitions(
    spark, request, longest_stay
):
    rng, log = random.Random(longest_stay), []
    while len(log) < 400:
        status = rng.choice(["pending", "completed", "cancelled"])
        order_number = rng.choice([1, 1, 2])
        for _ in range(rng.randint(1, longest_stay)):
            log.append(change(len(log), len(log) // 3, order_number, status=status))
    changes = make_df(spark, rng.sample(log + log[:50], len(log) + 50), CHANGE_SCHEMA)

    expected = collect_rows(transition_summary(changes))
    request.getfixturevalue("as_if_large")
    partitioned_df = transition_summary(changes)
    assert "rangepartitioning" in physical_plan(partitioned_df)
    assert collect_rows(partitioned_df) == expected
