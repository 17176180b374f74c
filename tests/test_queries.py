"""Compare each catalog query with its reference SQL."""

import pytest

from orderhouse.catalog import QUERIES
from orderhouse.plain_sql import has_plain_sql, plain_sql
from tests.awkward_snapshot import generate_edge_case_tables, write_snapshot
from tests.comparison import assert_same_result, open_snapshot

EXACT_QUERIES = [name for name in QUERIES if has_plain_sql(name)]
ORDERED_QUERIES = {
    "feed_to_monthly_sales",
    "monthly_sales",
    "monthly_sales_completed",
    "product_ranking_completed",
    "product_sales_ranking",
    "status_summary",
    "status_summary_feed",
}


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


def assert_query_matches_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_same_result(
        result,
        open_snapshot(data_dir),
        plain_sql(name),
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_sample_snapshot(spark, data_root, name):
    assert_query_matches_sql(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_edge_case_snapshot_with_shuffled_and_salted_joins(
    spark, as_if_large, awkward, name
):
    assert_query_matches_sql(spark, awkward, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_snapshot(spark, empty, name):
    if has_plain_sql(name):
        assert_query_matches_sql(spark, empty, name)
    else:
        assert QUERIES[name](spark, empty).isEmpty()
