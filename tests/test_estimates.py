"""Compare sketch-based estimates with exact results."""

import pytest

from orderhouse.catalog import QUERIES
from orderhouse.plain_sql import plain_sql
from tests.awkward_snapshot import generate_edge_case_tables, write_snapshot
from tests.comparison import open_snapshot


@pytest.fixture(params=["sample", "awkward"])
def estimate(request, spark, data_root, tmp_path):
    """Provide a query runner that returns the snapshot database with the result as ``estimate``."""
    use_sample = request.param == "sample"
    data_dir = (
        f"{data_root}/sf0.1"
        if use_sample
        else write_snapshot(tmp_path, generate_edge_case_tables(seed=2))
    )

    def run_query(name):
        database = open_snapshot(data_dir)
        database.register("estimate", QUERIES[name](spark, data_dir).toArrow())
        return database

    return run_query


def holds_for_all_rows(database, condition, from_clause):
    outcomes = database.sql(
        f"SELECT DISTINCT {condition} FROM {from_clause}"
    ).fetchall()
    return outcomes == [(True,)]


def test_feed_profile(estimate):
    exact_sql = f"""
        SELECT delivery_date, column_name, count(text) AS filled, max(length(text)) AS longest,
               count(DISTINCT text) AS variety
        FROM (SELECT *, NULLIF(cell, '') AS text FROM ({plain_sql("feed_cells")})) GROUP BY ALL
    """
    assert holds_for_all_rows(
        estimate("approx_feed_profile"),
        "filled_count = filled AND max_length IS NOT DISTINCT FROM longest"
        " AND abs(approx_distinct - variety) <= 0.05 * variety",
        f"estimate FULL JOIN ({exact_sql}) USING (delivery_date, column_name)",
    )


def test_heavy_customers(estimate):
    exact_sql = """
        SELECT customer_id, count(*) AS own, sum(count(*)) OVER () AS total
        FROM order_feed WHERE customer_id <> '' GROUP BY customer_id
    """
    assert holds_for_all_rows(
        estimate("approx_heavy_customers"),
        "if(approx_rows IS NULL, own < 0.01 * total, own >= 0.005 * total AND total_rows = total"
        " AND abs(approx_rows - own) <= 0.001 * total)",
        f"estimate FULL JOIN ({exact_sql}) USING (customer_id)",
    )


def test_monthly_customers(estimate):
    exact_sql = """
        SELECT year(month_end) AS year, month(month_end) AS month, orders, buyers,
               (SELECT count(DISTINCT customer_id) FROM fact_orders WHERE order_date <= month_end)
                   AS so_far
        FROM (SELECT last_day(order_date) AS month_end, count(*) AS orders,
                     count(DISTINCT customer_id) AS buyers FROM fact_orders GROUP BY ALL)
    """
    assert holds_for_all_rows(
        estimate("approx_monthly_customers"),
        "order_count = orders AND abs(approx_customers - buyers) <= 0.05 * buyers"
        " AND abs(approx_customers_to_date - so_far) <= 0.05 * so_far",
        f"estimate FULL JOIN ({exact_sql}) USING (year, month)",
    )


def test_amount_percentiles(estimate):
    ranks_sql = """
        SELECT share, order_count, count(*) AS orders, count(*) FILTER (amount < guess) AS below,
               count(*) FILTER (amount <= guess) AS up_to
        FROM (SELECT *, unnest([0.5, 0.9, 0.99]) AS share,
                     unnest([p50_amount, p90_amount, p99_amount]) AS guess FROM estimate)
        FULL JOIN (SELECT *, year(order_date) AS year FROM fact_orders) USING (product_id, year)
        GROUP BY product_id, year, share, order_count
    """
    assert holds_for_all_rows(
        estimate("approx_amount_percentiles"),
        "order_count = orders AND up_to > below AND up_to >= (share - 0.001) * orders - 1"
        " AND below <= (share + 0.001) * orders + 1",
        f"({ranks_sql})",
    )
