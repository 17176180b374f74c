"""Test the core reports against hand-computed results for five orders and check their plans."""

from datetime import date

import pytest

from orderhouse.catalog import QUERIES
from orderhouse.reports import orders as order_reports
from tests.orders import make_df, make_order, physical_plan

LAMP = {"product_id": "P002", "product_name": "Lamp", "unit_price": 3000}
APRIL = date(2024, 4, 2)
ORDERS = [
    make_order(1),
    make_order(2, quantity=1, **LAMP),
    make_order(3, order_date=APRIL, quantity=4),
    make_order(4, order_date=APRIL, quantity=5, status="pending", **LAMP),
    make_order(
        5, order_date=APRIL, quantity=1, status="cancelled", product_name="Kettle II"
    ),
]
EXPECTED_STATUS_TOTALS = [
    ("completed", 3, 6000),
    ("cancelled", 1, 500),
    ("pending", 1, 15000),
]


def collect_in_order(df):
    return [tuple(row) for row in df.collect()]


def test_file_reports_aggregate_completed_orders_using_source_product_names(spark):
    orders_df = make_df(spark, ORDERS)
    monthly_df = order_reports.monthly_sales(orders_df)
    ranking_df = order_reports.product_ranking(orders_df)
    assert collect_in_order(monthly_df) == [
        (2024, 3, 4000, 2, 2),
        (2024, 4, 2000, 1, 1),
    ]
    assert collect_in_order(ranking_df) == [("Kettle", 3000, 6), ("Lamp", 3000, 1)]
    assert (
        collect_in_order(order_reports.status_summary(orders_df))
        == EXPECTED_STATUS_TOTALS
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("monthly_sales", "ReadSchema: struct<order_date:date,amount:bigint>"),
        ("status_summary", "ReadSchema: struct<amount:bigint,status:string>"),
        ("completed_order_amounts", "EqualTo(status,completed)"),
        ("check_schema", "EqualTo(record_no,1)"),
    ],
)
def test_plans_prune_columns_push_down_filters_and_avoid_udfs(
    spark, data_root, name, expected
):
    plan = physical_plan(QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert expected in plan
    assert "Python" not in plan


def test_validation_parses_each_cell_once_without_shuffle(spark, data_root):
    plan = physical_plan(QUERIES["validate_rows"](spark, f"{data_root}/sf0.001"))
    assert plan.count("RLIKE") == 3
    assert "Exchange" not in plan
