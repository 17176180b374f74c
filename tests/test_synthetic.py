"""Test synthetic order generation."""

import pytest

from orderhouse.quality.tables import find_conflicting_products, validate_table
from orderhouse.sources.synthetic import (
    DEMO_PROFILE,
    LOAD_TEST_PROFILE,
    generate_orders,
)
from tests.orders import collect_rows


def test_demo_orders_pass_all_quality_checks(spark):
    orders_df = generate_orders(spark, 1000, DEMO_PROFILE)
    assert orders_df.count() == 1000
    assert validate_table(orders_df).isEmpty()
    assert find_conflicting_products(orders_df).isEmpty()


def test_generated_orders_depend_on_seed_not_partitioning(spark, configure):
    baseline_rows = collect_rows(generate_orders(spark, 200, seed=1))
    configure("spark.sql.leafNodeDefaultParallelism", "3")
    assert collect_rows(generate_orders(spark, 200, seed=1)) == baseline_rows
    assert collect_rows(generate_orders(spark, 200, seed=2)) != baseline_rows


@pytest.mark.parametrize(
    ("profile", "completed"), [(DEMO_PROFILE, 1 / 3), (LOAD_TEST_PROFILE, 3 / 5)]
)
def test_generated_orders_match_profile_distribution(spark, profile, completed):
    orders_pdf = generate_orders(spark, 120_000, profile).toArrow().to_pandas()
    assert orders_pdf.order_id.is_unique
    assert orders_pdf.product_id.nunique() == profile.products
    assert orders_pdf.customer_id.nunique() == profile.customers
    assert set(orders_pdf.quantity) == {1, 2, 3, 4, 5}
    assert orders_pdf.order_date.min() == profile.first_date
    assert orders_pdf.order_date.max() == profile.last_date
    assert (orders_pdf.status == "completed").mean() == pytest.approx(
        completed, abs=0.01
    )
    name_counts = orders_pdf.groupby("customer_id").customer_name.nunique()
    assert (name_counts.max() == 1) == profile.stable_names
