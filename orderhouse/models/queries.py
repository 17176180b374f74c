"""Predefined queries that run the models on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse.models.accounts import linked_accounts
from orderhouse.models.cancellation import backtest_cancellations
from orderhouse.models.demand import backtest_demand
from orderhouse.models.segments import segment_customers
from orderhouse.sources.snapshot import CUTOFF_DATE, read_table


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer accounts that are linked by orders reassigned between them."""
    return linked_accounts(read_table(spark, data_dir, "order_changes"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spending."""
    return segment_customers(read_table(spark, data_dir, "fact_orders"), segments=5)


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older labelled orders and predict each recent order's cancellation probability."""
    return backtest_cancellations(
        read_table(spark, data_dir, "fact_orders"), CUTOFF_DATE
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per product for the last four weeks of data."""
    return backtest_demand(read_table(spark, data_dir, "fact_orders"), days=28)
