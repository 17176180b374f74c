"""Report entry points that run against a data snapshot."""

from pyspark.sql import DataFrame, SparkSession

from orderhouse.functions.times import date_literal
from orderhouse.operators.merge import latest_per_key
from orderhouse.plans.warehouse import Warehouse
from orderhouse.quality.rows import STANDARD_RULES
from orderhouse.reports import changes, estimates, orders, star
from orderhouse.schemas import (
    ARRIVAL_ORDER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_ORDERS,
    JOB_WATERMARKS,
)
from orderhouse.sources.csv_files import read_typed_orders
from orderhouse.sources.snapshot import export_as_csv, read_table


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and order counts by month from the star schema."""
    return star.monthly_sales(*_tables(spark, data_dir, "fact_orders", "dim_date"))


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales from the star schema, using current product names."""
    return star.product_ranking(*_tables(spark, data_dir, "fact_orders", "dim_product"))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and sales by status from the fact table."""
    return star.status_summary(read_table(spark, data_dir, "fact_orders"))


def calendar_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, with quarterly, yearly and grand totals."""
    return star.calendar_totals(*_tables(spark, data_dir, "fact_orders", "dim_date"))


def customer_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by sales, using current customer names."""
    return star.customer_ranking(
        *_tables(spark, data_dir, "fact_orders", "dim_customer")
    )


def monthly_product_status_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a data mart that combines the month, product and status reports."""
    tables = _tables(spark, data_dir, "fact_orders", "dim_date", "dim_product")
    mart_df = star.product_status_mart(*tables)
    return Warehouse.scratch(spark).publish("monthly_product_status", mart_df)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with trailing 7-day and month-to-date totals."""
    return star.daily_trend(read_table(spark, data_dir, "fact_orders"))


def monthly_sales_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed sales by month directly from the CSV export."""
    return orders.monthly_sales(_read_export_csv(spark, data_dir))


def product_ranking_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by completed sales directly from the CSV export."""
    return orders.product_ranking(_read_export_csv(spark, data_dir))


def status_summary_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and sales by status directly from the CSV export."""
    return orders.status_summary(_read_export_csv(spark, data_dir))


def completed_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export's completed orders with year, month and amount."""
    return orders.completed_amounts(read_table(spark, data_dir, "order_export"))


def feed_to_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview monthly sales for the pending feed without persisting anything."""
    valid_df = STANDARD_RULES.screen(read_table(spark, data_dir, "order_feed")).valid
    sales_df = valid_df.select(
        "order_id", *ARRIVAL_ORDER, "order_date", "quantity", "unit_price"
    )
    latest_df = latest_per_key(sales_df, ["order_id"], ARRIVAL_ORDER)
    return orders.sales_by_month(latest_df).orderBy("year", "month")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and duration of order status transitions."""
    return changes.transition_summary(read_table(spark, data_dir, "order_changes"))


def month_end_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the status report as of the end of each month."""
    return changes.month_end_statuses(read_table(spark, data_dir, "order_changes"))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of purchasing customers."""
    return estimates.estimate_monthly_customers(
        read_table(spark, data_dir, "fact_orders")
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order amounts per product and year."""
    return estimates.amount_percentiles(read_table(spark, data_dir, "fact_orders"))


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _read_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed_orders(spark, export_as_csv(spark, data_dir, "order_export"))
