"""Reports straight from typed order rows, such as a file that was never loaded or validated.

Repeated rows and odd numbers count as they are, and sums skip nulls. Unlike their counterparts on
the star schema, the sales reports here count completed orders only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.cells import is_non_empty
from orderhouse.functions.orders import has_status, order_amount, order_month


def completed_amounts(orders: DataFrame) -> DataFrame:
    """The completed orders with their ``year``, ``month`` and ``amount``."""
    completed = orders.filter(has_status("completed"))
    return completed.select("*", *order_month(), order_amount().alias("amount"))


def sales_by_month(orders: DataFrame, *more: Column) -> DataFrame:
    """Sales, orders and any ``more`` aggregates per calendar month, for a table or a stream."""
    return orders.groupBy(*order_month()).agg(
        _total_amount(), F.count("*").alias("order_count"), *more
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Completed sales per month. ``identified_count`` leaves out rows without an order id."""
    identified = F.count_if(is_non_empty(F.col("order_id"))).alias("identified_count")
    months = sales_by_month(orders.filter(has_status("completed")), identified)
    return months.orderBy("year", "month")


def product_ranking(orders: DataFrame) -> DataFrame:
    """Products by completed sales, highest first, under the name written on the order."""
    return (
        orders.filter(has_status("completed"))
        .groupBy("product_name")
        .agg(_total_amount(), F.sum("quantity").alias("total_quantity"))
        .orderBy(F.desc_nulls_last("total_amount"), "product_name")
    )


def status_summary(orders: DataFrame) -> DataFrame:
    """Orders and sales per status as it is spelt, the most frequent first."""
    statuses = orders.groupBy("status").agg(
        F.count("*").alias("order_count"), _total_amount()
    )
    return statuses.orderBy(F.desc("order_count"), "status")


def _total_amount() -> Column:
    return F.sum(order_amount()).alias("total_amount")
