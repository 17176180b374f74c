"""Slowly changing dimensions (SCD Type 2): versioned rows with validity periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.orders import order_amount


def attribute_history(
    orders: DataFrame, key: str, attributes: Sequence[str], **measures: Column
) -> DataFrame:
    """Return one row per ``key`` and period in which its ``attributes`` were unchanged.

    Each day's attributes come from its highest order id. A version is valid from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive, null for the current version). Reverting to an earlier
    value starts a new version. Orders are pre-aggregated by key and day, so window partitions are
    bounded by the number of days, even for an account with a third of all orders.

    Args:
        measures: Named expressions to sum over all orders in each period.
    """
    daily = orders.groupBy(key, "order_date").agg(
        F.max_by(F.struct(*attributes), "order_id").alias("state"),
        *(F.sum(value).alias(name) for name, value in measures.items()),
    )
    date_window = Window.partitionBy(key).orderBy("order_date")
    versions = (
        daily.withColumn(
            "changed", ~F.col("state").eqNullSafe(F.lag("state").over(date_window))
        )
        .withColumn("version_no", F.count_if("changed").over(date_window).cast("int"))
        .groupBy(key, "version_no", "state")
        .agg(
            F.min("order_date").alias("valid_from"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version_no"))
    return versions.select(
        key,
        "version_no",
        "state.*",
        "valid_from",
        valid_to.alias("valid_to"),
        *measures,
    )


def name_history(orders: DataFrame) -> DataFrame:
    """Return each customer's name history."""
    return attribute_history(orders, "customer_id", ["customer_name"])


def price_history(orders: DataFrame) -> DataFrame:
    """Return each product's name and price history, with sales totals per version."""
    attributes = ["product_name", "unit_price"]
    measures = {"order_count": F.lit(1), "total_amount": order_amount()}
    history = attribute_history(orders, "product_id", attributes, **measures)
    return history.select(
        "product_id", "valid_from", "valid_to", *attributes, *measures
    )
