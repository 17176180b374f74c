"""Star schema reports. They include every status and use each fact's stored amount.

Facts are pre-aggregated by dimension key, so a join sees one row per day, product or customer
regardless of order volume. Inner joins drop facts with no matching date or product row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.orders import has_status
from orderhouse.operators.ranking import rank_descending
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize
from orderhouse.schemas import FACT_ORDERS, STATUSES

_TRAILING_DAYS = 7


def monthly_sales(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate sales and order counts by the date dimension's year and month."""
    daily_df = facts.groupBy(_date_id()).agg(_total_amount(), _order_count())
    return (
        daily_df.join(dim_date, "date_id")
        .groupBy("year", "month")
        .agg(*_sum_columns("total_amount", "order_count"))
        .orderBy("year", "month")
    )


def product_ranking(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rank products by descending sales, combining those that share a current name."""
    product_sales_df = facts.groupBy("product_id").agg(
        _total_amount(), F.sum("quantity").alias("total_quantity")
    )
    return (
        product_sales_df.join(dim_product, "product_id")
        .groupBy("product_name")
        .agg(*_sum_columns("total_amount", "total_quantity"))
        .orderBy(F.desc("total_amount"), "product_name")
    )


def status_summary(facts: DataFrame) -> DataFrame:
    """Aggregate order counts and sales by status, most frequent first."""
    summary_df = facts.groupBy("status").agg(_order_count(), _total_amount())
    return summary_df.orderBy(F.desc("order_count"), "status")


def calendar_totals(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up sales, order counts and distinct customers by month, quarter, year and overall."""
    periods = ["year", "quarter", "month"]
    levels = ["all", "year", "quarter", "month"]
    joined_df = lookup(
        facts.select(_date_id(), "customer_id", "amount"), dim_date, "date_id", "inner"
    )
    customer_months_df = joined_df.groupBy("customer_id", *periods).agg(
        _total_amount(), _order_count()
    )

    # Count each customer only in their first purchase month of each period. This makes the
    # distinct counts additive, so the rollup runs over months instead of customers.
    customer_window = Window.partitionBy("customer_id").orderBy(*periods)
    first_month_flags = {}
    for depth, level in enumerate(levels):
        key = F.struct("customer_id", *periods[:depth])
        first_month_flags[f"new_in_{level}"] = (
            ~key.eqNullSafe(F.lag(key).over(customer_window))
        ).cast("int")
    monthly_df = (
        customer_months_df.withColumns(first_month_flags)
        .groupBy(*periods)
        .agg(*_sum_columns("total_amount", "order_count", *first_month_flags))
    )

    depth = len(periods) - F.bit_count(F.grouping_id())
    rollup_df = monthly_df.rollup(*periods).agg(
        F.get(F.lit(levels), depth).alias("level"),
        *_sum_columns("total_amount", "order_count"),
        F.get(F.array(*(F.sum(name) for name in first_month_flags)), depth).alias(
            "customer_count"
        ),
    )
    return rollup_df.select(
        "level", *periods, "total_amount", "order_count", "customer_count"
    )


def customer_ranking(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return each customer's sales and sales rank. Ties share a rank."""
    customer_sales_df = facts.groupBy("customer_id").agg(
        _order_count(),
        _total_amount(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    enriched_df = materialize(
        dim_customer.join(customer_sales_df, "customer_id", "right"), "customer-sales"
    )
    return rank_descending(enriched_df, by="total_amount", name="sales_rank")


def product_status_mart(
    facts: DataFrame, dim_date: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Compute sales by status, value at list price and cancellation rate per month and product."""
    status_aggs = {
        f"{status}_amount": F.sum(
            F.when(has_status(status), F.col("amount")).otherwise(0)
        )
        for status in STATUSES
    }
    daily_product_df = facts.groupBy(_date_id(), "product_id").agg(
        _order_count(),
        _total_amount(),
        *(total.alias(name) for name, total in status_aggs.items()),
        F.sum("quantity").alias("units"),
        F.count_if(has_status("cancelled")).alias("cancellations"),
    )
    return (
        daily_product_df.join(dim_date, "date_id")
        .join(dim_product, "product_id")
        .groupBy("year", "month", "product_id", "product_name")
        .agg(
            *_sum_columns("order_count", "total_amount", *status_aggs),
            F.sum(F.col("units") * F.col("unit_price")).alias("list_amount"),
            (F.sum("cancellations") / F.sum("order_count")).alias("cancel_rate"),
        )
    )


def daily_trend(facts: DataFrame) -> DataFrame:
    """Return gap-filled daily sales with trailing 7-day and month-to-date totals.

    The windows run over one row per calendar day, from the first order date to the last.
    """
    day = F.col("order_date")
    measures = ("order_count", "total_amount")
    next_order_date = F.lead(day).over(Window.orderBy(day))
    date_range = F.sequence(day, F.coalesce(F.date_sub(next_order_date, 1), day))
    daily_df = facts.groupBy(day).agg(_order_count(), _total_amount())
    gap_filled_df = (
        daily_df.withColumn("until_next", date_range)
        .select(*measures, F.posexplode("until_next").alias("gap", "order_date"))
        .select(
            day,
            *(
                F.when(F.col("gap") == 0, F.col(m)).otherwise(0).alias(m)
                for m in measures
            ),
        )
    )
    trailing_window = Window.orderBy(day).rowsBetween(
        1 - _TRAILING_DAYS, Window.currentRow
    )
    month_to_date_window = Window.partitionBy(F.trunc(day, "month")).orderBy(day)
    return gap_filled_df.withColumns(
        {
            "trailing_7_day_amount": F.sum("total_amount").over(trailing_window),
            "month_to_date_amount": F.sum("total_amount").over(month_to_date_window),
        }
    )


def order_details(
    facts: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Enrich facts with current names, list price and period. Unmatched lookups yield nulls."""
    products_df = dim_product.withColumnRenamed("unit_price", "list_price")
    dates_df = dim_date.withColumnRenamed("date_id", "order_date")
    enriched_df = (
        facts.transform(lookup, dim_customer, "customer_id")
        .transform(lookup, products_df, "product_id")
        .transform(lookup, dates_df, "order_date")
    )
    attributes = [
        "customer_name",
        "product_name",
        "list_price",
        "year",
        "quarter",
        "month",
    ]
    return enriched_df.select(*FACT_ORDERS.columns, *attributes)


def _date_id() -> Column:
    return F.col("order_date").alias("date_id")


def _order_count() -> Column:
    return F.count("*").alias("order_count")


def _total_amount() -> Column:
    return F.sum("amount").alias("total_amount")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
