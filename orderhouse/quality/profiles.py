"""Single-pass profiles of raw deliveries, for detecting bad data before it is loaded."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderhouse.functions.cells import is_non_empty, parse_cell, parse_date, parse_text
from orderhouse.functions.sketches import distinct_sketch, frequent_items
from orderhouse.schemas import ORDER_SCHEMA


def count_type_errors(feed: DataFrame) -> DataFrame:
    """Count missing values and non-empty unparseable values per delivery and column."""

    def build_metrics(col: Column, data_type: DataType) -> list[Column]:
        is_unparseable = is_non_empty(col) & parse_cell(col, data_type).isNull()
        return [
            F.count("*").alias("row_count"),
            F.count_if(~is_non_empty(col)).alias("missing_count"),
            F.count_if(is_unparseable).alias("unreadable_count"),
        ]

    return _aggregate_by_delivery_and_column(feed, build_metrics)


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute non-empty count, max length and approximate cardinality per delivery and column."""

    def build_metrics(col: Column, _: DataType) -> list[Column]:
        text = parse_text(col)
        return [
            F.count(text).alias("filled_count"),
            F.max(F.char_length(text)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(text)).alias("approx_distinct"),
        ]

    return _aggregate_by_delivery_and_column(feed, build_metrics)


def _aggregate_by_delivery_and_column(
    feed: DataFrame, build_metrics: Callable[[Column, DataType], list[Column]]
) -> DataFrame:
    """Aggregate all columns per delivery in wide format, then unpivot the much smaller result."""
    column_metrics = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            *build_metrics(F.col(f.name), f.dataType)
        )
        for f in ORDER_SCHEMA
    ]
    wide_df = feed.groupBy("delivery_date").agg(
        F.array(*column_metrics).alias("columns")
    )
    return wide_df.select("delivery_date", F.inline("columns"))


def find_heavy_hitter_customers(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Estimate which customers account for at least ``share`` of the rows with a customer ID.

    Customers below ``share / 2`` are never reported, and the estimation error is less than
    ``share / 10``. Only sketches are shuffled, not individual customer rows.
    """
    candidates = frequent_items(
        F.col("customer_id"), min_share=share / 2, error=share / 10
    )
    summary = feed.filter(is_non_empty(F.col("customer_id"))).agg(
        candidates.alias("tracked"), F.count("*").alias("total_rows")
    )
    estimates = summary.select(
        F.inline("tracked").alias("customer_id", "approx_rows"), "total_rows"
    )
    return estimates.filter(F.col("approx_rows") >= 0.75 * share * F.col("total_rows"))


def profile_arrival_lag(feed: DataFrame) -> DataFrame:
    """Compute arrival lag in days and count future-dated and backdated orders per delivery.

    ``future_rows`` would advance the watermark and block later loads; ``back_dated_rows`` are dated
    on or before the previous delivery. The median is exact (the lower of the two middle values).
    It is computed from a histogram of lags, so each window holds at most one row per calendar day.
    """
    lag, row_count = F.col("lag"), F.col("rows")
    lag_days = F.datediff("delivery_date", parse_date(F.col("order_date")))
    histogram = (
        feed.select("delivery_date", lag_days.alias("lag"))
        .groupBy("delivery_date", "lag")
        .agg(F.count("lag").alias("rows"))
    )
    previous_date = F.lag("delivery_date").over(Window.orderBy("delivery_date"))
    delivery_gaps = (
        feed.select("delivery_date")
        .distinct()
        .withColumn("days_since_previous", F.datediff("delivery_date", previous_date))
    )

    window = Window.partitionBy("delivery_date")
    reaches_median = 2 * F.sum(row_count).over(window.orderBy(lag)) >= F.sum(
        row_count
    ).over(window)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        histogram.withColumn("past_middle", reaches_median)
        .join(delivery_gaps, "delivery_date")
        .groupBy("delivery_date")
        .agg(
            F.sum(row_count).alias("dated_rows"),
            count_rows_where(lag < 0).alias("future_rows"),
            count_rows_where(lag >= F.col("days_since_previous")).alias(
                "back_dated_rows"
            ),
            F.min(F.when(F.col("past_middle"), lag)).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
