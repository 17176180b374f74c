"""Sketch-based approximate reports: one pass over the facts, with a bounded shuffle size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.orders import order_month
from orderhouse.functions.sketches import distinct_sketch

_PERCENTILES = (50, 90, 99)
_RANK_ACCURACY = 10_000


def estimate_monthly_customers(facts: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts.

    The cumulative count merges the monthly sketches, so its window holds one row per month.
    """
    monthly_df = facts.groupBy(*order_month()).agg(
        F.count("*").alias("order_count"),
        distinct_sketch(F.xxhash64("customer_id")).alias("buyers"),
    )
    cumulative_sketch = F.hll_union_agg("buyers").over(Window.orderBy("year", "month"))
    return monthly_df.select(
        "year",
        "month",
        "order_count",
        F.hll_sketch_estimate("buyers").alias("approx_customers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_customers_to_date"),
    )


def amount_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order amounts per product and year, within 0.01% rank error."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    summary = facts.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("amount", quantiles, _RANK_ACCURACY).alias("amounts"),
    )
    amount_cols = [
        F.col("amounts")[i].alias(f"p{p}_amount") for i, p in enumerate(_PERCENTILES)
    ]
    return summary.select("product_id", "year", "order_count", *amount_cols)
