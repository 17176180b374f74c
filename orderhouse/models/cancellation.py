"""Predict the probability that an order is cancelled.

The log-odds are a baseline for the order's *basket* (product and quantity bucket) plus a customer
effect. Both are shrunk towards a prior where data is sparse, and both are plain aggregates, so
fitting takes two passes over the facts regardless of the number of customers.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.orders import has_status
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize

_BANDS_PER_DOUBLING = 3
# Pseudo-count that smooths each basket's rate towards the overall rate.
_BASKET_PRIOR_ORDERS = 5
# Prior precision (1 / variance) of the customer effects, on the log-odds scale.
_CUSTOMER_PRIOR_PRECISION = 4


def cancellation_label() -> Column:
    """Return 1 for a cancelled order, 0 for a completed order, and null otherwise."""
    return F.when(has_status("cancelled"), 1).when(has_status("completed"), 0)


@dataclass(frozen=True)
class CancellationModel:
    """A fitted model, backed by two materialized tables for reuse across incremental batches."""

    overall_rate: float
    baskets: DataFrame
    customers: DataFrame

    @classmethod
    def fit(cls, facts: DataFrame) -> "CancellationModel":
        """Fit on completed and cancelled orders. If there are none, every prediction is 0.5."""
        labelled = facts.withColumn("label", cancellation_label()).filter(
            F.isnotnull("label")
        )
        counts = labelled.groupBy(_basket_key()).agg(
            F.count("*").alias("orders"), F.sum("label").alias("cancelled")
        )
        counts = materialize(counts, "basket-counts")
        order_count, cancelled_count = counts.agg(
            F.sum("orders"), F.sum("cancelled")
        ).first()
        overall_rate = ((cancelled_count or 0) + 0.5) / ((order_count or 0) + 1)
        smoothed_rate = (F.col("cancelled") + _BASKET_PRIOR_ORDERS * overall_rate) / (
            F.col("orders") + _BASKET_PRIOR_ORDERS
        )
        baskets = counts.select("basket", smoothed_rate.alias("rate"))

        # One Newton step of a ridge-penalised logistic regression, for all customers at once.
        rate = F.col("rate")
        gradient = F.sum(F.col("label") - rate)
        fisher_information = F.sum(rate * (1 - rate))
        effect = gradient / (fisher_information + _CUSTOMER_PRIOR_PRECISION)
        with_rates = _with_basket_rate(labelled, baskets, overall_rate)
        customers = with_rates.groupBy("customer_id").agg(effect.alias("effect"))
        return cls(overall_rate, baskets, materialize(customers, "customer-effects"))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``cancel_probability`` to ``orders``. Order status is not used."""
        with_rates = _with_basket_rate(orders, self.baskets, self.overall_rate)
        log_odds = F.log(F.col("rate") / (1 - F.col("rate"))) + F.zeroifnull("effect")
        probability = (1 / (1 + F.exp(-log_odds))).alias("cancel_probability")
        return lookup(with_rates, self.customers, "customer_id").select(
            *orders.columns, probability
        )


def backtest_cancellations(facts: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on facts through ``cutoff_date`` and return predictions and labels for later ones."""
    is_holdout = F.col("order_date") > cutoff_date
    scored = CancellationModel.fit(facts.filter(~is_holdout)).score(
        facts.filter(is_holdout)
    )
    return scored.select(
        "order_id", cancellation_label().alias("label"), "cancel_probability"
    )


def _basket_key() -> Column:
    quantity_bucket = F.ceil(_BANDS_PER_DOUBLING * F.log2("quantity"))
    return F.concat_ws(" x", "product_id", quantity_bucket.cast("string")).alias(
        "basket"
    )


def _with_basket_rate(
    orders: DataFrame, baskets: DataFrame, overall_rate: float
) -> DataFrame:
    return lookup(orders.select("*", _basket_key()), baskets, "basket").fillna(
        overall_rate, ["rate"]
    )
