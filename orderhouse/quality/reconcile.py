"""Reconciliation of orders across source files, staging and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.logic import is_false_or_null
from orderhouse.functions.orders import order_amount, order_month
from orderhouse.operators.skew import lookup
from orderhouse.schemas import FACT_ORDERS


def reconcile_staging_with_facts(staging: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per order that is missing from either table or differs between them."""
    value_cols = [name for name in FACT_ORDERS.columns if name != "order_id"]
    staged, fact = F.col("staged"), F.col("fact")
    joined_df = (
        staging.withColumn("amount", order_amount())
        .select("order_id", F.struct(*value_cols).alias("staged"))
        .join(
            facts.select("order_id", F.struct(*value_cols).alias("fact")),
            "order_id",
            "full",
        )
    )
    mismatch_kind = F.when(fact.isNull(), "staging_only").when(
        staged.isNull(), "fact_only"
    )
    differing_cols = [
        F.when(~staged[name].eqNullSafe(fact[name]), name) for name in value_cols
    ]
    return joined_df.filter(~staged.eqNullSafe(fact)).select(
        "order_id",
        mismatch_kind.otherwise("different").alias("kind"),
        F.when(mismatch_kind.isNull(), F.concat_ws(",", *differing_cols)).alias(
            "differing_columns"
        ),
        staged["amount"].alias("staging_amount"),
        fact["amount"].alias("fact_amount"),
    )


def reconcile_file_with_facts(orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Count a file's orders per month that match, differ from or are missing from the facts."""
    target_df = facts.select(
        "order_id", F.struct("order_date", "status", "amount").alias("fact")
    )
    source_df = orders.select(
        "order_id", "order_date", "status", order_amount().alias("amount")
    )
    joined_df = lookup(source_df, target_df, "order_id")

    is_missing = F.isnull("fact")
    is_match = (
        (F.col("fact.order_date") == F.col("order_date"))
        & (F.col("fact.status") == F.col("status"))
        & (F.col("fact.amount") == F.col("amount"))
    )
    return joined_df.groupBy(*order_month()).agg(
        F.count_if(is_match).alias("matched_rows"),
        F.count_if(~is_missing & is_false_or_null(is_match)).alias("differing_rows"),
        F.count_if(is_missing).alias("missing_rows"),
        F.zeroifnull(F.sum(F.when(is_missing, F.col("amount")))).alias(
            "missing_amount"
        ),
    )
