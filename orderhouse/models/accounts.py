"""Entity resolution: find merge candidates among accounts that likely belong to one customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.cells import is_non_empty
from orderhouse.operators.components import connected_components
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize_if_large


def linked_accounts(changes: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by reassigned orders.

    Returns every account with its ``group_id`` (the group's minimum id) and ``group_size``.
    """
    owners = changes.filter(is_non_empty(F.col("customer_id"))).select(
        "order_id", "customer_id"
    )
    # Link each owner to the order's minimum customer id to avoid generating all pairs.
    reassigned = (
        owners.groupBy("order_id")
        .agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("greatest"))
        .filter(F.col("a") != F.col("greatest"))
        .select("order_id", "a")
    )
    reassigned = materialize_if_large(reassigned, "reassigned-orders")
    edges = lookup(owners, reassigned, "order_id", "inner")
    components = connected_components(
        edges.select("a", F.col("customer_id").alias("b"))
    )

    groups = components.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked = lookup(components, groups, "root").withColumnRenamed("node", "customer_id")
    return (
        owners.select("customer_id")
        .distinct()
        .join(linked, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
