"""Table-level checks on typed data, for constraints that databases enforce but Parquet does not."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderhouse.operators.skew import lookup
from orderhouse.quality.increments import repeated_order_ids
from orderhouse.quality.rules import Refused, Rule, list_failures
from orderhouse.runtime import materialize, materialize_if_large
from orderhouse.schemas import ORDER_COLUMNS, ORDER_SCHEMA, PRODUCT_IDS, STATUSES

# A table-level rule: takes a table and returns its failures as rows of FAILURE_SCHEMA.
TableRule = Callable[[DataFrame], DataFrame]


def require_schema(df: DataFrame, expected_schema: StructType = ORDER_SCHEMA) -> None:
    """Raise :class:`Refused` listing any expected columns that are missing or of the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise Refused("; ".join(errors))


def column_rules(
    product_ids: Sequence[str] = PRODUCT_IDS, statuses: Sequence[str] = STATUSES
) -> list[Rule]:
    """Build null, range and domain checks for an order table. Nulls fail only ``not_null``."""
    value_checks = [
        ("quantity", "positive", F.col("quantity") > 0),
        ("unit_price", "positive", F.col("unit_price") > 0),
        ("product_id", "allowed", F.col("product_id").isin(list(product_ids))),
        ("status", "allowed", F.col("status").isin(list(statuses))),
    ]
    return [
        Rule(column, "not_null", F.isnotnull(column)) for column in ORDER_COLUMNS
    ] + [
        Rule(column, name, F.isnull(column) | condition)
        for column, name, condition in value_checks
    ]


def validate_table(
    orders: DataFrame,
    rules: Sequence[Rule] | None = None,
    table_rules: Sequence[TableRule] = (repeated_order_ids,),
) -> DataFrame:
    """Validate an order table's schema, then return all column and table rule failures."""
    require_schema(orders)
    column_failures = list_failures(orders, rules or column_rules(), keep=["order_id"])
    return reduce(
        DataFrame.unionByName, (rule(orders) for rule in table_rules), column_failures
    )


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row of exact counts showing whether ``key`` is a valid primary key."""
    row_count = F.col("count")
    has_id = F.isnotnull(key)
    counts = (
        df.groupBy(key)
        .count()
        .agg(
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(~has_id, row_count))).alias("null_ids"),
            F.count(key).alias("distinct_ids"),
            F.count_if(has_id & (row_count > 1)).alias("repeated_ids"),
        )
    )
    return counts.withColumns(
        {
            "surplus_rows": F.col("row_count")
            - F.col("null_ids")
            - F.col("distinct_ids"),
            "can_add_key": (F.col("null_ids") == 0) & (F.col("repeated_ids") == 0),
        }
    )


def find_orphaned_facts(
    facts: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Return one row per fact and unmatched foreign key (customer, product or date)."""
    dimension_keys = {
        "dim_customer": dim_customer.select("customer_id"),
        "dim_product": dim_product.select("product_id"),
        "dim_date": dim_date.select(F.col("date_id").alias("order_date")),
    }
    flagged_df = facts.select("order_id", "customer_id", "product_id", "order_date")
    rules = []
    for dimension, keys in dimension_keys.items():
        (join_key,) = keys.columns
        flagged_df = lookup(
            flagged_df, keys.withColumn(f"in_{dimension}", F.lit(True)), join_key
        )
        rules.append(Rule(join_key, dimension, F.col(f"in_{dimension}")))
    return list_failures(flagged_df, rules, keep=["order_id"]).select(
        "order_id",
        F.col("check_name").alias("dimension_name"),
        F.col("failure_case").alias("missing_key"),
    )


def deduplicate_and_flag_conflicts(orders: DataFrame) -> DataFrame:
    """Deduplicate rows, count their ``copies``, and flag those sharing an ID as ``conflicting``."""
    distinct_df = orders.groupBy(*ORDER_COLUMNS).agg(F.count("*").alias("copies"))
    distinct_df = materialize_if_large(distinct_df, "distinct-orders")
    conflicts = repeated_order_ids(distinct_df).select(
        "order_id", F.lit(True).alias("conflicting")
    )
    conflicts = materialize_if_large(conflicts, "conflicting-orders")
    return lookup(distinct_df, conflicts, "order_id").fillna(False, ["conflicting"])


def find_conflicting_products(orders: DataFrame) -> DataFrame:
    """Return all (name, price) variants of products that have more than one in ``orders``."""
    variants = orders.groupBy("product_id", "product_name", "unit_price").agg(
        F.count("*").alias("order_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    variants = materialize(variants, "product-variants")
    counts = variants.groupBy("product_id").agg(F.count("*").alias("variant_count"))
    return lookup(
        variants, counts.filter(F.col("variant_count") > 1), "product_id", "inner"
    )
