"""A Parquet archive of orders, partitioned by year and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.orders import order_amount, order_month
from orderhouse.schemas import INT, ORDER_COLUMNS, ORDER_SCHEMA, TableSpec, schema_of
from orderhouse.sources.tables import StoredTable

ORDERS_BY_MONTH = TableSpec(
    "orders_by_month",
    schema_of(ORDER_SCHEMA, year=INT, month=INT),
    partition_by=("year", "month"),
)


def archive_by_month(orders_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the archive at ``path`` with ``orders_df`` and read it back.

    Rebalancing writes a small partition as one file and spreads a large one across many tasks.
    """
    archive = StoredTable(orders_df.sparkSession, path, ORDERS_BY_MONTH)
    output_df = orders_df.select(*ORDER_COLUMNS, *order_month())
    archive.replace(output_df.hint("rebalance", *ORDERS_BY_MONTH.partition_by))
    return archive.read()


def control_totals(archive_df: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling the archive with the source system."""
    return archive_df.groupBy("year", "month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum(order_amount()).alias("total_amount"),
    )
