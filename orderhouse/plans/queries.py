"""Predefined queries that run the load plans on a snapshot, each in an isolated warehouse."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderhouse import schemas
from orderhouse.functions.orders import is_complete
from orderhouse.functions.times import date_literal
from orderhouse.operators.merge import with_upsert_actions
from orderhouse.plans import history
from orderhouse.plans.restart_drill import load_with_injected_failures
from orderhouse.plans.totals import refresh_monthly_totals
from orderhouse.plans.warehouse import Warehouse
from orderhouse.quality.rows import STANDARD_RULES
from orderhouse.reports.star import order_details
from orderhouse.schemas import DATE, LONG, ORDER_COLUMNS, TEXT, schema_of
from orderhouse.sources.snapshot import (
    CUTOFF_DATE,
    export_as_csv,
    export_deliveries,
    read_table,
)
from orderhouse.sources.tables import StoredTable

_ALL_PRODUCT_IDS = tuple(f"P{number:03d}" for number in range(1, 11))
_ROWS_AFFECTED_SCHEMA = schema_of(
    table_name=TEXT, inserted_rows=LONG, updated_rows=LONG, total_rows=LONG
)


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail and restart the load after each write step, and return the final customer dimension."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    load_with_injected_failures(spark, warehouse.root, _delivery_paths(spark, data_dir))
    return warehouse.dim_customer.read()


def customer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of customer names."""
    return _publish_history(
        spark, data_dir, "customer_name_history", history.name_history
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of product names and prices, with sales totals."""
    return _publish_history(
        spark, data_dir, "product_price_history", history.price_history
    )


def _delivery_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """Export the feed's deliveries as CSV and return their directories, oldest first."""
    return [
        delivery.path for delivery in export_deliveries(spark, data_dir).subfolders()
    ]


def _read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return STANDARD_RULES.screen(read_table(spark, data_dir, "order_feed")).valid


def _copy_with_staging(
    spark: SparkSession, data_dir: str, spec: schemas.TableSpec
) -> tuple[StoredTable, StoredTable]:
    warehouse = Warehouse.working_copy(spark, data_dir, spec, schemas.STAGED_ORDERS)
    return warehouse.table(spec), warehouse.staging


def _read_order_details(warehouse: Warehouse) -> DataFrame:
    tables = (
        warehouse.facts,
        warehouse.dim_customer,
        warehouse.dim_product,
        warehouse.dim_date,
    )
    return order_details(*(table.read() for table in tables))


def _read_with_upsert_actions(table: StoredTable, version: int) -> DataFrame:
    """Read the current table, labelling each row with its upsert action since ``version``."""
    changes = table.changes_since(version)
    return with_upsert_actions(
        table.read(), table.read(version=version), changes, table.spec.key
    )


def _run_metrics_by_delivery(
    spark: SparkSession, runs: list[dict], schema: StructType
) -> DataFrame:
    """Build a DataFrame of run metrics, parsing the delivery date from each ``location``."""
    metrics = spark.createDataFrame(runs, schema_of(schema_of(location=TEXT), schema))
    delivery_date = (
        F.substring_index("location", "=", -1).cast(DATE).alias("delivery_date")
    )
    return metrics.select(delivery_date, *schema.names)


def _publish_history(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    orders = read_table(spark, data_dir, "staged_orders").filter(is_complete())
    return Warehouse.scratch(spark).publish(name, build(orders))
