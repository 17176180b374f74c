"""Predefined snapshot queries that read and write CSV files and databases."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from orderhouse.plans.warehouse import Warehouse
from orderhouse.runtime import new_scratch_path
from orderhouse.schemas import (
    DIM_PRODUCT,
    FACT_ORDERS,
    JOB_WATERMARKS,
    ORDER_COLUMNS,
    STAGED_ORDERS,
)
from orderhouse.sources import csv_files, csv_records
from orderhouse.sources.archive import archive_by_month, control_totals
from orderhouse.sources.csv_blocks import read_records
from orderhouse.sources.snapshot import CUTOFF_DATE, export_as_csv, read_table

logger = logging.getLogger(__name__)

_DAILY_TOTALS_SQL = """
    SELECT CAST(order_date AS DATE) AS order_date,
           COUNT(*) AS row_count,
           SUM(CAST(quantity AS BIGINT)) AS total_quantity,
           SUM(CAST(quantity AS BIGINT) * CAST(unit_price AS BIGINT)) AS total_amount
    FROM {files}
    WHERE order_date > :since
    GROUP BY 1
"""
_RECENT_FACTS_WITH_PRODUCT_SQL = f"""
    SELECT f.*, p."product_name"
    FROM fact_orders f JOIN dim_product p ON {{same_product}}
    WHERE f."order_date" > CAST('{CUTOFF_DATE}' AS DATE)
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV files into typed rows, mapping columns by each file's header."""
    return _parse_typed_orders(read_table(spark, data_dir, "csv_records"))


def csv_scan_in_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported CSV files with the block reader used for large multiline files."""
    records = read_records(spark, export_as_csv(spark, data_dir, "order_export"))
    return _parse_typed_orders(records).select(*ORDER_COLUMNS)


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records that cannot be parsed into their file's columns."""
    parsed_df = csv_records.parse_records(read_table(spark, data_dir, "csv_records"))
    return csv_records.malformed_records(parsed_df).drop("record_text")


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header against the nine order columns."""
    return csv_records.check_headers(read_table(spark, data_dir, "csv_records"))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported CSV files with the declared schema and filter to recent orders."""
    location = export_as_csv(spark, data_dir, "order_export")
    return csv_files.read_typed_orders(spark, location, since=CUTOFF_DATE)


def csv_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent daily totals with SQL directly on CSV files, using schema inference."""
    location = export_as_csv(spark, data_dir, "order_export")
    return csv_files.query_files(spark, _DAILY_TOTALS_SQL, location, since=CUTOFF_DATE)


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staging in the feed's format, read the files back, and return each order's record."""
    exported_df = csv_files.read_typed_orders(
        spark, export_as_csv(spark, data_dir, "staged_orders")
    )
    record_text = csv_files.format_csv_record(ORDER_COLUMNS).alias("record_text")
    # Staged order IDs are never null, so a null read from CSV was originally an empty string.
    return exported_df.select("order_id", record_text).fillna("", ["order_id"])


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exported CSV files to Parquet partitioned by month and return control totals."""
    orders = csv_files.read_typed_orders(
        spark, export_as_csv(spark, data_dir, "order_export")
    )
    return control_totals(archive_by_month(orders, new_scratch_path(spark, "archive")))


def _parse_typed_orders(records: DataFrame) -> DataFrame:
    return csv_files.parse_orders(
        csv_records.raw_orders(csv_records.parse_records(records))
    )
