"""Access to snapshots: directories of raw inputs and stored tables, each as ``NAME.parquet``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderhouse import schemas
from orderhouse.folders import Folder
from orderhouse.runtime import new_scratch_path
from orderhouse.sources.csv_files import write_csv

# Cutoff between historical and recent orders in the predefined queries.
CUTOFF_DATE = date(2023, 1, 1)

STORED_TABLES = (
    schemas.STAGED_ORDERS,
    schemas.DIM_CUSTOMER,
    schemas.DIM_PRODUCT,
    schemas.DIM_DATE,
    schemas.FACT_ORDERS,
    schemas.JOB_WATERMARKS,
)
TABLE_SCHEMAS = {
    "order_feed": schemas.FEED_SCHEMA,
    "csv_records": schemas.RECORD_SCHEMA,
    "order_export": schemas.ORDER_SCHEMA,
    "order_changes": schemas.CHANGE_SCHEMA,
    **{spec.name: spec.schema for spec in STORED_TABLES},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the snapshot in ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def export_as_csv(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export a table to a scratch directory in the upstream CSV format."""
    location = new_scratch_path(spark, name)
    write_csv(read_table(spark, data_dir, name), location)
    return location


def export_deliveries(spark: SparkSession, data_dir: str) -> Folder:
    """Write the feed to scratch space as CSV, in one ``delivery_date=...`` folder per delivery."""
    location = new_scratch_path(spark, "deliveries")
    write_csv(
        read_table(spark, data_dir, "order_feed"),
        location,
        partition_by=["delivery_date"],
    )
    return Folder(spark.sparkContext, location)
