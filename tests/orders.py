"""Builders for small order datasets. All names and orders are synthetic."""

import csv
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from orderhouse.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderhouse.sources.snapshot import STORED_TABLES


def march_date(day):
    return date(2024, 3, day)


def timestamp_at(minutes):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_order(number=1, day=15, **overrides):
    """Return a valid typed order as a dict, with any ``overrides`` applied."""
    return {
        "order_id": f"ORD-{number:06d}",
        "customer_id": "C-0001",
        "customer_name": "架空 花子",
        "product_id": "P001",
        "product_name": "Kettle",
        "quantity": 2,
        "unit_price": 500,
        "order_date": march_date(day),
        "status": "completed",
        **overrides,
    }


def to_raw_order(order):
    """Return the order with all non-null values converted to strings."""
    return {
        name: None if value is None else str(value) for name, value in order.items()
    }


def change(change_id, minutes, number=1, **overrides):
    return make_order(
        number, change_id=change_id, updated_at=timestamp_at(minutes), **overrides
    )


def make_df(spark, rows, schema=ORDER_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_delivery(path, orders, columns=ORDER_COLUMNS):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(orders)
    return str(path)


def corrupt_file(path, original, replacement):
    """Corrupt a file by replacing the first occurrence of ``original`` with ``replacement``."""
    file = Path(path)
    file.write_bytes(
        file.read_bytes().replace(original.encode(), replacement.encode(), 1)
    )
    return path


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=repr)


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def collect_warehouse_tables(warehouse):
    """Collect all rows of the staging, star schema and watermark tables, keyed by table name."""
    return {
        spec.name: collect_rows(warehouse.table(spec).read()) for spec in STORED_TABLES
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
