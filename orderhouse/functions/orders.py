"""Expressions over the nine typed order columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.schemas import ORDER_COLUMNS


def order_amount() -> Column:
    """Return quantity times unit price, casting to bigint first to avoid overflow."""
    return F.col("quantity").cast("bigint") * F.col("unit_price")


def order_month(order_date: Column | str = "order_date") -> list[Column]:
    """Extract the calendar ``year`` and ``month`` from the order date."""
    return [F.year(order_date).alias("year"), F.month(order_date).alias("month")]


def has_status(status: str) -> Column:
    """True where the status equals ``status`` (case- and whitespace-sensitive)."""
    return F.col("status") == status


def is_complete() -> Column:
    """True where none of the nine order columns is null, as the star schema requires."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in ORDER_COLUMNS))
