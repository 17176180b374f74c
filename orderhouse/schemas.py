"""Schemas, allowed values and keys for the order feed and the warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by the named ``columns``."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# One row per order, with one product per order. Monetary values are in whole yen.
ORDER_SCHEMA = schema_of(
    order_id=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    quantity=INT,
    unit_price=INT,
    order_date=DATE,
    status=TEXT,
)
ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)
RAW_ORDER_SCHEMA = schema_of(**dict.fromkeys(ORDER_COLUMNS, TEXT))

# Product IDs and statuses that a load accepts by default.
PRODUCT_IDS = ("P001", "P002", "P003", "P004", "P005")
STATUSES = ("completed", "pending", "cancelled")

# Maximum length, in code points, of each string column in the staging table.
TEXT_WIDTHS = {
    "order_id": 20,
    "customer_id": 10,
    "customer_name": 100,
    "product_id": 10,
    "product_name": 100,
    "status": 20,
}


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table.

    Attributes:
        name: The table's directory name within its warehouse.
        schema: The columns exposed to readers.
        key: The primary key columns. A table without a key is append-only.
        lineage: Extra columns that track a row's origin. They are optional on write and
            returned to readers on request.
        partition_by: The columns used to partition the table on disk.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    lineage: StructType = schema_of()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def is_bucketed(self) -> bool:
        """Whether the table grows with business volume and is bucketed to avoid shuffles on read."""
        return self.key in (("order_id",), ("customer_id",), ("change_id",))

    @property
    def stored_schema(self) -> StructType:
        return schema_of(self.schema, self.lineage)


# Identifies the order that supplied a customer's or product's current attributes.
SOURCE_ORDER = schema_of(source_date=DATE, source_order_id=TEXT)

STAGED_ORDERS = TableSpec(
    "staged_orders",
    ORDER_SCHEMA,
    key=("order_id",),
    lineage=schema_of(updated_at=TIMESTAMP),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    schema_of(customer_id=TEXT, customer_name=TEXT),
    key=("customer_id",),
    lineage=SOURCE_ORDER,
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    schema_of(product_id=TEXT, product_name=TEXT, unit_price=INT),
    key=("product_id",),
    lineage=SOURCE_ORDER,
)
DIM_DATE = TableSpec(
    "dim_date",
    schema_of(date_id=DATE, year=INT, quarter=INT, month=INT, day=INT),
    key=("date_id",),
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        order_date=DATE,
        quantity=INT,
        unit_price=INT,
        amount=LONG,
        status=TEXT,
    ),
    key=("order_id",),
)
JOB_WATERMARKS = TableSpec(
    "job_watermarks",
    schema_of(job_name=TEXT, last_loaded_at=DATE),
    key=("job_name",),
)
JOB_CURSORS = TableSpec(
    "job_cursors",
    schema_of(job_name=TEXT, last_updated_at=TIMESTAMP),
    key=("job_name",),
)

# Pending feed deliveries, split into fields but not yet cast to their types.
FEED_SCHEMA = schema_of(schema_of(line_id=LONG, delivery_date=DATE), RAW_ORDER_SCHEMA)
ARRIVAL_ORDER = ("delivery_date", "line_id")
# The order system's change log. Each row holds the full state of an order after a change.
CHANGE_SCHEMA = schema_of(schema_of(change_id=LONG, updated_at=TIMESTAMP), ORDER_SCHEMA)
CHANGE_ORDER = ("updated_at", "change_id")
# Unparsed CSV records. Newer files have higher IDs, and record 1 is a file's header.
RECORD_SCHEMA = schema_of(file_id=LONG, record_no=LONG, record_text=TEXT)
# One row per failed check per order, with the offending value as a string.
FAILURE_SCHEMA = schema_of(
    order_id=TEXT, column_name=TEXT, check_name=TEXT, failure_case=TEXT
)

REJECTED_CHANGES = TableSpec(
    "rejected_changes",
    schema_of(
        schema_of(change_id=LONG, updated_at=TIMESTAMP),
        RAW_ORDER_SCHEMA,
        error_column=TEXT,
        error_kind=TEXT,
        error_value=TEXT,
        error_count=INT,
    ),
    key=("change_id",),
)
