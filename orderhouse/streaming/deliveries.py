"""Streaming ingestion of order files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderhouse.functions.orders import has_status
from orderhouse.operators.merge import latest_per_key
from orderhouse.plans.intake import take_in
from orderhouse.plans.loads import store_orders
from orderhouse.plans.totals import MONTHLY_TOTALS, apply_deltas_to_totals
from orderhouse.plans.warehouse import Warehouse
from orderhouse.quality.increments import (
    validate_increments,
    exclude_rejected_increments,
)
from orderhouse.quality.rows import STANDARD_RULES, RowRules
from orderhouse.reports.orders import sales_by_month
from orderhouse.runtime import materialize, run_concurrently
from orderhouse.schemas import (
    DATE,
    FAILURE_SCHEMA,
    INT,
    LONG,
    TEXT,
    TableSpec,
    schema_of,
)
from orderhouse.streaming.runner import start_stream

_DELIVERY_FILE_SCHEMA = """
    path string, modificationTime timestamp, length long, content binary, delivery_date date
"""

STREAM_REJECTS = "stream_rejected_rows"
VALID_ROWS = "valid_rows"
QUARANTINED_ROWS = "quarantined_rows"
REJECTED_DELIVERIES = TableSpec(
    "refused_deliveries",
    schema_of(FAILURE_SCHEMA, delivery_date=DATE, trigger=INT),
)
OUTCOME_COUNTS = TableSpec(
    "outcome_counts",
    schema_of(delivery_date=DATE, outcome=TEXT, row_count=LONG),
    key=("delivery_date", "outcome"),
)
COMPLETED_SALES = TableSpec("completed_sales", MONTHLY_TOTALS.schema)


def read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the ``path`` of each file in the ``delivery_date=yyyy-MM-dd`` folders of ``inbox``.

    Senders must move each folder in whole, oldest first. A trigger takes all new files, so a
    delivery is never split between two. Their content is left to the load's strict reader.
    """
    reader = spark.readStream.format("binaryFile").schema(_DELIVERY_FILE_SCHEMA)
    # By default, Spark silently skips files more than a week older than the newest file.
    return (
        reader.option("maxFileAge", "36500d")
        .load(landing_dir)
        .select("path", "delivery_date")
    )


def load_delivery_stream(
    deliveries: DataFrame,
    warehouse: Warehouse,
    rules: RowRules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Load deliveries into staging and the star schema as they arrive.

    The checkpoint tracks files rather than dates, so late orders are also loaded. Each delivery is
    validated separately; rejected ones are logged with their failures and the stream continues.
    """
    warehouse.create_tables()

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        groups = sorted(
            files_df.groupBy("delivery_date").agg(F.collect_list("path")).collect()
        )
        if not groups:
            return
        writer = warehouse.as_sole_writer()
        ingested = take_in(
            writer.spark, [list(map(_escape_glob, paths)) for _, paths in groups], rules
        )
        delivery_dates = F.lit([day.isoformat() for day, _ in groups]).cast(
            "array<date>"
        )

        def add_date(df: DataFrame) -> DataFrame:
            return df.withColumn("delivery_date", F.get(delivery_dates, "source")).drop(
                "source"
            )

        valid_df = add_date(ingested.valid)
        errors_df = validate_increments(valid_df, per=["delivery_date"]).unionByName(
            add_date(ingested.faults)
        )
        failures_df, _ = run_concurrently(
            writer.spark,
            lambda: materialize(
                errors_df.withColumn("trigger", F.lit(batch_id)), "failures"
            ),
            lambda: writer.append(
                STREAM_REJECTS, add_date(ingested.rejected), batch_id
            ),
        )
        writer.table(REJECTED_DELIVERIES).append(failures_df, batch_id)
        accepted_df = exclude_rejected_increments(
            valid_df, failures_df, "delivery_date"
        )
        store_orders(
            writer, latest_per_key(accepted_df, ["order_id"], ["delivery_date"])
        )

    return start_stream(deliveries, warehouse, "load_arrivals", load_batch, every)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def quarantine_rows(
    feed: DataFrame,
    warehouse: Warehouse,
    rules: RowRules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid and rejected rows to separate tables, and count the outcomes per delivery.

    A row's outcome is ``valid`` or the name of its first failing field.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with rules.screen(batch_df).cached() as validation:
            valid_df = validation.valid
            rejected_df = validation.rejected.withColumnRenamed(
                "error_column", "outcome"
            )
            outcomes = (
                valid_df.select("delivery_date", F.lit("valid").alias("outcome"))
                .unionByName(rejected_df.select("delivery_date", "outcome"))
                .withColumn("row_count", F.lit(1))
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.append(VALID_ROWS, valid_df, batch_id),
                lambda: warehouse.append(QUARANTINED_ROWS, rejected_df, batch_id),
                lambda: apply_deltas_to_totals(
                    warehouse.table(OUTCOME_COUNTS), outcomes, batch_id
                ),
            )

    return start_stream(feed, warehouse, "quarantine_rows", route_batch, every)


def maintain_completed_sales(
    orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly totals of completed sales. Spark's state store holds one row per month."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(COMPLETED_SALES).replace(batch_df, batch_id)

    monthly_df = sales_by_month(orders.filter(has_status("completed")))
    return start_stream(
        monthly_df, warehouse, "completed_sales", write_batch, every, "complete"
    )
