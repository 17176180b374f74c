"""Streaming jobs for the change log, which contains duplicate and out-of-order rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderhouse.functions.orders import has_status
from orderhouse.functions.times import utc_hour
from orderhouse.operators.skew import lookup
from orderhouse.plans.change_log import latest_changes, set_changes_aside
from orderhouse.plans.totals import apply_deltas_to_totals, sum_by_key
from orderhouse.plans.warehouse import Warehouse
from orderhouse.quality.rows import STANDARD_RULES, RowRules
from orderhouse.runtime import materialize, run_concurrently
from orderhouse.schemas import LONG, ORDER_SCHEMA, TEXT, TIMESTAMP, TableSpec, schema_of
from orderhouse.streaming.memory import track_order_state
from orderhouse.streaming.runner import start_stream

CURRENT_ORDERS = TableSpec(
    "current_orders",
    schema_of(ORDER_SCHEMA, updated_at=TIMESTAMP, change_id=LONG),
    key=("order_id",),
)
STATUS_TOTALS = TableSpec(
    "status_totals",
    schema_of(status=TEXT, order_count=LONG, total_amount=LONG),
    key=("status",),
)
HOURLY_COUNTS = TableSpec(
    "hourly_counts",
    schema_of(
        hour_start=TIMESTAMP,
        change_count=LONG,
        completed_count=LONG,
        cancelled_count=LONG,
    ),
    key=("hour_start",),
)
ENRICHED_CHANGES = TableSpec(
    "enriched_changes",
    schema_of(
        change_id=LONG,
        order_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        stored_customer_name=TEXT,
        stored_product_name=TEXT,
        price_difference=LONG,
    ),
    key=("change_id",),
)


def keep_current_orders(
    changes: DataFrame,
    warehouse: Warehouse,
    rules: RowRules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each order's latest valid change into ``CURRENT_ORDERS`` and quarantine invalid ones.

    The state store holds the latest change, so late data cannot overwrite newer data and each
    micro-batch is written without reading the table.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df, "arrivals")
        orders_df, rejected_df = (
            df.filter(F.isnotnull(c)).select(f"{c}.*") for c in df.columns
        )
        run_concurrently(
            warehouse.spark,
            lambda: set_changes_aside(warehouse, rejected_df),
            lambda: warehouse.table(CURRENT_ORDERS).upsert(orders_df, batch_id),
        )

    validation = rules.screen(changes)
    latest_df = latest_changes(validation.valid).select(F.struct("*").alias("latest"))
    invalid_df = validation.rejected.select(F.struct("*").alias("rejected"))
    combined_df = latest_df.unionByName(invalid_df, allowMissingColumns=True)
    return start_stream(
        combined_df, warehouse, "current_orders", write_batch, every, "update"
    )


def total_statuses(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``STATUS_TOTALS``, retracting each changed order from its previous status."""
    transitions_df = track_order_state(
        changes, lambda order_changes: [max(order_changes)]
    )
    addition = _status_totals_delta(F.array_max("after"), +1)
    retraction = _status_totals_delta(F.array_max("before"), -1)
    deltas_df = transitions_df.select(F.inline(F.array(addition, retraction)))
    return _maintain_totals(deltas_df, warehouse, STATUS_TOTALS, every)


def _status_totals_delta(state: Column, sign: int) -> Column:
    return F.struct(
        state["status"].alias("status"),
        F.when(state.isNotNull(), sign).otherwise(0).alias("order_count"),
        (sign * F.zeroifnull(state["amount"])).alias("total_amount"),
    )


def _maintain_totals(
    deltas_df: DataFrame, warehouse: Warehouse, spec: TableSpec, every: str | None
) -> StreamingQuery:
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Aggregate even if the batch was already applied: its state commits only on evaluation.
        net_deltas_df = materialize(sum_by_key(spec, batch_df), "differences")
        apply_deltas_to_totals(warehouse.table(spec), net_deltas_df, batch_id)

    return start_stream(deltas_df, warehouse, spec.name, apply_batch, every, "update")


def count_hourly_changes(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_COUNTS``, counting deduplicated changes by UTC hour of ``updated_at``."""
    deduped_df = changes.select("change_id", "updated_at", "status").dropDuplicates(
        ["change_id"]
    )
    return _maintain_totals(_hourly_deltas(deduped_df), warehouse, HOURLY_COUNTS, every)


def _hourly_deltas(changes: DataFrame) -> DataFrame:
    return changes.select(
        utc_hour("updated_at").alias("hour_start"),
        F.lit(1).alias("change_count"),
        F.when(has_status("completed"), 1).otherwise(0).alias("completed_count"),
        F.when(has_status("cancelled"), 1).otherwise(0).alias("cancelled_count"),
    )


def enrich_changes(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Join changes to the stored dimensions and upsert them into ``ENRICHED_CHANGES``.

    Names are null for unmatched customers and products. The table is keyed by ``change_id``, so
    a redelivered change never creates a duplicate, however late it arrives.
    """

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        customers = warehouse.dim_customer.read().toDF(
            "customer_id", "stored_customer_name"
        )
        products = warehouse.dim_product.read().toDF(
            "product_id", "stored_product_name", "listed"
        )
        enriched_df = (
            batch_df.select(
                "change_id", "order_id", "customer_id", "product_id", "unit_price"
            )
            .distinct()
            .transform(lookup, customers, "customer_id", count_keys_in=batch_df)
            .transform(lookup, products, "product_id", count_keys_in=batch_df)
            .withColumn(
                "price_difference", F.col("unit_price").cast(LONG) - F.col("listed")
            )
        )
        warehouse.table(ENRICHED_CHANGES).upsert(enriched_df, batch_id)

    return start_stream(changes, warehouse, "enriched_changes", enrich_batch, every)
