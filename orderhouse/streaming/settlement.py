"""Following pending orders until they are completed or cancelled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderhouse.plans.warehouse import Warehouse
from orderhouse.schemas import STATUSES, TEXT, TIMESTAMP, TableSpec, schema_of
from orderhouse.streaming.memory import Change, track_order_state
from orderhouse.streaming.runner import start_stream

SETTLEMENTS = TableSpec(
    "settlements",
    schema_of(
        order_id=TEXT, pending_at=TIMESTAMP, settled_status=TEXT, settled_at=TIMESTAMP
    ),
    key=("order_id",),
)


def track_settlements(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep in ``SETTLEMENTS`` each order's first pending change and the first closing one after it.

    A late pending change can move an order's start back past closing changes that did not count
    before, so those are remembered too. Nothing after the settlement can ever count.
    """

    def up_to_settlement(known: set[Change]) -> list[Change]:
        kept, is_pending = [], False
        for change in sorted(known):
            closes = change[2] != "pending"
            if closes or not is_pending:
                kept.append(change)
            if closes and is_pending:
                break
            is_pending = is_pending or not closes
        return kept

    def store(settlements: DataFrame, trigger: int) -> None:
        warehouse.table(SETTLEMENTS).upsert(settlements, trigger)

    orders = track_order_state(
        changes.filter(F.col("status").isin(*STATUSES)), up_to_settlement
    )
    first_pending = F.array_min(
        F.filter("after", lambda change: change.status == "pending")
    )
    pending = F.col("pending")
    settled = F.array_min(
        F.filter("after", lambda c: (c.status != "pending") & (c > pending))
    )
    started = orders.withColumn("pending", first_pending).filter(pending.isNotNull())
    settlements = started.select(
        "order_id",
        F.timestamp_micros(pending.made_at).alias("pending_at"),
        settled.status.alias("settled_status"),
        F.timestamp_micros(settled.made_at).alias("settled_at"),
    )
    return start_stream(settlements, warehouse, "settlements", store, every, "update")
