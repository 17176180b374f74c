"""Per-order tracking, in Spark's state store, of changes that can still affect results."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.orders import order_amount

# (update time in microseconds, change ID, status, amount). Tuples sort in event-time order.
Change = tuple[int, int, str | None, int]


def track_order_state(
    changes: DataFrame, prune_fn: Callable[[set[Change]], list[Change]]
) -> DataFrame:
    """Emit each incoming order's state ``before`` and ``after`` the micro-batch, in update mode.

    Args:
        prune_fn: Given a subset of an order's changes, returns those that could still affect the
            result, allowing for any other changes that may arrive. It runs on batches of thousands
            of rows before the shuffle, limiting skew and state growth for orders with many changes.
            It is serialized to the executors, so define it inside a function.
    """

    def prune_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            by_order = defaultdict(set)
            for order_id, *change in pdf.itertuples(index=False, name=None):
                by_order[order_id].add(tuple(change))
            rows = [
                (id_, *change)
                for id_, group in by_order.items()
                for change in prune_fn(group)
            ]
            yield pd.DataFrame(rows, columns=pdf.columns)

    events_df = changes.select(
        "order_id",
        F.unix_micros("updated_at").alias("made_at"),
        "change_id",
        "status",
        F.zeroifnull(order_amount()).alias("amount"),
    )
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
    entry = F.struct(
        F.current_timestamp().alias("arrived_at"),
        F.struct(*events_df.columns[1:]).alias("change"),
    )
    pruned_df = events_df.mapInPandas(prune_batches, events_df.schema).select(
        "order_id", entry.alias("entry")
    )
    state = F.col("known")
    previous_state = F.filter(
        state, lambda entry: entry.arrived_at != F.current_timestamp()
    )
    return (
        pruned_df.groupBy("order_id")
        .agg(F.collect_set("entry").alias("known"))
        .select(
            "order_id",
            previous_state.change.alias("before"),
            state.change.alias("after"),
        )
    )
