"""Order status history reports, built from the change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.orders import order_amount
from orderhouse.functions.times import utc_date
from orderhouse.operators.merge import latest_per_key
from orderhouse.operators.skew import find_hot_keys, shuffle_partitions
from orderhouse.schemas import CHANGE_ORDER

_MICROS_PER_SECOND = 1_000_000


def transition_summary(changes: DataFrame) -> DataFrame:
    """Compute transition counts and mean duration for each pair of statuses.

    A *run* is an order's consecutive changes with the same status. A transition lasts from the
    start of one run to the start of the next. Hot order IDs are split across tasks to handle skew.
    """
    events = changes.filter(F.isnotnull("status")).select(
        "order_id", *CHANGE_ORDER, "status"
    )
    hot_keys = find_hot_keys(events, "order_id")
    is_hot_key = F.col("order_id").isin(hot_keys)
    runs = _status_runs(events.filter(~is_hot_key), "order_id")
    if hot_keys:
        runs = runs.unionByName(_status_runs_by_time_slice(events.filter(is_hot_key)))

    transitions = runs.filter(F.col("next.status") != F.col("status")).select(
        "order_id",
        F.col("status").alias("from_status"),
        F.col("next.status").alias("to_status"),
        (F.unix_micros("next.updated_at") - F.unix_micros("updated_at")).alias(
            "micros"
        ),
    )
    order_totals = transitions.groupBy("order_id", "from_status", "to_status").agg(
        F.count("*").alias("moves"),
        (F.sum("micros") / _MICROS_PER_SECOND).alias("seconds"),
    )
    return order_totals.groupBy("from_status", "to_status").agg(
        F.sum("moves").alias("transition_count"),
        F.count("*").alias("order_count"),
        (F.sum("seconds") / F.sum("moves")).alias("mean_seconds"),
    )


def _status_runs(events: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the first event of each run per partition, with the ``next`` run's status and start.

    A duplicate row has the same status as the row before it, so no deduplication step is needed.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*CHANGE_ORDER)
    next_run = F.lead(F.struct("status", "updated_at")).over(window)
    return (
        events.withColumn(
            "continues", F.col("status").eqNullSafe(F.lag("status").over(window))
        )
        .filter("NOT continues")
        .select(*events.columns, next_run.alias("next"))
    )


def _status_runs_by_time_slice(events: DataFrame) -> DataFrame:
    """Compute :func:`_status_runs` for hot keys by range partitioning events into time slices.

    Each slice is one task. Only its first and last runs can cross a slice boundary, so only those
    are merged per order. When a run spans slices, its last segment carries the run's start time;
    earlier segments have a ``next`` with the same status, so they do not count as transitions.
    """
    num_slices = shuffle_partitions(events.sparkSession)
    sliced_df = events.distinct().repartitionByRange(
        num_slices, "order_id", *CHANGE_ORDER
    )
    runs = _status_runs(
        sliced_df.withColumn("slice", F.spark_partition_id()), "order_id", "slice"
    )

    slice_window = Window.partitionBy("order_id", "slice").orderBy(*CHANGE_ORDER)
    is_interior_run = ~F.col("opens_slice") & F.isnotnull("next")
    merge_window = Window.partitionBy("order_id", "inner_slice").orderBy(*CHANGE_ORDER)
    continues_run = F.col("opens_slice") & F.col("status").eqNullSafe(
        F.lag("status").over(merge_window)
    )
    run_start = F.last(
        F.when(~F.col("continues"), F.col("updated_at")), ignorenulls=True
    ).over(merge_window)
    next_run = F.coalesce(
        "next", F.lead(F.struct("status", "updated_at")).over(merge_window)
    )
    return (
        runs.withColumn("opens_slice", F.row_number().over(slice_window) == 1)
        .withColumn("inner_slice", F.when(is_interior_run, F.col("slice")))
        .withColumns({"continues": continues_run, "next": next_run})
        .withColumn("updated_at", run_start)
        .select(*events.columns, "next")
    )


def month_end_statuses(changes: DataFrame) -> DataFrame:
    """Compute order count and amount per status as of the end of each UTC month the log spans.

    An order's last change in a month is effective until the next month with a change. Identical
    intervals are aggregated before being exploded into one row per month covered.
    """
    month = F.trunc(utc_date("updated_at"), "month")
    states = changes.select(
        "order_id",
        month.alias("month"),
        *CHANGE_ORDER,
        "status",
        order_amount().alias("amount"),
    )
    next_month = F.lead("month").over(Window.partitionBy("order_id").orderBy("month"))
    intervals = (
        latest_per_key(states, ["order_id", "month"], CHANGE_ORDER)
        .withColumn("through", F.add_months(next_month, -1))
        .groupBy("status", "month", "through")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    )
    end_month = F.coalesce("through", changes.agg(F.max(month)).scalar())
    covered_month = F.explode(
        F.sequence("month", "through", F.make_ym_interval(F.lit(0), F.lit(1)))
    )
    return (
        intervals.withColumn("through", end_month)
        .withColumn("covered", covered_month)
        .groupBy(F.last_day("covered").alias("month_end"), "status")
        .agg(
            F.sum("orders").alias("order_count"), F.sum("amount").alias("total_amount")
        )
    )
