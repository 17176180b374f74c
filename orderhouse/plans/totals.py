"""Aggregate tables maintained incrementally by applying deltas instead of recomputing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.logic import all_of
from orderhouse.functions.orders import order_month
from orderhouse.plans.warehouse import Warehouse
from orderhouse.schemas import INT, LONG, TableSpec, schema_of
from orderhouse.sources.tables import StoredTable

MONTHLY_TOTALS = TableSpec(
    "monthly_totals",
    schema_of(year=INT, month=INT, total_amount=LONG, order_count=LONG),
    key=("year", "month"),
)


def apply_deltas_to_totals(
    totals: StoredTable, deltas: DataFrame, position: int
) -> None:
    """Add ``deltas`` to the table's measure columns by key. Idempotent per ``position``.

    The table is fully rewritten, so it should be much smaller than its source. Keys whose totals
    all become zero are dropped.
    """
    if not totals.has_reached(position):
        totals.replace(
            sum_by_key(totals.spec, totals.read().unionByName(deltas)), position
        )


def sum_by_key(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Sum the measures in ``df`` by the table's key, dropping keys whose totals are all zero."""
    measures = [name for name in spec.columns if name not in spec.key]
    totals = df.groupBy(*spec.key).agg(*(F.sum(name).alias(name) for name in measures))
    return totals.filter(~all_of(F.col(name) == 0 for name in measures))


def refresh_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the monthly sales totals from the facts and return the restatement.

    Only facts written since the last refresh are applied, net of the rows they replaced. The first
    refresh, and the first after the fact table is overwritten, recompute all totals.

    Returns:
        Each month's amount and order count before and after, and how many orders ``moved_out``.
    """
    table = warehouse.table(MONTHLY_TOTALS)
    facts = warehouse.facts
    current_version = facts.version
    processed_version = table.position
    changes = facts.changes_since(processed_version)
    amount = F.col("total_amount")
    order_count = F.col("order_count")
    baseline = table.read().select(
        "year",
        "month",
        amount.alias("amount_before"),
        order_count.alias("orders_before"),
    )
    if changes is None:
        deltas = facts.read().select(
            _monthly_delta(F.struct("order_date", "amount"), +1).alias("effect")
        )
    else:
        baseline = baseline.withColumns(
            {
                "amount_after": F.col("amount_before"),
                "orders_after": F.col("orders_before"),
            }
        )
        deltas = _upsert_deltas(facts.read(version=processed_version), changes)

    measures = [
        "amount_before",
        "orders_before",
        "amount_after",
        "orders_after",
        "moved_out",
    ]
    restated = warehouse.publish(
        "monthly_restatement",
        baseline.unionByName(deltas.select("effect.*"), allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures)),
    )
    updated_totals = restated.filter(F.col("orders_after") > 0)
    renames = {"amount_after": "total_amount", "orders_after": "order_count"}
    table.replace(updated_totals.withColumnsRenamed(renames), current_version)
    return restated


def _upsert_deltas(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Return a positive monthly delta per changed fact and a negative one per replaced row."""
    fact = F.struct("order_date", "amount")
    # A semi join can broadcast a small change set; the outer join alone would shuffle all facts.
    replaced = before.join(changes, "order_id", "left_semi")
    joined = changes.select("order_id", fact.alias("new")).join(
        replaced.select("order_id", fact.alias("old")), "order_id", "left"
    )
    old, new = F.col("old"), F.col("new")
    moved_out = F.trunc(old["order_date"], "month") != F.trunc(
        new["order_date"], "month"
    )
    deltas = F.array(
        _monthly_delta(new, +1),
        F.when(old.isNotNull(), _monthly_delta(old, -1, moved_out)),
    )
    return joined.select(F.explode(deltas).alias("effect")).filter(
        F.isnotnull("effect")
    )


def _monthly_delta(fact: Column, sign: int, moved_out: Column | bool = False) -> Column:
    return F.struct(
        *order_month(fact["order_date"]),
        (sign * fact["amount"]).alias("amount_after"),
        F.lit(sign).cast(LONG).alias("orders_after"),
        F.lit(moved_out).cast(LONG).alias("moved_out"),
    )
