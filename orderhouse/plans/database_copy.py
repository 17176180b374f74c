"""Import and export between the warehouse and a relational database that other tools query."""

from collections.abc import Mapping
from dataclasses import replace

from orderhouse.plans.warehouse import Warehouse
from orderhouse.schemas import TIMESTAMP, TableSpec, schema_of
from orderhouse.sources.jdbc import Database
from orderhouse.sources.snapshot import STORED_TABLES


def export_star(
    warehouse: Warehouse, database: Database, name: str = "database"
) -> None:
    """Upsert the dimensions, and then the facts written since the last export, into ``database``.

    This order satisfies any foreign key constraints. The checkpoint is saved last, so an
    interrupted export is retried on the next run.

    Args:
        name: Checkpoint name. Must be unique per target database.
    """
    facts = warehouse.facts
    checkpoint = warehouse.table(
        TableSpec(f"exports/{name}", schema_of(exported_at=TIMESTAMP))
    )
    exported_version = (
        checkpoint.position if database.has_table(facts.spec.name) else None
    )
    # Pin the fact table version first: a concurrent load only adds to the dimensions.
    version = facts.version
    changes = facts.changes_since(exported_version)
    pending = facts.read() if changes is None else changes

    for dimension in (
        warehouse.dim_customer,
        warehouse.dim_product,
        warehouse.dim_date,
    ):
        database.upsert(dimension.spec, dimension.read())
    database.upsert(facts.spec, pending)
    checkpoint.replace(
        warehouse.spark.sql("SELECT current_timestamp() AS exported_at"), version
    )


def import_tables(
    warehouse: Warehouse,
    database: Database,
    source_names: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the warehouse tables from ``database`` so that loads can resume from its state.

    Args:
        source_names: Mapping of warehouse table names to database table names, where they differ.
    """
    for spec in STORED_TABLES:
        source_spec = replace(spec, name=(source_names or {}).get(spec.name, spec.name))
        warehouse.table(spec).replace(database.read_table(source_spec))
