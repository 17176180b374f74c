"""Test stored tables: upserts, failed writes, positions, compaction and bucketing."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderhouse.schemas import INT, TEXT, TableSpec, schema_of
from orderhouse.sources.tables import StoredTable
from tests.orders import make_df, physical_plan, collect_rows

STOCK = TableSpec("stock", schema_of(item=TEXT, units=INT), key=("item",))


@pytest.fixture
def path(warehouse):
    return f"{warehouse.root}/stock"


@pytest.fixture
def table(spark, path):
    return StoredTable(spark, path, STOCK)


@pytest.fixture
def stock(spark):
    def make_stock_df(**units_by_item):
        return make_df(
            spark,
            [{"item": k, "units": v} for k, v in units_by_item.items()],
            STOCK.schema,
        )

    return make_stock_df


def test_missing_table_reads_as_empty_and_create_is_idempotent(table, stock):
    assert (table.version, table.read().dtypes) == (
        0,
        [("item", "string"), ("units", "int")],
    )
    table.create()
    assert (table.version, collect_rows(table.read())) == (1, [])
    table.upsert(stock(a=1))
    table.create()
    assert collect_rows(table.read()) == [("a", 1)]


def test_upsert_keeps_latest_value_per_key_including_null(table, stock):
    table.replace(stock(a=1, b=2, c=3))
    snapshot_df = table.read()
    table.upsert(stock(b=20, d=40))
    table.upsert(stock(b=None, c=30))
    assert collect_rows(table.read()) == [("a", 1), ("b", None), ("c", 30), ("d", 40)]
    assert collect_rows(table.read().filter("units = 20")) == []
    assert (
        collect_rows(snapshot_df)
        == collect_rows(table.read(version=1))
        == [("a", 1), ("b", 2), ("c", 3)]
    )


@pytest.mark.parametrize("write", [StoredTable.upsert, StoredTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, stock, write):
    table.replace(stock(a=1))
    units_col = F.when(F.col("id") < 99, 7).otherwise(F.raise_error(F.lit("lost")))
    failing_df = spark.range(100).select(
        F.col("id").cast(TEXT).alias("item"), units_col.alias("units")
    )
    with pytest.raises(PySparkException, match="lost"):
        write(table, failing_df)
    assert (table.version, collect_rows(table.read())) == (1, [("a", 1)])
    table.upsert(stock(b=2))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_replace_accepts_query_on_same_table(table, stock):
    table.replace(stock(a=1))
    table.replace(table.read().withColumn("units", F.col("units") + 1))
    assert collect_rows(table.read()) == [("a", 2)]


def test_upsert_rejects_mismatched_column_type(table, stock):
    with pytest.raises(TypeError, match="units:int"):
        table.upsert(stock(a=1).withColumn("units", F.col("units").cast("bigint")))


def test_change_history_survives_compaction_but_not_replacement(table, stock):
    table.replace(stock(a=1, b=1))
    table.upsert(stock(b=2, c=2))
    table.compact()
    table.upsert(stock(c=3))
    assert collect_rows(table.changes_since(1)) == [("b", 2), ("c", 3)]
    assert collect_rows(table.changes_since(table.version)) == []
    assert table.changes_since(0) is None
    assert table.changes_since(table.version + 1) is None


def test_deleting_obsolete_paths_keeps_current_data_and_invalidates_history(
    warehouse, table, stock
):
    table.replace(stock(a=1))
    table.upsert(stock(b=2), position=7)
    assert warehouse.obsolete_paths() == []
    table.compact()
    for path in warehouse.obsolete_paths():
        shutil.rmtree(path.removeprefix("file:"))
    assert (table.position, collect_rows(table.read())) == (7, [("a", 1), ("b", 2)])
    assert table.changes_since(1) is None
    with pytest.raises(FileNotFoundError):
        table.read(version=1)
    assert collect_rows(table.read(version=2)) == collect_rows(table.read())


def test_obsolete_paths_include_nested_tables(warehouse, stock):
    for units in (1, 2):
        warehouse.publish("counts/monday", stock(a=units))
    (obsolete_path,) = warehouse.obsolete_paths()
    assert "/counts/monday/00000001-full-" in obsolete_path


def test_many_deltas_trigger_auto_compaction(table, stock, monkeypatch):
    monkeypatch.setattr("orderhouse.sources.tables._COMPACT_ABOVE_BYTES", 10 * 2**20)
    for units in range(3):
        table.upsert(stock(a=units))
    assert collect_rows(table.read()) == [("a", 2)]
    assert "Join" not in physical_plan(table.read())


def test_single_large_delta_triggers_auto_compaction(table, stock, monkeypatch):
    monkeypatch.setattr("orderhouse.sources.tables._COMPACT_ABOVE_BYTES", 0)
    table.replace(stock(a=1))
    table.upsert(stock(a=2, b=2))
    assert "Join" not in physical_plan(table.read())


def test_append_is_idempotent_per_position(warehouse, stock):
    for position, units in [(0, 1), (0, 1), (1, 2), (0, 1)]:
        warehouse.append("log", stock(a=units), position)
    assert collect_rows(warehouse.read("log")) == [("a", 1), ("a", 2)]


def test_adopted_files_are_never_modified(spark, warehouse, table, stock, tmp_path):
    source_path = str(tmp_path / "original")
    stock(a=1, b=1).write.parquet(source_path)
    table.adopt(source_path)
    table.upsert(stock(b=2))
    table.compact()
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_rows(spark.read.parquet(source_path)) == [("a", 1), ("b", 1)]
    assert not any("original" in path for path in warehouse.obsolete_paths())


def test_bucketed_table_shuffles_only_deltas(spark, path, stock, as_if_large):
    table = StoredTable(spark, path, STOCK)
    table.replace(stock(old=1))
    StoredTable(spark, path, STOCK, buckets=4).compact()
    table.replace(stock(**{f"item{n}": n for n in range(50)}))
    table.upsert(stock(item7=-7, new=1))
    for catalog_table in spark.catalog.listTables(pattern="orderhouse_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    result_df = StoredTable(spark, path, STOCK).read()
    assert physical_plan(result_df).count("Exchange") == 1
    assert dict(result_df.collect()) == {
        **{f"item{n}": n for n in range(50)},
        "item7": -7,
        "new": 1,
    }
    assert result_df.count() == 51
