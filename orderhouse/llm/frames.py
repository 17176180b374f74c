"""DataFrame steps that several operators share."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from orderhouse.llm.words import chunk_slices
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize

Rows = pa.RecordBatch
Columns = Mapping[str, Any]

# Rows of several megabytes need Parquet to check its sizes after every row.
_LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def clean_text(column: str = "text") -> Column:
    """The text as the operators see it: empty for null, and with broken UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_key(*more: str) -> Column:
    """A key that is never null and tells apart rows that share a ``doc_id`` but not their text."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text", *more)))


def group_key(*columns: str) -> Column:
    """One join key for several columns, under which null is a value like any other."""
    return F.to_json(F.struct(*columns))


def nested_literal(value: Any, data_type: str) -> Column:
    """Nested lists and dictionaries as a single literal, however many values they hold."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` mentions it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def text_udf(function: Callable[..., Any], result_type: str) -> Callable[..., Column]:
    """Make a column function of ``function``, which gives one value per text of an Arrow array.

    It is called on bounded chunks of texts, along with the same rows of any further columns.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            function(*(c[chunk] for c in columns)) for chunk in chunk_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(apply, result_type)


def map_arrow_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[Rows]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass each partition through ``function``, which yields columns by their ``schema`` names."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(pieces: Iterator[Rows]) -> Iterator[Rows]:
        for columns in function(pieces):
            yield Rows.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(apply, schema)


def text_chunks(pieces: Iterable[Rows]) -> Iterator[Rows]:
    """Cut a partition's rows into chunks with a bounded amount of ``text``."""
    for piece in pieces:
        for chunk in chunk_slices(piece["text"]):
            yield piece[chunk]


def materialize_large_rows(rows: DataFrame, label: str) -> DataFrame:
    """Write rows that hold whole arrays to shared scratch space, and read them back."""
    return materialize(rows, label, **_LARGE_ROW_OPTIONS)


def materialize_segments(rows: DataFrame, label: str) -> DataFrame:
    """Store rows that each hold a chunk of documents, with a unique ``segment`` number."""
    return materialize_large_rows(
        rows.withColumn("segment", F.monotonically_increasing_id()), label
    )


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns with those names."""
    paired = rows.select(F.struct("*").alias("row"), fields.alias("added"))
    taken = {name.lower() for name in paired.schema["added"].dataType.names}
    kept = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in taken
    ]
    return paired.select(*kept, "added.*")


def join_documents(
    docs: DataFrame,
    key: Column,
    table: DataFrame,
    how: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``docs`` to a ``table`` with one row per ``key``, spreading any hot key.

    The documents' columns come back inside the struct ``row``, where no name can clash.

    Args:
        keys: Each document's ``key``, if that is stored. Hot keys are then found without the texts.
    """
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return lookup(
        keyed, table, "key", how, count_keys_in=keys, spread_by=["row.doc_id"]
    )


def select_documents(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Give one ``row`` of ``docs`` for each ``key`` that is wanted, with the sum of its ``copies``.

    A text is shuffled at most once, unless its key is repeated and one row has to be chosen.

    Args:
        decisions: For each row of ``docs``, its ``key`` and how many ``copies`` of it are wanted.
    """
    decisions = materialize(decisions.select("key", "copies"), "decisions")
    per_key = decisions.groupBy("key").agg(
        F.sum("copies").alias("copies"), (F.count("*") > 1).alias("is_repeated")
    )
    wanted = materialize(per_key.where(F.col("copies") > 0), "wanted")
    picked = join_documents(
        docs, key, wanted.where("NOT is_repeated"), "inner", decisions
    )
    repeated = wanted.where("is_repeated")
    if repeated.count():
        rivals = join_documents(
            docs, key, materialize(repeated, "repeated"), "inner", decisions
        )
        picked = picked.unionByName(rivals.dropDuplicates(["key"]))
    return picked.select("row", "copies")
