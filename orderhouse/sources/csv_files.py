"""Read and write order feed CSV files: UTF-8, a header, RFC 4180 quoting and ``yyyy-MM-dd`` dates.

Read untrusted files with :func:`read_orders`, which checks every record and splits large files
across tasks. The other readers use Spark's built-in CSV reader and are meant for trusted files.
They are faster, but need one task per file because names may contain line breaks. If any file
exceeds 1 GiB, they first copy the input into smaller parts, unless ``multiline`` is False.
"""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.functions.cells import parse_cell, parse_date
from orderhouse.functions.times import date_literal
from orderhouse.quality.rules import Refused, Verdict
from orderhouse.runtime import materialize
from orderhouse.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderhouse.sources import csv_records
from orderhouse.sources.csv_blocks import read_parsed_records
from orderhouse.sources.csv_parts import (
    PART_COLUMN,
    split_files_into_parts,
    has_oversized_file,
)

# By default, Spark escapes quotes with a backslash and applies the schema by position, not by name.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": "false",
}
# By default, Spark trims whitespace, quotes empty strings, and quotes a first field that starts with
# the comment character. Using the quote as the comment character avoids unnecessary quoting.
_WRITE_OPTIONS = {
    "escape": '"',
    "comment": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_RECORDS_PER_FILE = 100_000


def read_raw_orders(
    spark: SparkSession, location: str, multiline: bool = True
) -> DataFrame:
    """Read well-formed files that share a header as strings, matching columns by name.

    Columns may appear in any order, and extra columns are kept. Empty fields are null.

    Raises:
        Refused: An order column is missing from the header or duplicated in it.
    """
    raw_df = _scan_csv(spark, location, multiline)
    missing = [name for name in ORDER_COLUMNS if name not in raw_df.columns]
    if missing:
        raise Refused(
            f"The header in {location} lacks or repeats: {', '.join(missing)}"
        )
    return raw_df


def parse_orders(raw_df: DataFrame) -> DataFrame:
    """Cast the nine order columns to their schema types. Empty or unparseable values become null."""
    return raw_df.withColumns(
        {
            field.name: parse_cell(F.col(field.name), field.dataType)
            for field in ORDER_SCHEMA
        }
    )


def filter_orders_after(df: DataFrame, since: date | None) -> DataFrame:
    """Return orders dated strictly after ``since``, or all orders if it is None."""
    return df if since is None else df.filter(F.col("order_date") > date_literal(since))


def find_undated_rows(raw_df: DataFrame) -> DataFrame:
    """Return raw rows without a parseable order date, which a date filter would silently drop."""
    return raw_df.filter(parse_date(F.col("order_date")).isNull())


def read_orders(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    accepts: csv_records.HeaderRule = csv_records.names_each_column_once,
) -> DataFrame:
    """Read untrusted files into typed rows using each file's header, without validating values.

    Raises:
        Refused: A header is rejected, or a record has invalid quoting or the wrong number of
            fields. The message includes the record's location.
    """
    error = F.coalesce(csv_records.file_level_error(), "problem").alias("problem")
    position = F.when(error.isNotNull(), csv_records.describe_position()).alias(
        "position"
    )
    is_order = F.col("is_bound") & (F.col("record_no") > 1)
    records = read_parsed_records(spark, [location], accepts).filter(
        is_order | (error != "blank")
    )
    parsed_df = materialize(
        parse_orders(records.select(error, position, *ORDER_COLUMNS)), "orders"
    )
    errors_df = parsed_df.filter(F.isnotnull("problem")).select("problem", "position")
    Verdict.of(f"The check of {location}", errors_df).require()
    return filter_orders_after(parsed_df.select(*ORDER_COLUMNS), since)


def read_typed_orders(
    spark: SparkSession,
    location: str,
    since: date | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read trusted files with the declared schema, pushing the date filter down to the scan.

    The scan fails if a header does not match the schema or a value has the wrong type.
    """
    options = {"schema": ORDER_SCHEMA, "mode": "FAILFAST", "dateFormat": "yyyy-MM-dd"}
    return filter_orders_after(_scan_csv(spark, location, multiline, **options), since)


def query_files(
    spark: SparkSession,
    sql: str,
    location: str,
    multiline: bool = True,
    **parameters: Any,
) -> DataFrame:
    """Run ``sql`` against CSV files with an inferred schema.

    Reference the files as ``{files}`` and parameters as ``:name``. Neither the location
    nor the parameters are interpolated into the SQL string.
    """
    csv_df = _scan_csv(spark, location, multiline, inferSchema=True)
    return spark.sql(sql, args=parameters, files=csv_df)


def _scan_csv(
    spark: SparkSession, location: str, multiline: bool, **options: Any
) -> DataFrame:
    reader = spark.read.options(**READ_OPTIONS, multiLine=multiline)
    if multiline and has_oversized_file(spark, location):
        return reader.csv(split_files_into_parts(spark, location), **options).drop(
            PART_COLUMN
        )
    return reader.csv(location, **options)


def write_csv(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header row.

    A field is quoted only if it contains a comma, a quote or a line break. Files are kept small
    enough to be read in parallel. The write fails if the directory already exists.
    """
    writer = df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(location, header=True, lineSep="\n")


def format_csv_record(columns: Sequence[str]) -> Column:
    """Serialize a row as :func:`write_csv` would, without the line terminator."""
    return F.to_csv(F.struct(*columns), _WRITE_OPTIONS)
