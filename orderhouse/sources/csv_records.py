"""Parse raw CSV files where each file has its own header and any record may be malformed.

The functions operate on *records*: rows of ``file_id``, ``record_no`` and ``record_text``, where
record 1 is the file's header. Each header is joined to its file's records, so no file is ever
collected into a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.cells import is_non_empty
from orderhouse.functions.csv_text import split_fields, unquote, strip_bom
from orderhouse.operators.columns import compute_once
from orderhouse.operators.skew import lookup
from orderhouse.runtime import materialize_if_large
from orderhouse.schemas import ORDER_COLUMNS

# Predicate on a header's column names that determines whether the file can be read as orders.
HeaderRule = Callable[[Column], Column]


def names_each_column_once(names: Column) -> Column:
    """Require each order column exactly once, for validated loads. Position and extras are ignored."""
    return F.forall(
        _required_columns(), lambda name: _count_occurrences(names, name) == 1
    )


def has_order_date_column(names: Column) -> Column:
    """Require ``order_date``, for full reloads. Missing columns are null; duplicates are read once."""
    return F.array_contains(names, "order_date")


def parse_header_layout(header: Column, header_rule: HeaderRule) -> dict[str, Column]:
    """Return the ``header_fields`` count and, for a valid header, the order columns' ``positions``."""
    names = _parse_column_names(header)
    positions = F.transform(
        _required_columns(), lambda name: F.array_position(names, name).cast("int") - 1
    )
    return {
        "header_fields": F.array_size(names),
        "positions": F.when(header_rule(names), positions),
    }


def with_layouts(
    records: DataFrame, header_rule: HeaderRule = names_each_column_once
) -> DataFrame:
    """Join each record to its file's :func:`parse_header_layout` columns, null if it has no header."""
    headers_df = records.filter(F.col("record_no") == 1).select(
        "file_id", "record_text"
    )
    layouts_df = headers_df.withColumns(
        parse_header_layout(F.col("record_text"), header_rule)
    ).drop("record_text")
    return lookup(records, materialize_if_large(layouts_df, "csv-layouts"), "file_id")


def parse_records(
    records: DataFrame, header_rule: HeaderRule = names_each_column_once
) -> DataFrame:
    """Apply :func:`extract_order_fields` to every non-header record."""
    return extract_order_fields(
        with_layouts(records, header_rule).filter(F.col("record_no") > 1)
    )


def extract_order_fields(with_layout_df: DataFrame) -> DataFrame:
    """Split records that carry their file's layout, and extract the nine order fields by name.

    Returns the record's original columns plus:

    * ``problem``: the parse error, or null. The first match among ``no_header``,
      ``blank``, ``bad_quoting``, ``too_few_fields`` and ``too_many_fields``.
    * ``header_fields`` and ``found_fields``: the expected and actual field counts, where known.
    * ``header_passes``: the header is valid. ``is_bound`` also requires no parse error.
    * The nine order columns as strings, meaningful only where ``is_bound`` is true.
    """
    fields = F.col("fields")
    expected_count = F.col("header_fields")
    actual_count = F.array_size(fields)
    error = (
        F.when(expected_count.isNull(), "no_header")
        .when(~is_non_empty(F.col("record_text")), "blank")
        .when(fields.isNull(), "bad_quoting")
        .when(actual_count < expected_count, "too_few_fields")
        .when(actual_count > expected_count, "too_many_fields")
    )
    extracted_df = compute_once(
        with_layout_df, {"fields": split_fields(F.col("record_text"))}
    ).select(
        *with_layout_df.drop("header_fields", "positions").columns,
        F.isnotnull("positions").alias("header_passes"),
        error.alias("problem"),
        expected_count,
        F.when(expected_count.isNotNull(), actual_count).alias("found_fields"),
        (F.isnotnull("positions") & actual_count.eqNullSafe(expected_count)).alias(
            "is_bound"
        ),
        *(
            F.get(fields, F.get("positions", i)).alias(name)
            for i, name in enumerate(ORDER_COLUMNS)
        ),
    )
    return extracted_df.withColumns(
        {name: unquote(F.col(name)) for name in ORDER_COLUMNS}
    )


def raw_orders(parsed_df: DataFrame) -> DataFrame:
    """Return the order fields, as strings, of the records that :func:`parse_records` could parse."""
    return parsed_df.filter("is_bound").select("file_id", "record_no", *ORDER_COLUMNS)


def malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that :func:`parse_records` could not split, for correction upstream."""
    return parsed_df.filter(F.isnotnull("problem")).select(
        "file_id",
        "record_no",
        "problem",
        "header_fields",
        "found_fields",
        "record_text",
    )


def file_level_error() -> Column:
    """Return ``bad_header`` or ``bad_quoting`` if a parsed record invalidates its file, else null.

    Record boundaries cannot be determined after a malformed quote.
    """
    header_error = F.when(~F.col("header_passes"), "bad_header")
    return header_error.when(F.col("problem") == "bad_quoting", "bad_quoting")


def has_wrong_field_count() -> Column:
    """Return whether a parsed record's field count differs from its header's."""
    return F.col("problem").isin("too_few_fields", "too_many_fields").eqNullSafe(True)


def describe_position() -> Column:
    """Format a record's file path, record number and text for error messages."""
    return F.format_string("%s, record %d: %s", "file_path", "record_no", "record_text")


def check_headers(records: DataFrame) -> DataFrame:
    """Validate each file's header against the nine order columns, and count its data records.

    A missing, empty or incorrectly quoted header has no column names. A file ``passes`` if no order
    column is missing or duplicated; column position and extra columns are ignored.
    """
    files = (
        records.filter(F.col("record_no") == 1)
        .select("file_id", "record_text")
        .unionByName(
            records.groupBy("file_id").agg(
                F.count_if(F.col("record_no") > 1).alias("records")
            ),
            allowMissingColumns=True,
        )
        .groupBy("file_id")
        .agg(
            F.max("record_text").alias("header"), F.max("records").alias("data_records")
        )
        .withColumn(
            "names", F.coalesce(_parse_column_names(F.col("header")), F.array())
        )
    )
    names = F.col("names")
    missing = F.filter(
        _required_columns(), lambda name: _count_occurrences(names, name) == 0
    )
    duplicated = F.filter(
        _required_columns(), lambda name: _count_occurrences(names, name) > 1
    )
    extra = F.filter(names, lambda name: ~name.isin(*ORDER_COLUMNS))
    return files.select(
        "file_id",
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(duplicated, ",").alias("repeated_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
        names_each_column_once(names).alias("passes"),
        "data_records",
    )


def _parse_column_names(header: Column) -> Column:
    return F.transform(split_fields(strip_bom(header)), unquote)


def _required_columns() -> Column:
    return F.lit(list(ORDER_COLUMNS))


def _count_occurrences(names: Column, name: Column) -> Column:
    return F.array_size(names) - F.array_size(F.array_remove(names, name))
