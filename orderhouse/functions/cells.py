"""Parse raw feed cells into typed values.

Spark's casts are both too lenient (``2024`` is accepted as a date) and too strict (``2.0`` is
rejected as an integer), so a regex validates the format before the value is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderhouse.schemas import DATE, INT, TEXT

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0)? *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_non_empty(cell: Column) -> Column:
    """True unless the cell is null or empty. Whitespace and ``NA`` count as non-empty."""
    return cell.isNotNull() & (cell != "")


def parse_text(cell: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return F.when(cell != "", cell)


def is_integer_text(cell: Column) -> Column:
    """True for ASCII digits with an optional sign, ``.0`` suffix and surrounding spaces."""
    return cell.rlike(_INTEGER_PATTERN)


def parse_integer(cell: Column) -> Column:
    """Parse the cell as a 32-bit integer, returning null if it is malformed or out of range."""
    return F.when(is_integer_text(cell), F.substring_index(cell, ".", 1).try_cast(INT))


def parse_date(cell: Column) -> Column:
    """Parse the cell as a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(cell.rlike(_DATE_PATTERN), cell.try_cast(DATE))


_PARSERS = {TEXT: parse_text, INT: parse_integer, DATE: parse_date}


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse the cell as ``data_type``, returning null if it is empty or invalid."""
    return _PARSERS[data_type](cell)
