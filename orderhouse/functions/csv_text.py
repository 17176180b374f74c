"""Strict RFC 4180 parsing of CSV records.

``from_csv`` silently repairs bad quoting and cannot count fields, so it cannot report why a record
is malformed. The patterns use possessive quantifiers to avoid backtracking on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_QUOTED}"|[^",]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# A stray quote invalidates its record but opens no quoted field, so the next line is a new record.
_LENIENT_FIELD = rf'(?:{_OPEN_QUOTED}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES = rf"\A(?:{_LENIENT_FIELD},)*+{_OPEN_QUOTED}\z"
_FIELD_IN_FILE = rf'(?:{_OPEN_QUOTED}"?+)?+[^,\n]*+'
_RECORD_IN_FILE = rf"\G(?!\z)({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\n|\z)"


def split_records(content: Column) -> Column:
    """Split a file's content into records at every line feed outside a quoted field."""
    return F.regexp_extract_all(content, F.lit(_RECORD_IN_FILE))


def is_well_quoted(record: Column) -> Column:
    """False for an unclosed quote, a quote in an unquoted field, or text after a closing quote."""
    return record.rlike(_WELL_QUOTED)


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping their quotes. Return null if empty or badly quoted."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return (
        F.when(record == "", None)
        .when(~record.contains('"'), F.split(record, ","))
        .when(is_well_quoted(record), quoted_fields)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def strip_bom(record: Column) -> Column:
    """Remove a leading byte order mark (BOM), which some editors add to files."""
    return F.regexp_replace(record, "\\A\ufeff", "")


def ends_in_quotes(text: Column) -> Column:
    """True if ``text``, parsed from the start of a record, ends inside a quoted field."""
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)
