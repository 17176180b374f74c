"""Date and time expressions that are independent of the session and system time zones."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def date_literal(value: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this supports sentinel values such as ``date.min``."""
    return F.lit(value and value.isoformat()).cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )
