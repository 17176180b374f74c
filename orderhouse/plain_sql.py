"""Reference DuckDB SQL for validating the results of the Spark jobs.

Each package stores one file per query in its ``sql`` directory. A statement can include another
file with a ``${name}`` placeholder.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether reference SQL exists. Approximate queries and trained models have none."""
    return name in _find_sql_files()


def plain_sql(name: str) -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: plain_sql(match[1]), sql)
