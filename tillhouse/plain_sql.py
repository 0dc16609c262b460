"""Reference DuckDB SQL for each query, over the same tables. The tests compare query results against it.

Each statement lives in the ``sql`` folder of its query's package. A ``{name}`` placeholder expands to the named
statement as a subquery, and a common table expression with the same name as a table shadows that table in it.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SUBQUERY = re.compile(r"\{([a-z_]+)\}")

# DuckDB divides decimals as doubles, so quotient(a, b) expands to integer arithmetic: a / b rounded half away
# from zero to four decimal places, or null if b is 0.
_QUOTIENT = re.compile(r"\bquotient\(([^(),]+), ([^(),]+)\)")
_EXACT_QUOTIENT = r"((sign(\1) * ((2 * abs((\1) * 10000)::HUGEINT + \2) // nullif(2 * \2, 0)))::DECIMAL(30, 0) * 0.0001)"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Return the SQL statement ``name`` with its ``quotient`` calls and subquery placeholders expanded."""
    sql = _QUOTIENT.sub(
        _EXACT_QUOTIENT, _find_sql_files()[name].read_text(encoding="utf-8")
    )
    return _SUBQUERY.sub(lambda match: f"(\n{statement(match[1])})", sql)
