"""Reference definitions of each query in plain DuckDB SQL.

The statements live in the `sql` directory next to the code they describe, and the tests compare the
results. They favor clear correctness over scalability. `${name}` references another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Return the named SQL statement, ready to run against views named after the input tables."""
    return expand_sql_references(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each `${name}` placeholder with the referenced statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])}\n)", sql.strip()
    )
