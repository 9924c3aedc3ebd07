"""DuckDB reference queries for validating job results against a second engine.

The queries are stored alongside the jobs, in ``plans/sql`` and ``streaming/sql``. They reference the input
tables by name, and a ``{{name}}`` placeholder expands to the named query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_expected_sql(name: str) -> str:
    """Load the named query and recursively inline the queries it references."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
