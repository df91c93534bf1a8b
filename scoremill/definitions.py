"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each package stores its definitions in its ``sql`` directory. They favor clarity over scalability,
and the tests validate the Spark jobs against them. A ``{{name}}`` placeholder expands to the named
definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a query and expand its placeholders. It expects views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
