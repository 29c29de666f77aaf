"""Reference DuckDB SQL used to independently verify the results of the built-in queries.

Each package stores these statements in its ``sql`` directory. They read the input tables through views
of the same name, and a ``{{name}}`` placeholder includes another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its references."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
