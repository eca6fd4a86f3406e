"""Reference implementations of each job in DuckDB SQL, written for clarity rather than scale.

The statements expect the export's tables as views and a UTC session time zone. ``{{name}}``
includes another statement or a shared fragment from ``terms/``; ``{{name argument}}`` also
substitutes the argument for ``$1``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?([^{}]*)\}\}")


def load_statement(name: str) -> str:
    """Load a SQL statement or shared fragment with its includes expanded."""
    path = f"{name}.sql" if name in list_statement_names() else f"terms/{name}.sql"
    return expand_includes(
        files(__name__).joinpath(path).read_text(encoding="utf-8").strip()
    )


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a SQL statement."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def expand_includes(sql: str) -> str:
    """Recursively expand the include placeholders in a SQL string."""
    return _INCLUDE_PATTERN.sub(
        lambda match: load_statement(match[1]).replace("$1", match[2]), sql
    )
