"""DuckDB SQL reference queries for the predefined jobs, written for clarity rather than scale."""

from __future__ import annotations

from importlib.resources import files


def get_statement(job_name: str) -> str:
    """Return the SQL statement for the named job. Its input tables must be registered as views."""
    return (
        files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8").strip()
    )
