"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over performance. They specify each result exactly, and the tests
compare the Spark queries against them. The input tables must be registered under their own names.
"""

from __future__ import annotations

from importlib.resources import files


def build_statement(query_name: str) -> str:
    """Return the SQL for a query, prefixed with the shared definitions."""
    shared_sql, query_sql = (
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for name in ("shared_definitions", query_name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
