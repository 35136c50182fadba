"""Plain SQL equivalents of the queries, to run in DuckDB against views named after the input tables.

A file in ``sql/`` may start with ``-- uses: a, b`` to declare other statements as dependencies and read them as tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def _read_statement(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    dependencies: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            dependencies |= _resolve_dependencies(_read_statement(name)) | {
                name: _read_statement(name)
            }
    return dependencies


def prepend_dependencies(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    """Return the self-contained SQL for the named query."""
    return prepend_dependencies(_read_statement(name))
