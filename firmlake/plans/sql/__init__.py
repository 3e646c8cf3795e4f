"""DuckDB SQL equivalents of the named queries, over views named after a data directory's files."""

import re
from importlib.resources import files

_DEPENDENCY_PATTERN = re.compile(r"^-- Builds on: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """List the names of all SQL statements, including those used only as dependencies."""
    entries = files(__name__).iterdir()
    return sorted(
        e.name.removesuffix(".sql") for e in entries if e.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a self-contained SQL statement with its dependencies included as CTEs."""
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        dep for line in _DEPENDENCY_PATTERN.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{statement(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
