"""Reference DuckDB SQL defining each query's expected result, used by tests to validate the Spark jobs.

Each package stores its statements in `sql/<relation>.sql`. A statement can reference the source tables, and
other statements by file name.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name
        for name in _RELATION_PATTERN.findall(statement)
        if name in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_statements()[name]), name)
        )
    )


def with_dependencies(statement: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"answer AS (\n{statement})"])
        + "\nSELECT * FROM answer"
    )


def sql_spec(relation: str) -> str:
    """Return a self-contained query for the named relation."""
    return with_dependencies(_load_statements()[relation])
