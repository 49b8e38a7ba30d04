"""Reference implementations of each query in plain DuckDB SQL.

Each package's ``sql`` directory contains one ``SELECT`` per result. They share no code with the
Spark jobs and use decimal arithmetic, so tests can use them to validate the Spark results.

A statement may reference the raw tables and any other definition by name. A ``{name}`` placeholder
on its own line inlines a full definition so that it can be re-evaluated against other tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INCLUDE_PATTERN = re.compile(r"^\s*\{(\w+)\}$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the raw SQL of every definition, keyed by name."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes the named result from the raw tables."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(_TABLE_NAME_PATTERN.findall(statements()[current])) & set(statements())
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS (\n{_INCLUDE_PATTERN.sub(lambda match: build_definition_sql(match[1]), statements()[cte])})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
