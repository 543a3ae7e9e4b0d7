"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify job output.

Each package keeps its statements in `sql/<name>.sql`. A statement references input tables and other statements by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the raw SQL of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def inline_dependencies(sql: str) -> str:
    """Prepend the statements that `sql` depends on as CTEs, so that the query needs only the input tables."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_dependencies(sql)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_dependencies(statements()[name])
        pending += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    ctes = [
        f"{name} AS (\n{statements()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _find_dependencies(sql: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)) & statements().keys()
    )
