"""Load the reference SQL for the Spark queries from each package's ``sql`` directory.

The statements use the DuckDB dialect and define each query's expected result without regard to scale. The tests
compare the Spark jobs against them. A statement may select from the source tables and from other statements,
referenced by file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the raw SQL of every statement, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def standalone_sql(name: str) -> str:
    """Return a statement with its transitive dependencies inlined as CTEs, so it needs only the source tables."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            statements().keys() & _RELATION_PATTERN.findall(statements()[current])
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS (\n{statements()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
