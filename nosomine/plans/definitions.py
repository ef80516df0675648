"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each file in ``sql/`` is a single SELECT named after its result. It references input tables and the
results of other files by name. The SQL favors obvious correctness over performance.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load SQL definitions keyed by file stem, with templates expanded.

    A file with placeholders ``$1``, ``$2``, ... is a template, invoked as ``{{name table ...}}``.
    """
    sql_by_name = {
        file.stem: file.read_text("utf-8")
        for path in folders
        for file in path.rglob("*.sql")
    }

    def render_template(match: re.Match) -> str:
        name, *tables = match[1].split()
        rendered = re.sub(
            r"\$(\d)", lambda param: tables[int(param[1]) - 1], sql_by_name[name]
        )
        return f"(\n{expand_templates(rendered)})"

    def expand_templates(sql: str) -> str:
        return re.sub(r"\{\{([\w ]+)\}\}", render_template, sql)

    return {
        name: expand_templates(sql)
        for name, sql in sql_by_name.items()
        if "$1" not in sql
    }


def resolve_dependencies(name: str, definitions: Mapping[str, str]) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[current])
        graph[current] = [table for table in table_refs if table in definitions]
        pending += [
            dependency for dependency in graph[current] if dependency not in graph
        ]
    return list(TopologicalSorter(graph).static_order())[:-1]


def build_standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build one query that computes ``name`` from the input tables, with dependencies as CTEs."""
    cte_names = [*resolve_dependencies(name, definitions), name]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
