"""Independent reference implementations of the deterministic jobs in plain DuckDB SQL.

Each ``sql/<name>.sql`` next to the jobs is one query over the input tables. It may reference
another file by name, as if it were a view. The tests compare the Spark jobs against these queries.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_PACKAGES = ("riskloom.plans", "riskloom.streaming")


def sql_definitions() -> dict[str, str]:
    """Return each query as a standalone statement, with its dependencies included as CTEs."""
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }
    deps = {
        name: sorted(queries.keys() & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query))
        for name, query in queries.items()
    }

    def resolve_deps(name: str) -> dict[str, list[str]]:
        return {name: deps[name]} | {
            k: v for d in deps[name] for k, v in resolve_deps(d).items()
        }

    def build_statement(name: str) -> str:
        order = TopologicalSorter(resolve_deps(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{queries[cte_name]})" for cte_name in order
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(queries)}
