"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

They favour clarity over performance; the tests compare each job with its reference query.
Each file in a package's ``sql`` folder contains one query and declares its dependencies, the other
files that it reads as tables, on a ``-- uses:`` line.
"""

import re
from importlib import resources

_PACKAGES = ("facts", "plans", "streaming", "learning")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _texts() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(f"crankwatch.{package}") / "sql").iterdir()
    }


def list_spec_names() -> set[str]:
    """Return the names of the jobs and shared facts that have a SQL specification."""
    return set(_texts())


def sql_spec(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies as CTEs."""
    queries = _texts()
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        for line in _USES_PATTERN.findall(queries[query_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(query_name, f"{query_name} AS (\n{queries[query_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
