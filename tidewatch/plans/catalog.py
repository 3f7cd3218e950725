"""Discovery of built-in queries and their reference SQL.

A ``.sql`` file next to a query is an independent DuckDB implementation of it, over views named after the input
tables. A ``-- uses: a, b`` line declares ``a.sql`` and ``b.sql`` as dependencies and exposes them as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions in the ``queries`` modules, keyed by name."""
    queries = {}
    for path in sorted(_PLANS_DIR.glob("*/queries.py")):
        module = import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                if (
                    "data_dir" in signature.parameters
                    and signature.return_annotation == "DataFrame"
                ):
                    queries[name] = function
    return queries


def has_sql(name: str) -> bool:
    return any(_PLANS_DIR.glob(f"*/{name}.sql"))


def resolve_sql_statements(name: str) -> dict[str, str]:
    """Return the statement ``name`` and its transitive dependencies, with dependencies first."""
    (path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements |= resolve_sql_statements(dependency)
    return statements | {name: sql}


def build_sql_query(name: str) -> str:
    """Combine the statement ``name`` and its dependencies into a single DuckDB query using CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_sql_statements(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
