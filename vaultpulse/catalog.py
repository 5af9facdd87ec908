"""Registry of named queries. Each is a function of (spark, tables) that runs one job on a directory of tables."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("vaultpulse.plans", "vaultpulse.streaming")
_SQL_INCLUDE = re.compile(r"\$\{(\w+)\}")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register `function` in the catalog under its own name."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def load_sql_definition(name: str) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none.

    Reads `<name>.sql`, stored next to the query's code, and expands each `${part}` placeholder with the
    contents of `part.sql`. The SQL is used only for tests and documentation; no job runs it.
    """
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        return None
    sql = path.read_text(encoding="utf-8").strip()
    return _SQL_INCLUDE.sub(lambda match: load_sql_definition(match[1]), sql)
