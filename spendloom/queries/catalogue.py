"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query subpackages, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules([str(_SQL_DIR)], f"{__package__}."):
        if module_info.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in members
                if query.__module__ == module_info.name and name[0] != "_"
            }
    return queries


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all ``.sql`` files (reference queries and shared fragments), keyed by name."""
    return {path.stem: path for path in _SQL_DIR.glob("*/*.sql")}


def resolve_includes(sql: str, **overrides: str) -> str:
    """Recursively expand each ``{{name}}`` in ``sql`` into a CTE, defined by ``overrides`` or else its SQL file."""
    sql_files, ctes = list_sql_files(), {}

    def resolve_match(match: re.Match) -> str:
        name = match[1]
        if name not in ctes:
            ctes[name] = _INCLUDE_PATTERN.sub(
                resolve_match,
                overrides.get(name) or sql_files[name].read_text(encoding="utf-8"),
            )
        return name

    body = _INCLUDE_PATTERN.sub(resolve_match, sql)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})" if ctes else body


def statement(name: str, **overrides: str) -> str:
    """Return a query's reference DuckDB SQL, which assumes default settings and reads views of the input tables."""
    return resolve_includes(
        list_sql_files()[name].read_text(encoding="utf-8"), **overrides
    )
