"""Look up queries and their reference SQL definitions by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module, resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "tickloom.plans.prices",
    "tickloom.plans.files",
    "tickloom.plans.market",
    "tickloom.plans.factors",
    "tickloom.plans.curves",
    "tickloom.plans.exchanges",
    "tickloom.plans.models",
    "tickloom.streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each ``queries`` module by name. Each takes a session and a data directory."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"{package}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries


def load_sql_definition(
    name: str, packages: Sequence[str] = _QUERY_PACKAGES
) -> str | None:
    """Return a query's reference DuckDB SQL, or None if the query cannot be expressed in SQL.

    The SQL shares no code with the Spark job. It is read from a package's ``sql/<name>.sql``, and each ``$other``
    placeholder is expanded to ``other.sql`` as a subquery.
    """
    for package in packages:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = Template(sql_file.read_text(encoding="utf-8"))
            return template.substitute(
                {
                    ref: f"(\n{load_sql_definition(ref)})"
                    for ref in template.get_identifiers()
                }
            )
    return None
