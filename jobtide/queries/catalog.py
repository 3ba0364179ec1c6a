"""Catalog for looking up queries by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from jobtide.queries import estimates, ingest, market, results, store, streams

Query = Callable[[SparkSession, str], DataFrame]

_SQL = resources.files(__package__) / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (ingest, results, store, market, estimates, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load a self-contained DuckDB statement for each query that has a SQL equivalent."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for file in _SQL.iterdir()
        if file.name.endswith(".sql")
    }


def with_shared_ctes(statement: str) -> str:
    """Return `statement` with a WITH clause defining the `sql/shared` CTEs it depends on.

    A reference to `step__table` resolves to the shared `step` with `table` substituted for `$source`.
    """
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            step, _, source = name.partition("__")
            file = _SQL / "shared" / f"{step}.sql"
            if name not in ctes and file.is_file():
                body = file.read_text("utf-8").replace("$source", source)
                collect_ctes(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_ctes(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
