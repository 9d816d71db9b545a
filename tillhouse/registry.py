"""Registry of the built-in queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "staging",
    "quality",
    "warehouse",
    "analytics",
    "models",
    "plans",
    "streaming",
)


def queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _read_sql_files() -> dict[str, str]:
    sql_dirs = (resources.files("tillhouse") / package / "sql" for package in PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def load_duckdb_statements() -> dict[str, str]:
    """Return a DuckDB statement for each query that has a SQL file, over views named after the feeds.

    A file in a package's ``sql`` directory may reference another by name in ``FROM`` or ``JOIN``.
    These dependencies are prepended as common table expressions.
    """
    sql_by_name = _read_sql_files()

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return list(
            dict.fromkeys(
                cte_name
                for dep in direct_deps
                for cte_name in [*resolve_dependencies(dep), dep]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in queries() if name in sql_by_name}
