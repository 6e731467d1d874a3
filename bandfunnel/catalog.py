"""The standard queries by name: the public functions of each package's ``queries`` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "functions",
    "kpis",
    "audits",
    "funnels",
    "experiments",
    "audiences",
    "reach",
    "incremental",
    "streaming",
    "models",
)


def standard_queries() -> dict[str, Query]:
    """Every query that takes a session and a folder of tables."""
    modules = [import_module(f"bandfunnel.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """The DuckDB SQL that states a query's result, or ``None`` for an estimate, a draw or a model."""
    package = query.__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), query.__name__.upper(), None)
