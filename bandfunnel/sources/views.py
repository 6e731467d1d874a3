"""Helpers for running ad hoc SQL against temporary views."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, /, **parameters: Any) -> DataFrame:
    """Run a parameterized statement, binding ``:name`` markers as values to prevent SQL injection.

    A naive ``datetime`` is bound as a string, which Spark compares with event times as a wall-clock
    time. Binding it directly would shift it according to the system and session time zones.
    """
    bind_values = {
        name: (
            value.isoformat(sep=" ")
            if isinstance(value, datetime) and value.tzinfo is None
            else value
        )
        for name, value in parameters.items()
    }
    return spark.sql(text, args=bind_values)


def cache_table(table: DataFrame, name: str) -> DataFrame:
    """Register a temporary view and cache it lazily until :func:`release_table` is called."""
    register_views(**{name: table})
    table.sparkSession.catalog.cacheTable(name)
    return table.sparkSession.table(name)


def release_table(spark: SparkSession, name: str) -> None:
    """Uncache a table. Its view stays registered."""
    spark.catalog.uncacheTable(name)


@contextmanager
def cached_table(table: DataFrame, name: str) -> Iterator[DataFrame]:
    """Register a temporary view and cache it for the duration of a ``with`` block."""
    cached_df = cache_table(table, name)
    try:
        yield cached_df
    finally:
        release_table(table.sparkSession, name)
