"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Convert a mapping of names to columns or literals into a list of aliased columns."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into ``rows``, each a mapping of names to columns or literals."""
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]
