"""Split a table's history into loads in arrival order, to backfill or rebuild a stored table."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bandfunnel.functions.times import timestamp_ntz_literal
from bandfunnel.sources.stored import LoadId

BACKFILL_LOADS = 3


def compute_load_boundaries(df: DataFrame, column: str, num_loads: int) -> list[Column]:
    """Split a timestamp or ID range evenly and return the lower bound of each load after the first."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    boundaries = [
        min_value + (max_value - min_value) * index // num_loads
        for index in range(1, num_loads)
    ]
    return [
        timestamp_ntz_literal(value) if isinstance(value, datetime) else lit(value)
        for value in boundaries
    ]


def split_into_loads(
    df: DataFrame, column: str, num_loads: int = BACKFILL_LOADS
) -> Iterator[tuple[LoadId, DataFrame]]:
    """Yield all rows as consecutive loads, split by ranges of ``column``, which must not contain nulls."""
    remaining = df
    boundaries = compute_load_boundaries(df, column, num_loads)
    for index, boundary in enumerate(boundaries):
        yield LoadId("backfill", index), remaining.where(col(column) < boundary)
        remaining = df.where(col(column) >= boundary)
    yield LoadId("backfill", len(boundaries)), remaining
