"""Aggregate expressions shared across reports: KPI statistics and funnel counts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    when,
)

from bandfunnel.domain import CONVERTED, STAGES, TARGETED
from bandfunnel.functions.columns import ColumnOrName


def population_stddev(value: ColumnOrName) -> Column:
    """Return the population standard deviation, exactly 0 for identical values regardless of partitioning."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def kpi_summary(value: ColumnOrName) -> list[Column]:
    """Return count, sum, min, max and mean. With no non-null values, count and sum are 0 and the rest are null."""
    return [
        count(value).alias("kpi_count"),
        coalesce(F.sum(value), lit(0.0)).alias("kpi_sum"),
        F.min(value).alias("kpi_min"),
        F.max(value).alias("kpi_max"),
        avg(value).alias("kpi_avg"),
    ]


def kpi_stats(value: ColumnOrName) -> list[Column]:
    """Return the :func:`kpi_summary` aggregates followed by the population standard deviation."""
    return [*kpi_summary(value), population_stddev(value).alias("kpi_stddev")]


def has_code(*codes: int) -> Column:
    """Return whether the event code is in ``codes``, or null if the event code is null."""
    return col("event_type_id").isin(*codes)


def is_stage() -> Column:
    """Return whether the event belongs to one of the four funnel stages."""
    return has_code(*STAGES.values())


def group_name() -> Column:
    """Return the experiment group of a funnel stage event: ``targeted`` or ``cg``."""
    return when(has_code(TARGETED, CONVERTED), "targeted").otherwise("cg")


def event_time_if_code(*codes: int) -> Column:
    """Return the event timestamp if the event code is in ``codes``, otherwise null."""
    return when(has_code(*codes), col("event_ts"))


def stage_counts(codes: Mapping[str, int] = STAGES) -> list[Column]:
    """Count events per stage. Unlike a pivot, this returns 0 rather than null for a stage with no events."""
    return [count_if(has_code(code)).alias(stage) for stage, code in codes.items()]


def total(value: ColumnOrName) -> Column:
    """Sum a count column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def stage_totals(count_col: str) -> list[Column]:
    """Sum ``count_col`` per stage over rows pre-aggregated by event code."""
    return [
        total(when(has_code(code), col(count_col))).alias(stage)
        for stage, code in STAGES.items()
    ]


def snap_to_zero(value: Column, tolerance: float = 1e-12) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to suppress floating-point error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)
