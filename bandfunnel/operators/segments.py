"""Segments and slabs: labelling consumers by a KPI band and summarizing the KPI."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count, isnan, when

from bandfunnel.domain import KPI_NAMES, Band
from bandfunnel.functions.bands import (
    finite_or_null,
    in_band,
    is_finite,
    segment_flag,
    slab_label,
)
from bandfunnel.functions.measures import kpi_stats, kpi_summary
from bandfunnel.operators.filters import filter_kpi_band
from bandfunnel.operators.reshape import kpi_values
from bandfunnel.operators.skew import broadcast_if_small

SLAB_SUMMARY_SCHEMA = "segment_id int, slab string, kpi_count bigint, kpi_sum double, kpi_min double, kpi_max double, kpi_avg double"


def global_stats(df: DataFrame, column: str) -> DataFrame:
    """Return exactly one row with the column's count, sum, min, max, mean and population standard deviation."""
    return df.agg(*kpi_stats(column))


def grouped_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the column's count, sum, min, max and mean per key."""
    return df.groupBy(*keys).agg(*kpi_summary(column))


def segment_consumers(consumers: DataFrame, band: Band, kpi: str = "kpi1") -> DataFrame:
    """Add ``segment_id`` (1 inside the band, otherwise 0) and ``slab`` (the band's name, or null outside it)."""
    return consumers.withColumns(
        {"segment_id": segment_flag(kpi, band), "slab": slab_label(kpi, band)}
    )


def order_by_segment(df: DataFrame, *then_by: str) -> DataFrame:
    """Sort by segment. For large tables, pass secondary sort columns to avoid sending each segment to one task."""
    return df.orderBy("segment_id", *then_by)


def band_stats(consumers: DataFrame, band: Band, kpi: str = "kpi1") -> DataFrame:
    """Compute :func:`global_stats` for KPI values within the band."""
    return global_stats(filter_kpi_band(consumers, band, kpi), kpi)


def slab_summary(consumers: DataFrame, band: Band, kpi: str = "kpi1") -> DataFrame:
    """Return the band's slab label and KPI summary, or no rows if the band is empty.

    Rows are filtered before labelling because a predicate on the derived label cannot be pushed down.
    """
    members = segment_consumers(filter_kpi_band(consumers, band, kpi), band, kpi)
    return grouped_stats(members, ["segment_id", "slab"], kpi)


def segment_comparison(
    consumers: DataFrame, band: Band, kpi: str = "kpi1"
) -> DataFrame:
    """Count rows and summarize finite KPI values outside and inside the band, in that order."""
    segments = segment_consumers(consumers, band, kpi).groupBy("segment_id", "slab")
    return order_by_segment(
        segments.agg(count("*").alias("row_count"), *kpi_summary(finite_or_null(kpi)))
    )


def get_slab_members(
    consumers: DataFrame, slabs: DataFrame, kpis: Sequence[str] = KPI_NAMES
) -> DataFrame:
    """Return ``segment_id``, ``consumer_id`` and ``kpi_value`` for each consumer row and matching slab.

    Slabs may overlap. A slab with an unknown KPI, reversed bounds or a NaN bound matches no rows.
    """
    valid_slabs = slabs.where(
        col("kpi_name").isin(*kpis) & ~isnan("band_min") & ~isnan("band_max")
    )
    return (
        kpi_values(consumers, kpis, keep=["consumer_id"])
        .join(broadcast_if_small(valid_slabs), "kpi_name")
        .where(col("kpi_value").between(col("band_min"), col("band_max")))
        .select("segment_id", "consumer_id", "kpi_value")
    )


def get_matching_slab_ids(slabs: DataFrame, kpis: Sequence[str] = KPI_NAMES) -> Column:
    """Build an array of the ``segment_id`` values matching a consumer row. Slabs are collected and inlined in the plan."""
    match_exprs = [
        when(
            in_band(slab.kpi_name, Band(slab.band_min, slab.band_max)), slab.segment_id
        )
        for slab in slabs.where(col("kpi_name").isin(*kpis)).dropna().collect()
    ]
    return array_compact(array(*match_exprs).cast("array<bigint>"))


def slab_table_summary(consumers: DataFrame, slabs: DataFrame) -> DataFrame:
    """Compute statistics of finite KPI values for every slab, including empty ones, in one pass over consumers."""
    values = get_slab_members(consumers, slabs).where(is_finite("kpi_value"))
    stats = values.groupBy("segment_id").agg(*kpi_stats("kpi_value"))
    return (
        slabs.select("segment_id", "kpi_name")
        .join(stats, "segment_id", "left")
        .fillna(0, ["kpi_count", "kpi_sum"])
    )
