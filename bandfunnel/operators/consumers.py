"""Transformations for the consumer table, which contains duplicate ids, and its updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from bandfunnel.domain import KPI_NAMES, Band
from bandfunnel.functions.bands import finite_or_null, in_band
from bandfunnel.functions.times import min_timestamp
from bandfunnel.operators.filters import filter_kpi_band


def get_audience_rows(consumers: DataFrame, band: Band, kpi: str = "kpi1") -> DataFrame:
    """Return ``consumer_id`` and ``kpi`` for every row in the band, including duplicates."""
    return filter_kpi_band(consumers, band, kpi).select(
        "consumer_id", col(kpi).alias("kpi")
    )


def get_audience_members(
    consumers: DataFrame, band: Band, kpi: str = "kpi1"
) -> DataFrame:
    """Return one row per consumer in the band, with their maximum in-band KPI value."""
    return (
        filter_kpi_band(consumers, band, kpi)
        .groupBy("consumer_id")
        .agg(F.max(kpi).alias(kpi))
    )


def count_rows_per_consumer(audience: DataFrame, *extra_keys: str) -> DataFrame:
    """Count each consumer's rows as ``listings``. Weighting by this count is equivalent to joining every row."""
    return audience.groupBy("consumer_id", *extra_keys).agg(
        count("*").alias("listings")
    )


def count_band_rows_per_consumer(
    consumers: DataFrame, band: Band, kpi: str = "kpi1"
) -> DataFrame:
    """Apply :func:`count_rows_per_consumer` to the rows in a band."""
    return count_rows_per_consumer(filter_kpi_band(consumers, band, kpi))


def get_max_kpis(consumers: DataFrame, kpis: Sequence[str] = KPI_NAMES) -> DataFrame:
    """Return one row per consumer with the maximum finite value of each KPI, or null if there is none."""
    return consumers.groupBy("consumer_id").agg(
        *[F.max(finite_or_null(kpi)).alias(kpi) for kpi in kpis]
    )


def get_latest_updates(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each consumer's latest update by ``effective_ts``, breaking ties by the larger ``update_id``.

    This is a plain aggregation, so it is partially aggregated before the shuffle and also works on a stream.
    """
    latest = F.max(struct("effective_ts", "update_id", *columns))
    return (
        updates.groupBy("consumer_id")
        .agg(latest.alias("winner"))
        .select("consumer_id", "winner.*")
    )


def is_update_in_band(band: Band, kpi: str = "kpi1") -> Column:
    """Return whether an update leaves the account open and its KPI in the band; never null."""
    return coalesce(~col("is_closed") & in_band(kpi, band), lit(False))


def build_band_history(
    consumers: DataFrame, updates: DataFrame, band: Band
) -> DataFrame:
    """Build each consumer's band membership history, with ``is_inside`` as of each ``effective_ts``.

    Consumers with any row in the band are members from the minimum timestamp. Among updates with the same
    timestamp, the one with the largest ``update_id`` takes precedence.
    """
    changes = updates.groupBy("consumer_id", "effective_ts").agg(
        max_by(is_update_in_band(band), "update_id").alias("is_inside")
    )
    members = get_audience_members(consumers, band).select("consumer_id")
    return changes.unionByName(
        members.withColumns({"effective_ts": min_timestamp(), "is_inside": lit(True)})
    )
