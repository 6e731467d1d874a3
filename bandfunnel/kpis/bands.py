"""Compare KPI bands and derive them from the data."""

from collections.abc import Mapping, Sequence
from sys import float_info

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    struct,
)

from bandfunnel.domain import KPI_NAMES, Band
from bandfunnel.functions.bands import band_position
from bandfunnel.functions.measures import kpi_stats
from bandfunnel.sources.tables import create_literal_df

_TRIMMED_SCHEMA = (
    "kpi_name string, rounds int, removed_count bigint, "
    "kpi_count bigint, kpi_sum double, kpi_min double, kpi_max double, kpi_avg double, kpi_stddev double"
)
_EMPTY_STATS = Row(
    kpi_count=0, kpi_sum=0.0, kpi_min=None, kpi_max=None, kpi_avg=None, kpi_stddev=None
)


def kpi_band_crosstab(
    consumers: DataFrame, band: Band, kpis: Sequence[str] = ("kpi1", "kpi2")
) -> DataFrame:
    """Count rows and distinct consumers by each KPI's band position: below, inside, above or unknown."""
    position_cols = [band_position(kpi, band).alias(f"{kpi}_place") for kpi in kpis]
    return consumers.groupBy(*position_cols).agg(
        count("*").alias("row_count"),
        count_distinct("consumer_id").alias("consumer_count"),
    )


def trimmed_kpi_band(
    consumers: DataFrame,
    kpis: Sequence[str] = KPI_NAMES,
    num_stddevs: float = 3.0,
    max_rounds: int = 10,
) -> DataFrame:
    """Compute each KPI's statistics after removing outliers by iterative sigma clipping.

    Each round removes values more than ``num_stddevs`` standard deviations from the mean of the remaining
    values. Clipping stops when nothing is removed or after ``max_rounds``; the result includes the number of
    rounds and of removed values. Each round is one scan of the KPIs that have not converged, and collects only
    their statistics.
    """
    initial_stats = _compute_band_stats(
        consumers, dict.fromkeys(kpis, Band(-float_info.max, float_info.max))
    )
    stats, rounds = dict(initial_stats), dict.fromkeys(kpis, 0)

    for _ in range(max_rounds):
        bands = {
            kpi: trim_band
            for kpi in kpis
            if (trim_band := _next_trim_band(stats[kpi], num_stddevs))
        }
        if not bands:
            break
        stats |= _compute_band_stats(consumers, bands)
        rounds |= {kpi: rounds[kpi] + 1 for kpi in bands}

    rows = [
        (
            kpi,
            rounds[kpi],
            initial_stats[kpi].kpi_count - stats[kpi].kpi_count,
            *stats[kpi],
        )
        for kpi in kpis
    ]
    return create_literal_df(consumers.sparkSession, rows, _TRIMMED_SCHEMA)


def _compute_band_stats(
    consumers: DataFrame, bands: Mapping[str, Band]
) -> dict[str, Row]:
    # Pass the bounds as array literals so every round reuses the same generated code instead of recompiling.
    lower_bound = get(lit([band.low for band in bands.values()]), "position")
    upper_bound = get(lit([band.high for band in bands.values()]), "position")
    values = consumers.select(posexplode(array(*bands)).alias("position", "value"))
    in_band_values = values.where(col("value").between(lower_bound, upper_bound))
    stats = dict(
        in_band_values.groupBy("position").agg(struct(*kpi_stats("value"))).collect()
    )
    return {
        kpi: stats.get(position, _EMPTY_STATS) for position, kpi in enumerate(bands)
    }


def _next_trim_band(stats: Row, num_stddevs: float) -> Band | None:
    """Return the band to keep in the next round, or ``None`` if no values would be removed."""
    if not stats.kpi_stddev:
        return None
    margin = num_stddevs * stats.kpi_stddev
    trim_band = Band(
        max(stats.kpi_min, stats.kpi_avg - margin),
        min(stats.kpi_max, stats.kpi_avg + margin),
    )
    return None if trim_band == Band(stats.kpi_min, stats.kpi_max) else trim_band
