"""Standard KPI distribution reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.domain import STANDARD_BAND
from bandfunnel.kpis import bands, distribution, drift
from bandfunnel.sources.tables import TableCatalog


def kpi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field position in the wide KPI export to help decide which KPIs to stage."""
    return distribution.kpi_profile(
        TableCatalog(spark, data_dir).read("wide_kpi_lines")
    )


def kpi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the two audience KPIs, with bucket width 10 and running totals, for audience sizing."""
    return distribution.kpi_histogram(
        TableCatalog(spark, data_dir).consumers, ["kpi1", "kpi2"]
    )


def kpi_decile_slabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each KPI into deciles of nearly equal size, with exact boundaries."""
    return distribution.kpi_decile_slabs(TableCatalog(spark, data_dir).consumers)


def approx_kpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each KPI's percentiles to help choose bounds for a target audience size."""
    return distribution.approx_kpi_quantiles(TableCatalog(spark, data_dir).consumers)


def kpi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to identify KPIs that would select similar audiences."""
    return distribution.kpi_correlations(TableCatalog(spark, data_dir).consumers)


def kpi_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the first two KPIs by band position to compare the audiences they select."""
    return bands.kpi_band_crosstab(
        TableCatalog(spark, data_dir).consumers, STANDARD_BAND
    )


def trimmed_kpi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a band for each KPI by iteratively removing outliers beyond three standard deviations."""
    return bands.trimmed_kpi_band(TableCatalog(spark, data_dir).consumers)


def kpi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each KPI's distribution drift since the snapshot to detect when bands need recalibration."""
    tables = TableCatalog(spark, data_dir)
    return drift.kpi_drift(tables.consumers, tables.updates)
