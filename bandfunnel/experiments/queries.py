"""Standard lift and control group reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.domain import STANDARD_BAND, STANDARD_WINDOW
from bandfunnel.experiments import bootstrap, control_groups, lift
from bandfunnel.sources.tables import TableCatalog


def assign_control_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the standard audience with a fixed seed, holding out 10% of each slab."""
    return control_groups.assign_control_group(
        TableCatalog(spark, data_dir).consumers, STANDARD_BAND, seed=42
    )


def control_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's targeted and control groups on every KPI."""
    tables = TableCatalog(spark, data_dir)
    return control_groups.control_group_balance(tables.events, tables.consumers)


def control_group_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control members targeted at or after their holdout time, by the same campaign or another."""
    return control_groups.control_group_contamination(
        TableCatalog(spark, data_dir).events, STANDARD_WINDOW
    )


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's conversion rates, lift over control, incremental conversions and significance."""
    return lift.campaign_lift(TableCatalog(spark, data_dir).events, STANDARD_WINDOW)


def matched_control_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's lift against nearest-neighbor controls matched on the first KPI."""
    tables = TableCatalog(spark, data_dir)
    return lift.matched_control_lift(tables.events, tables.consumers)


def best_band_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band of the first KPI with the most incremental conversions for each campaign."""
    tables = TableCatalog(spark, data_dir)
    return lift.best_band_per_campaign(tables.events, tables.consumers)


def pooled_lift_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled lift across all campaigns and its bootstrap standard error."""
    return bootstrap.pooled_lift_bootstrap(TableCatalog(spark, data_dir).events)
