"""Standard audience reports over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.audiences import membership, selection
from bandfunnel.domain import STANDARD_BAND, STANDARD_WINDOW
from bandfunnel.settings import SHUFFLE_PARTITIONS
from bandfunnel.sources.scratch import new_scratch_path
from bandfunnel.sources.tables import TableCatalog


def audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standard audience to at most one text file per shuffle partition and read it back."""
    consumers = TableCatalog(spark, data_dir).consumers
    max_files = SHUFFLE_PARTITIONS.of(spark)
    return selection.export_audience(
        consumers, STANDARD_BAND, new_scratch_path(spark, "audience"), max_files
    )


def consumer_response_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's first KPI and campaign history for behavioural segmentation."""
    tables = TableCatalog(spark, data_dir)
    return selection.consumer_response_profile(tables.consumers, tables.events)


def untouched_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-band consumers who are eligible for a new campaign."""
    tables = TableCatalog(spark, data_dir)
    return selection.untouched_audience(
        tables.consumers, tables.events, STANDARD_BAND, STANDARD_WINDOW
    )


def band_membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each consumer belonged to the standard audience."""
    tables = TableCatalog(spark, data_dir)
    return membership.band_membership_periods(
        tables.consumers, tables.updates, STANDARD_BAND
    )


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consumers who moved below, into and above the band since the initial snapshot."""
    tables = TableCatalog(spark, data_dir)
    return membership.band_migration(tables.consumers, tables.updates, STANDARD_BAND)
