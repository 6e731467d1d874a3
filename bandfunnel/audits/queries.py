"""Standard audits over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.audits import coverage, deliveries, pressure, spellings
from bandfunnel.domain import STANDARD_BAND, STANDARD_WINDOW
from bandfunnel.sources.archive import read_line_tables
from bandfunnel.sources.tables import TableCatalog


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistent field counts, blank lines and duplicate lines in each export file."""
    return deliveries.export_file_audit(read_line_tables(spark, data_dir))


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving events changed the window's counts, to help decide when a report is reliable."""
    return deliveries.late_event_restatement(
        TableCatalog(spark, data_dir).events, STANDARD_WINDOW
    )


def repeated_consumer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate consumers and the extra funnel pairs they cause."""
    tables = TableCatalog(spark, data_dir)
    return coverage.repeated_consumer_audit(
        tables.consumers, tables.events, STANDARD_BAND, STANDARD_WINDOW
    )


def key_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer IDs and campaign names with spelling variants and suggest a canonical spelling for each."""
    tables = TableCatalog(spark, data_dir)
    return spellings.key_spelling_audit(tables.events, tables.consumers)


def funnel_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's included and excluded funnel events, broken down by exclusion reason."""
    tables = TableCatalog(spark, data_dir)
    return coverage.funnel_loss_audit(
        tables.events, tables.consumers, STANDARD_BAND, STANDARD_WINDOW
    )


def contact_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's contacts that exceeded the frequency cap of three per consumer in seven days."""
    return pressure.contact_cap_breaches(TableCatalog(spark, data_dir).events)
