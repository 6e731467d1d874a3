"""Standard reach reports run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.domain import STANDARD_BAND, STANDARD_WINDOW, WIDE_BAND
from bandfunnel.operators.filters import filter_time_window
from bandfunnel.reach import coverage, overlap, sketches
from bandfunnel.sources.scratch import new_scratch_path
from bandfunnel.sources.tables import TableCatalog


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise campaign overlap for consumers targeted in the window."""
    return overlap.campaign_overlap(
        filter_time_window(TableCatalog(spark, data_dir).events, STANDARD_WINDOW)
    )


def campaign_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns that share audiences and therefore need a common control group."""
    return overlap.campaign_overlap_groups(TableCatalog(spark, data_dir).events)


def widest_reach_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten campaigns by incremental reach within the standard audience."""
    tables = TableCatalog(spark, data_dir)
    return coverage.widest_reach_campaigns(
        tables.events, tables.consumers, STANDARD_BAND, STANDARD_WINDOW
    )


def approx_unique_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's funnel of distinct consumers."""
    tables = TableCatalog(spark, data_dir)
    return sketches.approx_unique_funnel(
        tables.events, tables.consumers, WIDE_BAND, STANDARD_WINDOW
    )


def approx_reach_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's reach over each request's date range from stored daily sketches."""
    tables = TableCatalog(spark, data_dir)
    sketch_path = new_scratch_path(spark, "daily-sketches")
    sketches.write_daily_sketches(tables.events, sketch_path)
    return sketches.estimate_reach_by_window(
        sketches.read_daily_sketches(spark, sketch_path), tables.requests
    )


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the 30 largest campaigns."""
    return sketches.approx_campaign_overlap(TableCatalog(spark, data_dir).events)


def approx_heavy_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as house and test accounts, with at least 0.1% of all events."""
    return sketches.approx_heavy_consumers(TableCatalog(spark, data_dir).events)
