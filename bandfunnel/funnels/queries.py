"""Entry points that run the standard funnel reports on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandfunnel.domain import STANDARD_BAND, STANDARD_WINDOW, WIDE_BAND
from bandfunnel.funnels import attribution, breakdowns, journeys, trends
from bandfunnel.sources.tables import TableCatalog


def funnel_by_slab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's funnel for each band in the slab table."""
    tables = TableCatalog(spark, data_dir)
    return breakdowns.funnel_by_slab(
        tables.events, tables.consumers, tables.slabs, STANDARD_WINDOW
    )


def top_campaigns_per_slab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three campaigns by conversion rate in each slab."""
    tables = TableCatalog(spark, data_dir)
    return breakdowns.top_campaigns_per_slab(
        tables.events, tables.consumers, tables.slabs, STANDARD_WINDOW
    )


def funnel_variants_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three funnel variants to show where their definitions produce different counts."""
    tables = TableCatalog(spark, data_dir)
    return breakdowns.funnel_variants_compared(
        tables.events, tables.consumers, STANDARD_BAND, WIDE_BAND, STANDARD_WINDOW
    )


def funnel_as_of_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's funnel using audience membership as of event time."""
    tables = TableCatalog(spark, data_dir)
    return breakdowns.funnel_as_of_kpi(
        tables.events, tables.consumers, tables.updates, STANDARD_BAND, STANDARD_WINDOW
    )


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's gap-filled daily funnel with running totals."""
    return trends.daily_funnel_trend(TableCatalog(spark, data_dir).events)


def weekly_unique_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct consumers by campaign and week, with deduplicated subtotals."""
    return trends.weekly_unique_totals(TableCatalog(spark, data_dir).events)


def rolling_unique_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct-consumer funnel over a 14-day window that slides daily."""
    return trends.rolling_unique_funnel(TableCatalog(spark, data_dir).events)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversions within 14 days of group entry and the median time to convert."""
    return journeys.ordered_funnel(TableCatalog(spark, data_dir).events)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the campaign that last contacted the consumer."""
    return attribution.last_touch_attribution(TableCatalog(spark, data_dir).events)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign credit by splitting each conversion across all contacts in the preceding 14 days."""
    return attribution.multi_touch_attribution(TableCatalog(spark, data_dir).events)


def conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's 14-day cumulative conversion curve as of the latest load."""
    events = TableCatalog(spark, data_dir).events
    (max_received_ts,) = events.agg(F.max("received_ts")).first()
    return journeys.conversion_curve(
        events, observed_until=max_received_ts or datetime.min
    )


def converter_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat converters per week for each weekly cohort of first-time converters."""
    return trends.converter_cohorts(TableCatalog(spark, data_dir).events)


def contact_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate at each successive contact, to help decide how many reminders to send."""
    return journeys.contact_frequency_response(TableCatalog(spark, data_dir).events)
