"""Queries that replay source tables through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.domain import (
    BY_TIME,
    STANDARD_BAND,
    STANDARD_WINDOW,
    UNIQUE,
    WIDE_BAND,
    Funnel,
)
from bandfunnel.sources.scratch import new_scratch_path
from bandfunnel.sources.tables import TableCatalog
from bandfunnel.streaming.audience import LiveAudience
from bandfunnel.streaming.funnels import HourlyFunnel, RunningFunnel
from bandfunnel.streaming.journeys import ContactBurstDetector, ConversionMatcher
from bandfunnel.streaming.replay import replay
from bandfunnel.streaming.staging import EventStagingJob


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally stage the event export files into a typed table."""
    return replay(
        EventStagingJob(spark, new_scratch_path(spark, "event-staging")),
        TableCatalog(spark, data_dir),
    )


def stream_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's events in the standard window for consumers in the ``kpi2`` band."""
    tables = TableCatalog(spark, data_dir)
    funnel = Funnel(BY_TIME, STANDARD_BAND, STANDARD_WINDOW)
    return replay(
        RunningFunnel(
            spark, new_scratch_path(spark, "running-funnel"), tables.consumers, funnel
        ),
        tables,
    )


def stream_unique_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's distinct-consumer funnel, deduplicating reminders and redelivered events."""
    tables = TableCatalog(spark, data_dir)
    funnel = Funnel(UNIQUE, WIDE_BAND, STANDARD_WINDOW)
    return replay(
        RunningFunnel(
            spark, new_scratch_path(spark, "unique-funnel"), tables.consumers, funnel
        ),
        tables,
    )


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's hourly funnel, excluding events that arrived more than two days late."""
    return replay(
        HourlyFunnel(spark, new_scratch_path(spark, "hourly-funnel")),
        TableCatalog(spark, data_dir),
    )


def stream_conversion_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the first targeting event per consumer and campaign to the next conversion within 14 days."""
    return replay(
        ConversionMatcher(spark, new_scratch_path(spark, "conversion-match")),
        TableCatalog(spark, data_dir),
    )


def stream_live_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the standard band after applying all KPI updates."""
    tables = TableCatalog(spark, data_dir)
    return replay(
        LiveAudience(
            spark,
            new_scratch_path(spark, "live-audience"),
            tables.consumers,
            STANDARD_BAND,
        ),
        tables,
    )


def stream_contact_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more contacts to a consumer, each within an hour of the previous one."""
    return replay(
        ContactBurstDetector(spark, new_scratch_path(spark, "contact-bursts")),
        TableCatalog(spark, data_dir),
    )
