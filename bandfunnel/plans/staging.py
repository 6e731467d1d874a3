"""Stage the text exports as typed Parquet tables and build reports from them.

Parsing is the most expensive part of a report, so exports used by multiple reports are staged first.
Each job fails if the output directory already exists. Malformed lines also fail the job unless
``on_error`` is set to drop them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.domain import UNIQUE, Band, TimeWindow
from bandfunnel.functions.times import epoch_millis
from bandfunnel.operators.consumers import count_band_rows_per_consumer
from bandfunnel.operators.filters import filter_epoch_window
from bandfunnel.operators.funnel import compute_audience_funnel
from bandfunnel.operators.segments import slab_summary
from bandfunnel.sources.exports import (
    Dialect,
    OnError,
    read_campaign_events,
    read_selected_kpis,
)
from bandfunnel.sources.files import Location
from bandfunnel.sources.sinks import write_parquet, write_report
from bandfunnel.sources.tables import scan_parquet
from bandfunnel.sources.views import register_views

# Staged table names (used for both SQL views and directories), followed by the sibling report directory names.
STAGED_KPIS = "staged_kpis"
STAGED_EVENTS = "staged_events"
SLAB_SUMMARY = "slab_summary"
UNIQUE_FUNNEL = "unique_funnel"


def prepare_events_for_staging(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert ``event_ts``, interpreted in time zone ``zone``, to epoch milliseconds in ``event_date``."""
    return events.select(
        "consumer_id",
        "campaign_name",
        epoch_millis("event_ts", zone).alias("event_date"),
        "event_type_id",
    )


def _stage(df: DataFrame, path: str, view: str) -> DataFrame:
    Location(df.sparkSession, path).require_absent()
    write_parquet(df, path)
    staged_df = scan_parquet(df.sparkSession, path)
    register_views(**{view: staged_df})
    return staged_df


def stage_kpis(
    spark: SparkSession,
    kpi_path: str,
    output_path: str,
    positions: Sequence[int] = (1, 2),
    on_error: OnError = OnError.FAIL,
    view: str = STAGED_KPIS,
) -> DataFrame:
    """Stage the wide KPI export's fields at ``positions`` as Parquet, and reload the table as a view."""
    return _stage(
        read_selected_kpis(spark, kpi_path, positions, on_error), output_path, view
    )


def stage_events(
    spark: SparkSession,
    event_path: str,
    output_path: str,
    on_error: OnError = OnError.FAIL,
    zone: str = "UTC",
    view: str = STAGED_EVENTS,
) -> DataFrame:
    """Stage the event export as Parquet, with timestamps in epoch milliseconds, and reload the table as a view."""
    events = read_campaign_events(spark, event_path, Dialect.PLAIN, on_error)
    return _stage(prepare_events_for_staging(events, zone), output_path, view)


def stage_exports(
    spark: SparkSession,
    kpi_path: str,
    event_path: str,
    output_path: str,
    positions: Sequence[int] = (1, 2),
    on_error: OnError = OnError.FAIL,
    zone: str = "UTC",
) -> tuple[DataFrame, DataFrame]:
    """Stage both exports in one directory and return the reloaded KPI and event tables."""
    Location(spark, output_path).require_absent()
    return (
        stage_kpis(
            spark, kpi_path, f"{output_path}/{STAGED_KPIS}", positions, on_error
        ),
        stage_events(
            spark, event_path, f"{output_path}/{STAGED_EVENTS}", on_error, zone
        ),
    )


def write_staged_slab_summary(
    spark: SparkSession,
    band: Band,
    kpi_path: str,
    output_path: str,
    positions: Sequence[int] = (1, 2),
    on_error: OnError = OnError.FAIL,
) -> None:
    """Stage the wide KPI export, then write the slab summary of the first selected KPI from the staged table."""
    Location(spark, output_path).require_absent()
    consumers = stage_kpis(
        spark, kpi_path, f"{output_path}/{STAGED_KPIS}", positions, on_error
    )
    write_report(slab_summary(consumers, band), f"{output_path}/{SLAB_SUMMARY}")


def write_staged_reports(
    spark: SparkSession,
    slab_band: Band,
    band: Band,
    window: TimeWindow,
    kpi_path: str,
    event_path: str,
    output_path: str,
    positions: Sequence[int] = (1, 2),
    on_error: OnError = OnError.FAIL,
    zone: str = "UTC",
) -> None:
    """Stage both exports, then write a slab summary and each campaign's funnel of distinct consumers.

    The summary uses ``slab_band`` and the funnel uses ``band``; both apply to the first selected KPI.
    """
    consumers, events = stage_exports(
        spark, kpi_path, event_path, output_path, positions, on_error, zone
    )
    _write_reports(consumers, events, slab_band, band, window, output_path, zone)


def report_from_staged(
    spark: SparkSession,
    band: Band,
    window: TimeWindow,
    staged_kpi_path: str,
    staged_event_path: str,
    output_path: str,
    zone: str = "UTC",
) -> None:
    """Write a band's slab summary and its funnel of distinct consumers from previously staged tables.

    The exports are not read again, and the staged tables are not modified.
    """
    Location(spark, output_path).require_absent()
    consumers = scan_parquet(spark, staged_kpi_path)
    events = scan_parquet(spark, staged_event_path)
    _write_reports(consumers, events, band, band, window, output_path, zone)


def _write_reports(
    consumers: DataFrame,
    events: DataFrame,
    slab_band: Band,
    band: Band,
    window: TimeWindow,
    output_path: str,
    zone: str,
) -> None:
    write_report(slab_summary(consumers, slab_band), f"{output_path}/{SLAB_SUMMARY}")
    window_events = filter_epoch_window(events, window, zone=zone)
    funnel = compute_audience_funnel(
        window_events,
        count_band_rows_per_consumer(consumers, band, UNIQUE.kpi),
        unique=True,
    )
    write_report(funnel, f"{output_path}/{UNIQUE_FUNNEL}")
