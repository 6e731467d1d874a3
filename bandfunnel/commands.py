"""Jobs exposed as CLI commands. Each takes a Spark session, paths and plain Python values."""

import json
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.audiences import selection
from bandfunnel.catalog import standard_queries
from bandfunnel.domain import (
    FUNNEL_KINDS,
    STANDARD_BAND,
    STANDARD_WINDOW,
    Band,
    Funnel,
    TimeWindow,
)
from bandfunnel.incremental.consumers import ConsumerStore
from bandfunnel.incremental.events import DailyFunnelStore, EventStore
from bandfunnel.operators.consumers import count_band_rows_per_consumer
from bandfunnel.plans import quarantine, reports, requests, staging
from bandfunnel.plans.statements import InputTable, query_inputs, write_sql_report
from bandfunnel.sources.archive import archive_export, read_line_tables
from bandfunnel.sources.exports import OnError
from bandfunnel.sources.files import Location
from bandfunnel.sources.scratch import temporary_working_files
from bandfunnel.sources.sinks import write_parquet
from bandfunnel.sources.stored import LoadId
from bandfunnel.sources.tables import SCHEMAS, TableCatalog, scan_parquet
from bandfunnel.streaming.audience import LiveAudience
from bandfunnel.streaming.funnels import HourlyFunnel, RunningFunnel
from bandfunnel.streaming.job import StreamJob
from bandfunnel.streaming.journeys import ContactBurstDetector, ConversionMatcher
from bandfunnel.streaming.staging import EventStagingJob

# Streaming jobs that need only their input stream.
_SIMPLE_STREAM_JOBS = {
    "stage-events": EventStagingJob,
    "hourly-funnel": HourlyFunnel,
    "conversion-match": ConversionMatcher,
    "contact-bursts": ContactBurstDetector,
}
STREAMS = (*_SIMPLE_STREAM_JOBS, "funnel", "live-audience")


def run_query(
    spark: SparkSession, query: str, tables: str, output_path: str | None = None
) -> None:
    """Run a standard query on a directory of tables; write its result as Parquet, or print its first rows."""
    with temporary_working_files(spark):
        _show_or_write(
            spark, lambda: standard_queries()[query](spark, tables), output_path
        )


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: str | None = None,
    text_inputs: Sequence[Sequence[str]] | None = None,
    staged_inputs: Sequence[Sequence[str]] | None = None,
    parameters: str = "{}",
    on_error: OnError = OnError.FAIL,
    output_path: str | None = None,
    output_format: str = "parquet",
) -> None:
    """Run SQL over text exports, staged tables or a directory of tables; write its result, or print its first rows."""
    paths = {name: TableCatalog(spark, tables).path(name) for name in SCHEMAS if tables}
    inputs = {
        name: InputTable(path)
        for name, path in paths.items()
        if Location(spark, path).exists()
    }
    inputs |= {
        name: InputTable(*source)
        for name, *source in [*(text_inputs or []), *(staged_inputs or [])]
    }
    sql_params = json.loads(parameters)
    if output_path is None or output_format == "parquet":
        _show_or_write(
            spark,
            lambda: query_inputs(spark, statement, inputs, sql_params, on_error),
            output_path,
        )
    else:
        write_sql_report(
            spark,
            statement,
            inputs,
            output_path,
            sql_params,
            on_error,
            single_file=output_format == "text",
        )


def sort_out_lines(spark: SparkSession, tables: str, output_path: str) -> None:
    """Validate archived export lines and route them to accepted or quarantined outputs."""
    quarantine.validate_and_route_lines(
        spark, read_line_tables(spark, tables), output_path
    )


def run_requests(spark: SparkSession, tables: str, output_path: str) -> None:
    """Write a funnel report for every request in the request table; rerun to resume after an interruption."""
    catalog = TableCatalog(spark, tables)
    requests.run_requests(
        catalog.requests, catalog.events, catalog.consumers, output_path
    )


def export_audience(
    spark: SparkSession,
    band: Band,
    consumer_path: str,
    output_path: str,
    max_files: int | None = None,
) -> None:
    """Export the consumers whose first KPI is in the band to a directory of text files."""
    selection.export_audience(
        scan_parquet(spark, consumer_path), band, output_path, max_files
    )


def merge_updates(
    spark: SparkSession, store_path: str, load_path: str, consumer_path: str
) -> None:
    """Merge a batch of KPI updates into the consumer store, which is initialized from the consumer table."""
    store = ConsumerStore(spark, store_path)
    store.initialize(scan_parquet(spark, consumer_path))
    store.merge(*_read_load(spark, load_path))


def merge_events(spark: SparkSession, store_path: str, load_path: str) -> None:
    """Merge a batch of events into the event store."""
    EventStore(spark, store_path).merge(*_read_load(spark, load_path))


def compact_events(spark: SparkSession, store_path: str, min_parts: int = 8) -> None:
    """Compact each fragmented daily partition into a single part and print the superseded directories."""
    table = EventStore(spark, store_path).table
    table.compact(min_parts)
    print(*table.clean_up(), sep="\n")


def purge_events(
    spark: SparkSession, store_path: str, update_path: str, first_day: date
) -> None:
    """Purge expired and closed-account events, and print the superseded directories that still contain them."""
    print(
        *EventStore(spark, store_path).purge(
            scan_parquet(spark, update_path), first_day
        ),
        sep="\n",
    )


def refresh_funnel(
    spark: SparkSession, band: Band, store_path: str, load_path: str, consumer_path: str
) -> None:
    """Merge a batch of events into the stored daily funnel for a band of the first KPI."""
    band_row_counts = count_band_rows_per_consumer(
        scan_parquet(spark, consumer_path), band
    )
    DailyFunnelStore(spark, store_path).merge(
        *_read_load(spark, load_path), band_row_counts
    )


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox_path: str,
    store_path: str,
    consumer_path: str | None = None,
    kind: str = "by_time",
    band: Band = STANDARD_BAND,
    window: TimeWindow = STANDARD_WINDOW,
    max_files: int | None = None,
    keep_running: bool = True,
) -> None:
    """Start or resume a streaming job that processes files arriving in a directory."""
    job = _create_stream_job(
        spark,
        stream,
        store_path,
        consumer_path,
        Funnel(FUNNEL_KINDS[kind], band, window),
    )
    trigger = {} if keep_running else {"availableNow": True}
    job.watch(inbox_path, max_files, **trigger).awaitTermination()


def _create_stream_job(
    spark: SparkSession,
    name: str,
    store_path: str,
    consumer_path: str | None,
    funnel: Funnel,
) -> StreamJob:
    if name in _SIMPLE_STREAM_JOBS:
        return _SIMPLE_STREAM_JOBS[name](spark, store_path)
    if consumer_path is None:
        raise ValueError(f"the stream {name} needs the consumer table")
    consumers = scan_parquet(spark, consumer_path)
    if name == "funnel":
        return RunningFunnel(spark, store_path, consumers, funnel)
    return LiveAudience(spark, store_path, consumers, funnel.band)


def _read_load(spark: SparkSession, path: str) -> tuple[LoadId, DataFrame]:
    """Return a load's ID and data. The ID is the full path, so merging the same path again is a no-op."""
    return LoadId(Location(spark, path).full_path), scan_parquet(spark, path)


def _show_or_write(
    spark: SparkSession, build_result: Callable[[], DataFrame], output_path: str | None
) -> None:
    if output_path is None:
        build_result().show(truncate=False)
    else:
        Location(spark, output_path).require_absent()
        write_parquet(build_result(), output_path)


COMMANDS: dict[str, Callable[..., Any]] = {
    "band-stats": reports.write_band_stats,
    "slab-summary": reports.write_slab_summary,
    "funnel-by-time": reports.write_funnel_by_time,
    "funnel-by-day": reports.write_funnel_by_day,
    "stage-kpis": staging.stage_kpis,
    "stage-events": staging.stage_events,
    "staged-slab-summary": staging.write_staged_slab_summary,
    "staged-reports": staging.write_staged_reports,
    "report-staged": staging.report_from_staged,
    "archive": archive_export,
    "quarantine": sort_out_lines,
    "requests": run_requests,
    "export-audience": export_audience,
    "merge-updates": merge_updates,
    "merge-events": merge_events,
    "compact-events": compact_events,
    "purge-events": purge_events,
    "refresh-funnel": refresh_funnel,
    "stream": run_stream,
    "query": run_query,
    "sql": run_sql,
}
