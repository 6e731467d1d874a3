"""Reports computed directly from the text exports.

Each job fails if the output directory already exists. Malformed lines also fail the job unless
``on_error`` is set to drop them.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from bandfunnel.domain import BY_DAY, BY_TIME, STAGES, Band, Funnel, TimeWindow
from bandfunnel.operators.consumers import count_band_rows_per_consumer
from bandfunnel.operators.filters import filter_text_window
from bandfunnel.operators.funnel import compute_audience_funnel, compute_campaign_funnel
from bandfunnel.operators.segments import band_stats, slab_summary
from bandfunnel.sources.exports import (
    EVENT_EXPORT,
    KPI_EXPORT,
    OnError,
    parse_lines,
    scan_text,
)
from bandfunnel.sources.files import Location
from bandfunnel.sources.sinks import write_report, write_report_parts, write_stats_lines


def write_band_stats(
    spark: SparkSession,
    band: Band,
    kpi_path: str,
    output_path: str,
    on_error: OnError = OnError.FAIL,
) -> None:
    """Write six statistics of the first KPI within a band, one per line.

    Each input line must have a second KPI field, but only the first is validated.
    """
    Location(spark, output_path).require_absent()
    consumers = parse_lines(
        scan_text(spark, kpi_path), KPI_EXPORT.only("kpi1"), on_error=on_error
    )
    write_stats_lines(band_stats(consumers, band), output_path)


def write_slab_summary(
    spark: SparkSession,
    band: Band,
    kpi_path: str,
    output_path: str,
    on_error: OnError = OnError.FAIL,
    single_file: bool = True,
) -> None:
    """Label a band of the first KPI as a slab and write its summary."""
    Location(spark, output_path).require_absent()
    consumers = parse_lines(scan_text(spark, kpi_path), KPI_EXPORT, on_error=on_error)
    write_fn = write_report if single_file else write_report_parts
    write_fn(slab_summary(consumers, band), output_path)


def write_funnel_by_time(
    spark: SparkSession,
    band: Band,
    window: TimeWindow,
    kpi_path: str,
    event_path: str,
    output_path: str,
    on_error: OnError = OnError.FAIL,
) -> None:
    """Write each campaign's event counts for a band of the second KPI, applying the window at one-second precision.

    Timestamps and codes are compared as strings, so an event is malformed only if it has too few fields,
    and the code ``05`` matches no stage.
    """
    Location(spark, output_path).require_absent()
    consumers = parse_lines(
        scan_text(spark, kpi_path),
        KPI_EXPORT.only("consumer_id", BY_TIME.kpi),
        on_error=on_error,
    )
    events = parse_lines(
        scan_text(spark, event_path), EVENT_EXPORT.as_text(), on_error=on_error
    )

    raw_code = col("event_type_id")
    stage_code = when(
        raw_code.isin([str(code) for code in STAGES.values()]), raw_code.try_cast("int")
    )
    window_events = filter_text_window(events, window).withColumn(
        "event_type_id", stage_code
    )
    write_report(
        compute_audience_funnel(
            window_events, count_band_rows_per_consumer(consumers, band, BY_TIME.kpi)
        ),
        output_path,
    )


def write_funnel_by_day(
    spark: SparkSession,
    band: Band,
    window: TimeWindow,
    kpi_path: str,
    event_path: str,
    output_path: str,
    on_error: OnError = OnError.FAIL,
) -> None:
    """Write each campaign's event counts for a band of the first KPI, applying the window at day precision."""
    Location(spark, output_path).require_absent()
    consumers = parse_lines(scan_text(spark, kpi_path), KPI_EXPORT, on_error=on_error)
    events = parse_lines(scan_text(spark, event_path), EVENT_EXPORT, on_error=on_error)
    write_report(
        compute_campaign_funnel(events, consumers, Funnel(BY_DAY, band, window)),
        output_path,
    )
