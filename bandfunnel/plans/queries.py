"""End-to-end jobs run on a directory of tables with the standard band and window.

Each query restores the archived exports as text files, runs its job with malformed lines dropped,
writes the output to shared scratch storage, and returns it as a DataFrame.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from bandfunnel.domain import (
    STANDARD_BAND,
    STANDARD_WINDOW,
    WIDE_BAND,
    Band,
    TimeWindow,
)
from bandfunnel.operators import filters
from bandfunnel.operators.funnel import FUNNEL_SCHEMA
from bandfunnel.operators.segments import SLAB_SUMMARY_SCHEMA
from bandfunnel.plans import quarantine, reports, requests, staging
from bandfunnel.plans.statements import InputTable, write_sql_report
from bandfunnel.sources.archive import read_line_tables, temporary_exports
from bandfunnel.sources.exports import OnError
from bandfunnel.sources.scratch import new_scratch_path, temporary_folder
from bandfunnel.sources.sinks import read_report, read_stats_lines
from bandfunnel.sources.tables import TableCatalog

_STAGED_REPORTS = {
    1: (WIDE_BAND, STANDARD_WINDOW),
    2: (Band(50.0, 250.0), TimeWindow(datetime(2014, 11, 1), STANDARD_WINDOW.start)),
}

# Pre-aggregate both sides of the join to avoid skew from hot keys such as house accounts.
_DAILY_CODES_SQL = """
WITH audience AS (
    SELECT id, count(*) AS listings, sum(kpi1) AS kpi_sum
    FROM kpi_export WHERE kpi1 BETWEEN :band_min AND :band_max GROUP BY id
),
counted AS (SELECT id, date(time) AS event_day, code, count(*) AS events FROM event_export GROUP BY ALL)
SELECT event_day, code AS event_type_id, sum(events * listings) AS pair_count, count(*) AS consumer_count,
       sum(events * kpi_sum) / sum(events * listings) AS kpi_avg
FROM counted JOIN audience USING (id)
GROUP BY event_day, code
"""


def kpi_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six statistics of the first KPI within the band from the KPI export."""
    output_path = new_scratch_path(spark, "band-stats")
    with temporary_exports(spark, data_dir, "kpi_lines") as (kpi_path,):
        reports.write_band_stats(
            spark, STANDARD_BAND, kpi_path, output_path, OnError.DROP
        )
    return read_stats_lines(spark, output_path)


def kpi_slab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the band as a labelled slab from the KPI export."""
    output_path = new_scratch_path(spark, "slab-summary")
    with temporary_exports(spark, data_dir, "kpi_lines") as (kpi_path,):
        reports.write_slab_summary(
            spark, STANDARD_BAND, kpi_path, output_path, OnError.DROP
        )
    return read_report(spark, output_path, SLAB_SUMMARY_SCHEMA)


def campaign_funnel_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per campaign for the band of the second KPI, applying the window at one-second precision."""
    output_path = new_scratch_path(spark, "funnel-by-time")
    with temporary_exports(spark, data_dir, "kpi_lines", "event_lines") as (
        kpi_path,
        event_path,
    ):
        reports.write_funnel_by_time(
            spark,
            STANDARD_BAND,
            STANDARD_WINDOW,
            kpi_path,
            event_path,
            output_path,
            OnError.DROP,
        )
    return read_report(spark, output_path, FUNNEL_SCHEMA)


def campaign_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per campaign for the band of the first KPI, applying the window at day precision."""
    output_path = new_scratch_path(spark, "funnel-by-day")
    with temporary_exports(spark, data_dir, "kpi_lines", "event_lines") as (
        kpi_path,
        event_path,
    ):
        reports.write_funnel_by_day(
            spark,
            STANDARD_BAND,
            STANDARD_WINDOW,
            kpi_path,
            event_path,
            output_path,
            OnError.DROP,
        )
    return read_report(spark, output_path, FUNNEL_SCHEMA)


def campaign_funnel_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both exports as Parquet and return each campaign's funnel of distinct consumers."""
    output_path = new_scratch_path(spark, "staged-reports")
    with temporary_exports(spark, data_dir, "wide_kpi_lines", "event_lines") as (
        kpi_path,
        event_path,
    ):
        staging.write_staged_reports(
            spark,
            STANDARD_BAND,
            WIDE_BAND,
            STANDARD_WINDOW,
            kpi_path,
            event_path,
            output_path,
            on_error=OnError.DROP,
        )
    return read_report(spark, f"{output_path}/{staging.UNIQUE_FUNNEL}", FUNNEL_SCHEMA)


def reports_from_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exports once, delete them, and compute distinct-consumer funnels for two bands and windows."""
    output_path = new_scratch_path(spark, "reports")
    funnels = []
    with temporary_folder(spark, "staged") as staging_dir:
        with temporary_exports(spark, data_dir, "wide_kpi_lines", "event_lines") as (
            kpi_path,
            event_path,
        ):
            staging.stage_exports(
                spark,
                kpi_path,
                event_path,
                f"{staging_dir.path}/tables",
                on_error=OnError.DROP,
            )
        table_paths = [
            f"{staging_dir.path}/tables/{name}"
            for name in (staging.STAGED_KPIS, staging.STAGED_EVENTS)
        ]
        for report_no, (band, window) in _STAGED_REPORTS.items():
            staging.report_from_staged(
                spark, band, window, *table_paths, f"{output_path}/{report_no}"
            )
            funnel = read_report(
                spark,
                f"{output_path}/{report_no}/{staging.UNIQUE_FUNNEL}",
                FUNNEL_SCHEMA,
            )
            funnels.append(funnel.select(lit(report_no).alias("report_no"), "*"))
    return reduce(DataFrame.union, funnels)


def sql_over_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query both text exports with SQL for the band's event count, consumer count and mean KPI per day and code."""
    output_path = new_scratch_path(spark, "sql-report")
    parameters = {"band_min": STANDARD_BAND.low, "band_max": STANDARD_BAND.high}
    with temporary_exports(spark, data_dir, "kpi_lines", "event_lines") as (
        kpi_path,
        event_path,
    ):
        inputs = {
            "kpi_export": InputTable(kpi_path, "id string, kpi1 double, kpi2 double"),
            "event_export": InputTable(
                event_path,
                "id string, campaign string, time timestamp_ntz, code bigint",
            ),
        }
        schema = write_sql_report(
            spark, _DAILY_CODES_SQL, inputs, output_path, parameters, OnError.DROP
        )
    return read_report(spark, output_path, schema)


def stage_kpis_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the first two KPIs of the wide export as Parquet and return the table."""
    with temporary_exports(spark, data_dir, "wide_kpi_lines") as (kpi_path,):
        return staging.stage_kpis(
            spark,
            kpi_path,
            new_scratch_path(spark, "staged-kpis"),
            on_error=OnError.DROP,
        )


def stage_events_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the event export as Parquet, with timestamps in epoch milliseconds, and return the table."""
    with temporary_exports(spark, data_dir, "event_lines") as (event_path,):
        return staging.stage_events(
            spark, event_path, new_scratch_path(spark, "staged-events"), OnError.DROP
        )


def filter_epoch_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged events in the window. The epoch-millisecond filter is pushed down to the scan."""
    return filters.filter_epoch_window(
        stage_events_to_parquet(spark, data_dir), STANDARD_WINDOW
    )


def stage_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both exports in one run and return the row and distinct consumer counts of each view."""
    with temporary_exports(spark, data_dir, "wide_kpi_lines", "event_lines") as (
        kpi_path,
        event_path,
    ):
        staging.stage_exports(
            spark,
            kpi_path,
            event_path,
            new_scratch_path(spark, "staged"),
            on_error=OnError.DROP,
        )
    kpi_counts, event_counts = (
        spark.table(view).select(
            lit(view).alias("view_name"),
            count("*").alias("row_count"),
            count_distinct("consumer_id").alias("consumer_count"),
        )
        for view in (staging.STAGED_KPIS, staging.STAGED_EVENTS)
    )
    return kpi_counts.unionByName(event_counts)


def staged_slab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the wide KPI export as Parquet and return its slab summary."""
    output_path = new_scratch_path(spark, "staged-summary")
    with temporary_exports(spark, data_dir, "wide_kpi_lines") as (kpi_path,):
        staging.write_staged_slab_summary(
            spark, STANDARD_BAND, kpi_path, output_path, on_error=OnError.DROP
        )
    return read_report(
        spark, f"{output_path}/{staging.SLAB_SUMMARY}", SLAB_SUMMARY_SCHEMA
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the three exports that would fail strict parsing, with the reason."""
    output_path = new_scratch_path(spark, "quarantine")
    quarantine.validate_and_route_lines(
        spark, read_line_tables(spark, data_dir), output_path
    )
    return quarantine.read_quarantined_lines(spark, output_path)


def funnels_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for every valid request in the request table."""
    tables = TableCatalog(spark, data_dir)
    output_path = new_scratch_path(spark, "requests")
    requests.run_requests(tables.requests, tables.events, tables.consumers, output_path)
    return requests.read_request_reports(spark, output_path)
