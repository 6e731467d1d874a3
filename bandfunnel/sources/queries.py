"""Queries that run the readers, writers and SQL views against a directory of tables.

Reader queries load the archived exports, restored as text files, and drop malformed lines. Writer queries
write to shared scratch storage, then read the output back and return it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bandfunnel.domain import STANDARD_BAND, STANDARD_WINDOW
from bandfunnel.functions.times import event_day
from bandfunnel.operators.consumers import get_audience_rows
from bandfunnel.operators.funnel import pivot_event_counts
from bandfunnel.operators.segments import band_stats
from bandfunnel.settings import SHUFFLE_PARTITIONS
from bandfunnel.sources import exports, sinks, tables, views
from bandfunnel.sources.archive import restore_export_to_scratch
from bandfunnel.sources.exports import OnError
from bandfunnel.sources.scratch import new_scratch_path
from bandfunnel.sources.tables import TableCatalog

_BAND_PARAMETERS = {"band_min": STANDARD_BAND.low, "band_max": STANDARD_BAND.high}
_WINDOW_PARAMETERS = {"start_ts": STANDARD_WINDOW.start, "end_ts": STANDARD_WINDOW.end}

_AUDIENCE_SIZE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT consumer_id) AS consumer_count, avg(kpi1) AS kpi_avg
FROM consumers
WHERE kpi1 BETWEEN :band_min AND :band_max
"""

_CAMPAIGNS_PER_CONSUMER_SQL = """
SELECT per_consumer.campaigns AS campaign_count, count(*) AS consumer_count
FROM (
    SELECT pairs.consumer_id, count(*) AS campaigns
    FROM (
        SELECT DISTINCT e.consumer_id, e.campaign_name
        FROM campaign_events AS e
        WHERE e.event_ts BETWEEN :start_ts AND :end_ts
    ) AS pairs
    GROUP BY pairs.consumer_id
) AS per_consumer
GROUP BY per_consumer.campaigns
"""

# Pre-aggregate events so that a hot key, such as a house account, does not skew the join. An IN subquery
# would not work, because Catalyst pushes it below the aggregation.
_EVENT_CODE_COUNTS_SQL = """
WITH counted AS (
    SELECT consumer_id, campaign_name, event_type_id, count(*) AS events
    FROM campaign_events
    WHERE event_ts BETWEEN :start_ts AND :end_ts
    GROUP BY consumer_id, campaign_name, event_type_id
)
SELECT event_type_id,
       sum(events) AS event_count,
       count(DISTINCT consumer_id) AS consumer_count,
       count(DISTINCT campaign_name) AS campaign_count
FROM counted
JOIN (SELECT DISTINCT consumer_id FROM consumers WHERE kpi1 BETWEEN :band_min AND :band_max) USING (consumer_id)
GROUP BY event_type_id
"""


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event export's text files, one row per line."""
    return exports.scan_text(
        spark, restore_export_to_scratch(spark, data_dir, "event_lines")
    )


def read_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the KPI export as typed rows, using CSV quoting so that quoted commas do not shift fields."""
    return exports.read_consumers(
        spark,
        restore_export_to_scratch(spark, data_dir, "kpi_lines"),
        on_error=OnError.DROP,
    )


def read_campaign_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event export as typed rows, using CSV quoting to preserve commas and quotes in names."""
    events_df = exports.read_campaign_events(
        spark,
        restore_export_to_scratch(spark, data_dir, "event_lines"),
        on_error=OnError.DROP,
    )
    return events_df.select(
        "consumer_id",
        "campaign_name",
        "event_ts",
        event_day("event_ts").alias("event_day"),
        "event_type_id",
    )


def read_selected_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read positions 11, 2, 2 and 7 of the wide KPI export as ``kpi1`` to ``kpi4``."""
    layout = exports.build_kpi_layout([11, 2, 2, 7], has_remarks=True)
    return exports.parse_lines(
        TableCatalog(spark, data_dir).read("wide_kpi_lines"),
        layout,
        on_error=OnError.DROP,
    )


def select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read positions 3, 9 and 12 of the wide KPI export as numbers, with null for missing fields."""
    return exports.select_positions(
        TableCatalog(spark, data_dir).read("wide_kpi_lines"),
        [9, 3, 3, 12],
        OnError.DROP,
    )


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event export with a custom schema that truncates timestamps to dates."""
    schema = StructType.fromDDL(
        "consumer_id string, campaign_name string, event_day date, event_type_id int"
    )
    return exports.apply_schema(
        TableCatalog(spark, data_dir).read("event_lines"), schema, on_error=OnError.DROP
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table using the schema stored in its Parquet files."""
    return tables.scan_parquet(
        spark, TableCatalog(spark, data_dir).path("campaign_events")
    )


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consumer table as Parquet and read it back."""
    path = new_scratch_path(spark, "consumers")
    sinks.write_parquet(TableCatalog(spark, data_dir).consumers, path)
    return tables.scan_parquet(spark, path)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-campaign event counts to a single text file and read them back."""
    path = new_scratch_path(spark, "report")
    report_df = pivot_event_counts(
        TableCatalog(spark, data_dir).events, ["campaign_name"]
    )
    sinks.write_report(report_df, path)
    return sinks.read_report(spark, path, report_df.schema)


def write_report_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-consumer event counts to one text file per partition and read them back."""
    path = new_scratch_path(spark, "report-parts")
    report_df = pivot_event_counts(
        TableCatalog(spark, data_dir).events, ["consumer_id"]
    )
    sinks.write_report_parts(report_df, path)
    return sinks.read_report(spark, path, report_df.schema)


def write_stats_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard band's statistics as six unlabelled lines and read them back."""
    path = new_scratch_path(spark, "stats")
    sinks.write_stats_lines(
        band_stats(TableCatalog(spark, data_dir).consumers, STANDARD_BAND), path
    )
    return sinks.read_stats_lines(spark, path)


def limit_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the consumer table to at most ``spark.sql.shuffle.partitions`` partitions."""
    return sinks.limit_partitions(
        TableCatalog(spark, data_dir).consumers, SHUFFLE_PARTITIONS.of(spark)
    )


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the standard audience as a SQL view and read it back."""
    views.register_views(
        audience=get_audience_rows(
            TableCatalog(spark, data_dir).consumers, STANDARD_BAND
        )
    )
    return spark.table("audience")


def cache_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the standard audience as ``cached_audience``. The caller is responsible for uncaching it."""
    return views.cache_table(
        get_audience_rows(TableCatalog(spark, data_dir).consumers, STANDARD_BAND),
        "cached_audience",
    )


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard audience's size in SQL, passing the band bounds as named parameters."""
    views.register_views(consumers=TableCatalog(spark, data_dir).consumers)
    return views.run_sql(spark, _AUDIENCE_SIZE_SQL, **_BAND_PARAMETERS)


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumers by their number of distinct campaigns in the standard window, using nested subqueries."""
    views.register_views(campaign_events=TableCatalog(spark, data_dir).events)
    return views.run_sql(spark, _CAMPAIGNS_PER_CONSUMER_SQL, **_WINDOW_PARAMETERS)


def sql_event_code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, consumers and campaigns per event code, including the codes that funnels ignore."""
    catalog = TableCatalog(spark, data_dir)
    views.register_views(consumers=catalog.consumers, campaign_events=catalog.events)
    return views.run_sql(
        spark, _EVENT_CODE_COUNTS_SQL, **_BAND_PARAMETERS, **_WINDOW_PARAMETERS
    )
