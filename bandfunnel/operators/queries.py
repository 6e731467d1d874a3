"""Queries that apply the operators to a directory of tables, using the standard band and window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from bandfunnel.domain import STANDARD_BAND, STANDARD_WINDOW, WIDE_BAND
from bandfunnel.functions.bands import in_band, is_finite
from bandfunnel.operators import filters, funnel, reshape, segments
from bandfunnel.operators.consumers import get_audience_rows
from bandfunnel.sources.tables import TableCatalog


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableCatalog(spark, data_dir).events.drop("received_ts")


def _load_labelled_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_consumers(
        TableCatalog(spark, data_dir).consumers.select("consumer_id", "kpi1"),
        STANDARD_BAND,
    )


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three event columns a funnel needs; all others are pruned from the scan."""
    return TableCatalog(spark, data_dir).events.select(
        "consumer_id", "campaign_name", "event_type_id"
    )


def rename_retype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer rows with ``kpi1`` cast to a 32-bit float and renamed to ``kpi``."""
    mapping = {"consumer_id": ("consumer_id", "string"), "kpi1": ("kpi", "float")}
    return reshape.rename_retype(TableCatalog(spark, data_dir).consumers, mapping)


def key_by_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer ID, payload field count and payload text of each event line."""
    keyed = reshape.key_by_consumer(TableCatalog(spark, data_dir).read("event_lines"))
    return keyed.select(
        "consumer_id",
        size("payload").alias("payload_fields"),
        array_join("payload", ",").alias("payload_text"),
    )


def filter_kpi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer rows whose ``kpi1`` is within the band."""
    return filters.filter_kpi_band(
        TableCatalog(spark, data_dir).consumers, STANDARD_BAND
    )


def filter_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events within the window, with bounds exact to the second."""
    return filters.filter_time_window(_load_events(spark, data_dir), STANDARD_WINDOW)


def filter_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events on the calendar days that overlap the window."""
    return filters.filter_day_window(_load_events(spark, data_dir), STANDARD_WINDOW)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled consumer rows with a non-null slab."""
    # Filter on the band first because Spark cannot push down a predicate on the derived label.
    in_band_consumers = filters.filter_kpi_band(
        _load_labelled_consumers(spark, data_dir), STANDARD_BAND
    )
    return filters.filter_not_null(in_band_consumers, "slab")


def segment_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all consumer rows with a segment flag and slab, including rows outside the band."""
    return _load_labelled_consumers(spark, data_dir)


def order_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort labelled consumer rows by segment, consumer ID and KPI."""
    return segments.order_by_segment(
        _load_labelled_consumers(spark, data_dir), "consumer_id", "kpi1"
    )


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over all finite ``kpi1`` values."""
    return segments.global_stats(
        TableCatalog(spark, data_dir).consumers.where(is_finite("kpi1")), "kpi1"
    )


def grouped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize finite ``kpi1`` values per segment and slab."""
    labelled = _load_labelled_consumers(spark, data_dir).where(is_finite("kpi1"))
    return segments.grouped_stats(labelled, ["segment_id", "slab"], "kpi1")


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``kpi1`` statistics outside and inside the band."""
    return segments.segment_comparison(
        TableCatalog(spark, data_dir).consumers, STANDARD_BAND
    )


def slab_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each band in the slab table."""
    tables = TableCatalog(spark, data_dir)
    return segments.slab_table_summary(tables.consumers, tables.slabs)


def event_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with a 0/1 indicator per funnel stage."""
    return funnel.event_indicators(_load_events(spark, data_dir))


def pivot_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by stage for each campaign."""
    return funnel.pivot_event_counts(_load_events(spark, data_dir), ["campaign_name"])


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stage indicators for each campaign."""
    return funnel.sum_by_key(event_indicators(spark, data_dir), ["campaign_name"])


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of consumer, campaign and event code."""
    return funnel.deduplicate_events(_load_events(spark, data_dir))


def join_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event in the window to every matching consumer row in the band."""
    audience = get_audience_rows(TableCatalog(spark, data_dir).consumers, STANDARD_BAND)
    return funnel.join_audience(filter_time_window(spark, data_dir), audience)


def join_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated events in the window to consumer rows with the same ID and a KPI in the wide band."""
    events = funnel.deduplicate_events(filter_time_window(spark, data_dir))
    consumers = TableCatalog(spark, data_dir).consumers
    condition = (events.consumer_id == consumers.consumer_id) & in_band(
        consumers.kpi1, WIDE_BAND
    )
    return events.join(consumers, condition).select(events["*"], consumers.kpi1)


def audience_event_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a funnel's underlying joined rows with a 0/1 indicator per stage, for drill-down analysis."""
    return funnel.event_indicators(join_audience(spark, data_dir))
