"""Queries that apply the column expressions to whole tables, to check how export values are parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType

from bandfunnel.domain import KPI_NAMES, STANDARD_BAND
from bandfunnel.functions import bands, measures, parsing, text, times
from bandfunnel.sources.tables import TableCatalog

_EVENT_COLUMNS = ("consumer_id", "campaign_name", "event_ts", "event_type_id")


def _fields(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    fields = text.split_fields(text.strip_quotes("line_text"))
    return (
        TableCatalog(spark, data_dir)
        .read(table_name)
        .select("line_id", fields.alias("fields"))
    )


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove double quotes from each line of the event export."""
    lines = TableCatalog(spark, data_dir).read("event_lines")
    return lines.select("line_id", text.strip_quotes("line_text").alias("bare_text"))


def first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the trailing comment from each line of the wide KPI export."""
    lines = TableCatalog(spark, data_dir).read("wide_kpi_lines")
    return lines.select("line_id", text.first_token("line_text").alias("record_text"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the KPI export into one row per field, with its line ID and position."""
    fields = _fields(spark, data_dir, "kpi_lines")
    return fields.select(
        "line_id", posexplode_outer("fields").alias("field_position", "field_text")
    )


def field_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the campaign and code fields from each event line, returning null for missing fields."""
    return _fields(spark, data_dir, "event_lines").select(
        "line_id",
        text.field_at("fields", 1).alias("campaign_text"),
        text.field_at("fields", 3).alias("code_text"),
    )


def cast_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's first KPI field as string, double, float and int, returning null where parsing fails."""
    data_types = (StringType(), DoubleType(), FloatType(), IntegerType())
    field = text.field_at("fields", 1)
    parsed_cols = [
        parsing.cast_value(field, data_type).alias(f"as_{data_type.simpleString()}")
        for data_type in data_types
    ]
    return _fields(spark, data_dir, "kpi_lines").select("line_id", *parsed_cols)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event line's timestamp, returning null if it is missing, invalid or in an unsupported format."""
    event_ts = parsing.parse_event_time(text.field_at("fields", 2))
    return _fields(spark, data_dir, "event_lines").select(
        "line_id", event_ts.alias("event_ts")
    )


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its calendar date."""
    return TableCatalog(spark, data_dir).events.select(
        *_EVENT_COLUMNS, times.event_day("event_ts").alias("event_day")
    )


def epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its timestamp, interpreted as UTC, in epoch milliseconds."""
    return TableCatalog(spark, data_dir).events.select(
        *_EVENT_COLUMNS, times.epoch_millis("event_ts").alias("event_date")
    )


def event_epochs_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its timestamp, interpreted as Los Angeles local time, in epoch milliseconds."""
    event_date = times.epoch_millis("event_ts", "America/Los_Angeles")
    return TableCatalog(spark, data_dir).events.select(
        *_EVENT_COLUMNS, event_date.alias("event_date")
    )


def segment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each consumer row with 1 if it is in the standard band, otherwise 0."""
    flag = bands.segment_flag("kpi1", STANDARD_BAND)
    return TableCatalog(spark, data_dir).consumers.select(
        "consumer_id", "kpi1", flag.alias("segment_id")
    )


def slab_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer row with the standard band's label, which is null for rows outside the band."""
    label = bands.slab_label("kpi1", STANDARD_BAND)
    return TableCatalog(spark, data_dir).consumers.select(
        "consumer_id", "kpi1", label.alias("slab")
    )


def band_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter consumer rows to the standard band and add its label."""
    members = TableCatalog(spark, data_dir).consumers.where(
        bands.in_band("kpi1", STANDARD_BAND)
    )
    return members.select("consumer_id", bands.band_label(STANDARD_BAND).alias("slab"))


def population_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of each KPI's finite values."""
    stddev_cols = [
        measures.population_stddev(bands.finite_or_null(kpi)).alias(f"{kpi}_stddev")
        for kpi in KPI_NAMES
    ]
    return TableCatalog(spark, data_dir).consumers.agg(*stddev_cols)
