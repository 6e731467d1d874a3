"""Audience selection for campaign planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit

from bandfunnel.domain import CG, STAGES, TARGETED, Band, TimeWindow
from bandfunnel.functions.measures import has_code, stage_counts, event_time_if_code
from bandfunnel.functions.times import timestamp_ntz_literal, in_window
from bandfunnel.operators.consumers import (
    get_audience_members,
    get_audience_rows,
    get_max_kpis,
)
from bandfunnel.sources.files import Location
from bandfunnel.sources.sinks import read_report, write_report_parts


def export_audience(
    consumers: DataFrame, band: Band, output_path: str, max_files: int | None = None
) -> DataFrame:
    """Write the ID and first KPI of every in-band row to at most ``max_files`` text files, and read them back."""
    Location(consumers.sparkSession, output_path).require_absent()
    audience = get_audience_rows(consumers, band)
    write_report_parts(audience, output_path, max_files)
    return read_report(consumers.sparkSession, output_path, audience.schema)


def consumer_response_profile(consumers: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per consumer in either table, with their first KPI and a campaign history summary."""
    campaign_history = (
        events.groupBy("consumer_id", "campaign_name")
        .agg(
            *stage_counts(),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .groupBy("consumer_id")
        .agg(
            *[F.sum(stage).alias(stage) for stage in STAGES],
            count("campaign_name").alias("campaign_count"),
            F.min("first_ts").alias("first_event_ts"),
            F.max("last_ts").alias("last_event_ts"),
        )
    )
    consumer_kpis = get_max_kpis(consumers, ["kpi1"]).select(
        "consumer_id", lit(True).alias("is_listed"), "kpi1"
    )
    profiles = consumer_kpis.join(campaign_history, "consumer_id", "full")
    return profiles.fillna(False, ["is_listed"]).fillna(0, [*STAGES, "campaign_count"])


def untouched_audience(
    consumers: DataFrame, events: DataFrame, band: Band, window: TimeWindow
) -> DataFrame:
    """Return in-band consumers neither targeted nor held out in the window, with their last prior contact time."""
    before_window = col("event_ts") < timestamp_ntz_literal(window.start)
    contact_history = (
        events.where(
            has_code(TARGETED, CG) & (before_window | in_window("event_ts", window))
        )
        .groupBy("consumer_id")
        .agg(
            bool_and(before_window).alias("is_free"),
            F.max(event_time_if_code(TARGETED)).alias("last_targeted_ts"),
        )
    )
    members = get_audience_members(consumers, band).join(
        contact_history, "consumer_id", "left"
    )
    return members.where(coalesce("is_free", lit(True))).drop("is_free")
