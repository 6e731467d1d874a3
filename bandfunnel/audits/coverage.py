"""Audits of double-counted and excluded funnel events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from bandfunnel.domain import KPI_NAMES, Band, TimeWindow
from bandfunnel.functions.bands import in_band, segment_flag
from bandfunnel.functions.measures import is_stage, total
from bandfunnel.functions.times import in_window
from bandfunnel.operators.filters import filter_time_window


def repeated_consumer_audit(
    consumers: DataFrame, events: DataFrame, band: Band, window: TimeWindow
) -> DataFrame:
    """Return consumers with multiple rows and the number of extra funnel pairs caused by join fan-out."""
    duplicate_consumers = (
        consumers.groupBy("consumer_id", *KPI_NAMES)
        .agg(count("*").alias("copies"))
        .groupBy("consumer_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            total(when(in_band("kpi1", band), col("copies"))).alias("band_rows"),
        )
        .where(col("row_count") > 1)
    )
    event_counts = (
        filter_time_window(events, window)
        .groupBy("consumer_id")
        .agg(count("*").alias("window_events"))
    )
    return (
        duplicate_consumers.join(event_counts, "consumer_id", "left")
        .fillna(0, ["window_events"])
        .withColumn(
            "extra_pairs", col("window_events") * greatest(col("band_rows") - 1, lit(0))
        )
    )


def funnel_loss_audit(
    events: DataFrame, consumers: DataFrame, band: Band, window: TimeWindow
) -> DataFrame:
    """Count each campaign's events as included in the funnel or under the first matching exclusion reason.

    The reasons are ``no_time``, ``outside_window``, ``unknown_consumer``, ``outside_band`` and ``other_code``.
    """
    # Only in-window events need a consumer lookup, so aggregate the rest to one row per campaign.
    is_in_window = in_window("event_ts", window)
    event_counts = events.groupBy(
        when(is_in_window, col("consumer_id")).alias("consumer_id"), "campaign_name"
    ).agg(
        count("*").alias("events"),
        count("event_ts").alias("timed"),
        count_if(is_in_window).alias("timely"),
        count_if(is_in_window & is_stage()).alias("staged"),
    )
    consumer_segments = consumers.groupBy("consumer_id").agg(
        F.max(segment_flag("kpi1", band)).alias("segment_id")
    )

    segment = col("segment_id")
    count_exprs = {
        "event_count": col("events"),
        "no_time": col("events") - col("timed"),
        "outside_window": col("timed") - col("timely"),
        "unknown_consumer": when(segment.isNull(), col("timely")),
        "outside_band": when(segment == 0, col("timely")),
        "other_code": when(segment == 1, col("timely") - col("staged")),
        "counted": when(segment == 1, col("staged")),
    }
    by_campaign = event_counts.join(consumer_segments, "consumer_id", "left").groupBy(
        "campaign_name"
    )
    return by_campaign.agg(
        *[total(expr).alias(name) for name, expr in count_exprs.items()]
    )
