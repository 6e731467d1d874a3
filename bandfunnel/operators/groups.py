"""Targeted and control group membership and conversions for each campaign."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from bandfunnel.domain import CG, CG_CONVERTED, CONVERTED, STAGES, TARGETED
from bandfunnel.functions.measures import group_name, has_code, is_stage
from bandfunnel.functions.times import follows_within
from bandfunnel.operators.filters import filter_not_null, filter_complete_events
from bandfunnel.operators.skew import salt_hot_keys


def get_campaign_audiences(events: DataFrame) -> DataFrame:
    """Return one row per non-null campaign and targeted consumer."""
    targeted_events = filter_not_null(events, "campaign_name").where(has_code(TARGETED))
    return targeted_events.select("consumer_id", "campaign_name").distinct()


def get_campaign_participation(events: DataFrame) -> DataFrame:
    """Return one row per non-null campaign and targeted or control group member, with a 0/1 flag per stage.

    A conversion counts only if the consumer belongs to the corresponding group. Event order is ignored.
    """
    has_event = {code: bool_or(has_code(code)) for code in STAGES.values()}
    flags = {
        "targeted": has_event[TARGETED],
        "converted": has_event[TARGETED] & has_event[CONVERTED],
        "cg": has_event[CG],
        "cg_converted": has_event[CG] & has_event[CG_CONVERTED],
    }
    return (
        filter_not_null(events, "campaign_name")
        .where(is_stage())
        .groupBy("consumer_id", "campaign_name")
        .agg(*[flag.cast("int").alias(stage) for stage, flag in flags.items()])
        .where(col("targeted") + col("cg") > 0)
    )


def add_first_conversion(
    entries: DataFrame,
    conversions: DataFrame,
    keys: Sequence[str],
    conversion_window: timedelta,
) -> DataFrame:
    """Add ``converted_ts``: the earliest conversion within ``conversion_window`` after each entry, or null.

    Args:
        entries: One row per key, with ``entered_ts``.
        conversions: Any number of rows per key, with ``converted_ts``.
    """
    eligible_ts = when(
        follows_within("converted_ts", "entered_ts", conversion_window),
        col("converted_ts"),
    )
    conversions, salted_entries, salted_keys = salt_hot_keys(conversions, entries, keys)
    joined = salted_entries.join(conversions, salted_keys, "left")
    return joined.groupBy(*entries.columns).agg(
        F.min(eligible_ts).alias("converted_ts")
    )


def get_group_entries(events: DataFrame, conversion_window: timedelta) -> DataFrame:
    """Return ``entered_ts`` and ``converted_ts`` for each non-null campaign, ``group_name`` and consumer.

    ``entered_ts`` is the consumer's earliest targeting or control group event. ``converted_ts`` is their
    earliest conversion for that group within ``conversion_window`` after entry.
    """
    member_keys = ["consumer_id", "campaign_name", "group_name"]
    events = events.withColumn("group_name", group_name())
    entries = (
        filter_complete_events(events, TARGETED, CG)
        .groupBy(*member_keys)
        .agg(F.min("event_ts").alias("entered_ts"))
    )
    conversions = filter_complete_events(
        events, CONVERTED, CG_CONVERTED
    ).withColumnRenamed("event_ts", "converted_ts")
    return add_first_conversion(
        entries,
        conversions.select(*member_keys, "converted_ts"),
        member_keys,
        conversion_window,
    )
