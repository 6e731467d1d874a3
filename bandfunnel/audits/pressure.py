"""Audits of consumer contact frequency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from bandfunnel.domain import TARGETED
from bandfunnel.operators.filters import filter_complete_events
from bandfunnel.operators.running import add_interval_totals
from bandfunnel.operators.skew import slice_hot_keys_by_time


def contact_cap_breaches(
    events: DataFrame, cap: int = 3, period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count distinct ``contacts``, frequency cap ``breaches`` and affected ``consumers`` per named campaign.

    A contact is a breach if the consumer received more than ``cap`` contacts across all campaigns, including
    this one, in the trailing ``period`` (both bounds inclusive).
    """
    key_cols = ["consumer_id"]
    event_ts = col("event_ts")
    targeted_events = filter_complete_events(events, TARGETED).select(
        *key_cols, "campaign_name", "event_ts"
    )
    contacts = targeted_events.distinct()
    contact_intervals = contacts.withColumns(
        {"from_ts": event_ts, "to_ts": event_ts + period, "recent": lit(1)}
    )
    is_breach = col("recent") > cap
    return (
        add_interval_totals(
            contacts,
            contact_intervals,
            key_cols,
            "event_ts",
            "recent",
            slice_hot_keys_by_time(targeted_events, key_cols, "event_ts"),
        )
        .groupBy("campaign_name")
        .agg(
            count("*").alias("contacts"),
            count_if(is_breach).alias("breaches"),
            count_distinct(when(is_breach, col("consumer_id"))).alias("consumers"),
        )
    )
