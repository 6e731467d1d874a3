"""Conversion attribution. Events with no campaign or timestamp are ignored, and duplicates count once.

Contacts are never joined to conversions. Instead, attribution is computed with running aggregates over
each consumer's time-ordered events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, try_divide, when

from bandfunnel.domain import CONVERSION_HORIZON, CONVERTED, TARGETED
from bandfunnel.functions.measures import has_code, event_time_if_code
from bandfunnel.functions.times import (
    MICROSECOND,
    follows_within,
    intervals_since_epoch,
)
from bandfunnel.operators.filters import filter_complete_events
from bandfunnel.operators.running import (
    RunningAggregate,
    add_running_aggregates,
    add_interval_totals,
)
from bandfunnel.operators.skew import slice_hot_keys_by_time
from bandfunnel.sources.scratch import checkpoint_to_shared_storage

_CONSUMER_KEY = ["consumer_id"]
_EVENT_KEY = ["consumer_id", "campaign_name", "event_ts"]


def last_touch_attribution(
    events: DataFrame, horizon: timedelta = CONVERSION_HORIZON
) -> DataFrame:
    """Attribute each conversion to the campaign that last targeted the consumer within ``horizon``, if any.

    Timestamp ties go to the conversion's own campaign, then to the first campaign by name.
    """
    timeline = filter_complete_events(events, TARGETED, CONVERTED).select(
        *_EVENT_KEY, "event_type_id"
    )
    # Negate the timestamp so that min() selects the latest contact and breaks ties by campaign name.
    contact = struct(
        -intervals_since_epoch("event_ts", MICROSECOND), "campaign_name", "event_ts"
    )
    last_touch_aggs = {
        "touch": RunningAggregate(F.min, when(has_code(TARGETED), contact)),
        "own_touch_ts": RunningAggregate(
            F.max, event_time_if_code(TARGETED), within=("campaign_name",)
        ),
    }
    slice_id = slice_hot_keys_by_time(timeline, _CONSUMER_KEY, "event_ts")
    # Deduplicate hot keys before their rows are co-located. Without hot keys, one shuffle serves dedup and window.
    timeline = (
        timeline.repartition(*_CONSUMER_KEY).distinct()
        if slice_id is None
        else timeline.distinct()
    )
    conversions = add_running_aggregates(
        timeline,
        _CONSUMER_KEY,
        ["event_ts"],
        slice_id,
        last_touch_aggs,
        keep=has_code(CONVERTED),
    )

    touch = col("touch")
    is_within_horizon = follows_within("event_ts", touch.event_ts, horizon)
    attributed_campaign = when(
        col("own_touch_ts") == touch.event_ts, col("campaign_name")
    ).otherwise(touch.campaign_name)
    return conversions.select(
        *_EVENT_KEY,
        when(is_within_horizon, attributed_campaign).alias("touch_campaign"),
        when(is_within_horizon, touch.event_ts).alias("touch_ts")
    )


def multi_touch_attribution(
    events: DataFrame, horizon: timedelta = CONVERSION_HORIZON
) -> DataFrame:
    """Split credit for each conversion equally among the consumer's contacts in the preceding ``horizon``.

    Unlike last-touch attribution, this linear model also credits campaigns that assist a conversion.

    Returns:
        One row per campaign with ``contacts`` (total contacts), ``assisting_contacts`` (contacts that received
        credit) and ``credited_conversions`` (total credit).
    """
    event_ts = col("event_ts")
    slice_id = slice_hot_keys_by_time(
        filter_complete_events(events, TARGETED, CONVERTED), _CONSUMER_KEY, "event_ts"
    )
    contacts, conversions = (
        filter_complete_events(events, code).select(_EVENT_KEY).distinct()
        for code in (TARGETED, CONVERTED)
    )

    contact_intervals = contacts.withColumns(
        {"from_ts": event_ts, "to_ts": event_ts + horizon, "sharers": lit(1)}
    )
    attributed_conversions = add_interval_totals(
        conversions, contact_intervals, _CONSUMER_KEY, "event_ts", "sharers", slice_id
    ).where("sharers > 0")
    # Use decimals so that credit added to the running sum cancels exactly when it is subtracted.
    credit_per_contact = try_divide(lit(1), "sharers").cast("decimal(25,24)")
    lookback_intervals = checkpoint_to_shared_storage(
        attributed_conversions
    ).withColumns(
        {"from_ts": event_ts - horizon, "to_ts": event_ts, "credit": credit_per_contact}
    )
    return (
        add_interval_totals(
            contacts, lookback_intervals, _CONSUMER_KEY, "event_ts", "credit", slice_id
        )
        .groupBy("campaign_name")
        .agg(
            count("*").alias("contacts"),
            count_if(col("credit") > 0).alias("assisting_contacts"),
            F.sum("credit").cast("double").alias("credited_conversions"),
        )
    )
