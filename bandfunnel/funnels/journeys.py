"""Reports that depend on each consumer's event order. Events with a null campaign or timestamp are ignored."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    ln,
    sequence,
    try_divide,
    when,
)

from bandfunnel.domain import CONVERSION_HORIZON, CONVERTED, TARGETED
from bandfunnel.functions.columns import explode_rows
from bandfunnel.functions.measures import event_time_if_code, total
from bandfunnel.functions.times import (
    MICROSECOND,
    timestamp_ntz_literal,
    intervals_between,
)
from bandfunnel.operators.filters import filter_not_null, filter_complete_events
from bandfunnel.operators.groups import get_group_entries
from bandfunnel.operators.running import exact_median, top_n_per_group
from bandfunnel.sources.scratch import checkpoint_to_shared_storage

_MICROS_PER_SECOND = 1_000_000


def ordered_funnel(
    events: DataFrame, horizon: timedelta = CONVERSION_HORIZON
) -> DataFrame:
    """Compute entries, conversions within the horizon, and median time to convert per campaign and group."""
    group_cols = ["campaign_name", "group_name"]
    delay = intervals_between("entered_ts", "converted_ts", MICROSECOND).alias("delay")
    delays = checkpoint_to_shared_storage(
        get_group_entries(events, horizon)
        .groupBy(*group_cols, delay)
        .agg(count("*").alias("copies"))
    )
    delay_minutes = floor(col("delay") / (60 * _MICROS_PER_SECOND))
    medians = exact_median(
        filter_not_null(delays, "delay"), group_cols, "delay", slices=delay_minutes
    )
    return (
        delays.groupBy(*group_cols)
        .agg(F.sum("copies").alias("entered"))
        .join(medians, group_cols, "left")
        .select(
            *group_cols,
            "entered",
            coalesce("value_count", lit(0)).alias("converted"),
            (col("median") / _MICROS_PER_SECOND).alias("median_delay_seconds"),
        )
    )


def conversion_curve(
    events: DataFrame, observed_until: datetime, horizon_days: int = 14
) -> DataFrame:
    """Compute the cumulative conversion rate at the end of each day since entry, per campaign and group.

    Uses the Kaplan-Meier estimator: a member is ``at_risk`` on a day if they have not converted before it
    and the full day falls before ``observed_until``. This right-censoring avoids penalizing a running campaign
    for members who have not had time to convert. Days with no members at risk are omitted.
    """
    group_cols = ["campaign_name", "group_name"]
    one_day = timedelta(days=1)
    conversion_day = intervals_between("entered_ts", "converted_ts", one_day) + 1
    last_day = least(
        conversion_day,
        intervals_between("entered_ts", timestamp_ntz_literal(observed_until), one_day),
        lit(horizon_days),
    )
    exit_counts = (
        get_group_entries(events, horizon_days * one_day)
        .groupBy(*group_cols, last_day.cast("int").alias("last_day"))
        .agg(
            count("*").alias("members"),
            count_if(conversion_day == last_day).alias("converters"),
        )
    )
    converted = when(col("day_no") == col("last_day"), col("converters"))
    daily_counts = (
        exit_counts.where(col("last_day") >= 1)
        .withColumn("day_no", explode(sequence(lit(1), "last_day")))
        .groupBy(*group_cols, "day_no")
        .agg(F.sum("members").alias("at_risk"), total(converted).alias("converted"))
    )
    daily_survival = 1 - col("converted") / col("at_risk")
    log_survival = F.sum(ln(daily_survival)).over(
        Window.partitionBy(*group_cols).orderBy("day_no")
    )
    return daily_counts.withColumn(
        "converted_share",
        when(daily_survival == 0, 1.0).otherwise(1 - exp(log_survival)),
    )


def contact_frequency_response(events: DataFrame, max_contacts: int = 10) -> DataFrame:
    """For each n, count the consumers who received a campaign's nth contact and those who converted at it.

    Contacts after a consumer's first conversion are excluded. The last bucket means ``max_contacts`` or more.
    """
    keys = ["consumer_id", "campaign_name"]
    # One row per distinct contact, plus one for the first conversion, whose null contact_ts sorts first.
    journey_steps = (
        filter_complete_events(events, TARGETED, CONVERTED)
        .groupBy(*keys, event_time_if_code(TARGETED).alias("contact_ts"))
        .agg(F.min(event_time_if_code(CONVERTED)).alias("converted_ts"))
    )
    is_eligible_contact = col("contact_ts") <= coalesce("converted_ts", "contact_ts")
    frequencies = (
        top_n_per_group(journey_steps, keys, ["contact_ts"], max_contacts + 1)
        .withColumn(
            "converted_ts", F.min("converted_ts").over(Window.partitionBy(*keys))
        )
        .groupBy(*keys, "converted_ts")
        .agg(least(count_if(is_eligible_contact), lit(max_contacts)).alias("level"))
    )
    level = col("level")
    has_converted = col("converted_ts").isNotNull()
    agg_exprs = [
        {
            "contact_no": n,
            "reached": count_if(level >= n),
            "converted": count_if(has_converted & (level == n)),
        }
        for n in range(1, max_contacts + 1)
    ]
    return frequencies.agg(explode_rows(agg_exprs)).withColumn(
        "conversion_rate", try_divide("converted", "reached")
    )
