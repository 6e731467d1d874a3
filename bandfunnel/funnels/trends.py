"""Funnel time series. Window functions here run over daily or weekly aggregates, never over raw events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from bandfunnel.domain import CONVERTED, STAGES
from bandfunnel.functions.columns import explode_rows
from bandfunnel.functions.measures import has_code, is_stage
from bandfunnel.functions.times import event_day, week_start
from bandfunnel.operators.filters import filter_not_null
from bandfunnel.operators.funnel import pivot_event_counts, sum_by_key
from bandfunnel.operators.sizing import repartition_evenly

_WORD_BITS = 64


def _get_dated_stage_events(events: DataFrame) -> DataFrame:
    return (
        filter_not_null(events, "event_ts")
        .where(is_stage())
        .withColumn("event_day", event_day("event_ts"))
    )


def daily_funnel_trend(events: DataFrame) -> DataFrame:
    """Compute daily counts and running totals per campaign, filling gaps between its first and last event."""
    day_window = Window.partitionBy("campaign_name").orderBy("active_day")
    gap_end = coalesce(date_sub(lead("active_day").over(day_window), 1), "active_day")
    running_totals = {
        f"{stage}_to_date": F.sum(stage).over(day_window) for stage in STAGES
    }
    return (
        pivot_event_counts(
            _get_dated_stage_events(events), ["campaign_name", "event_day"]
        )
        .withColumnRenamed("event_day", "active_day")
        .withColumns({"quiet_days": date_diff(gap_end, "active_day"), **running_totals})
        .withColumn("days_later", explode(sequence(lit(0), "quiet_days")))
        .select(
            "campaign_name",
            date_add("active_day", "days_later").alias("event_day"),
            *[
                when(col("days_later") == 0, col(stage)).otherwise(0).alias(stage)
                for stage in STAGES
            ],
            *running_totals,
        )
    )


def weekly_unique_totals(events: DataFrame) -> DataFrame:
    """Count distinct consumers per stage by campaign and week, by campaign, by week, and overall.

    ``total_level`` identifies the aggregation level, distinguishing a subtotal from a null campaign name. Events
    are shuffled once, by consumer, so each task counts its own consumers at all four levels.
    """
    grouping_sets = {
        "campaign_week": ["campaign_name", "week_start"],
        "campaign": ["campaign_name"],
        "week": ["week_start"],
        "all": [],
    }
    group_cols = ["campaign_name", "week_start"]
    level_exprs = [
        {
            "total_level": lit(level),
            **{name: when(lit(name in level_cols), col(name)) for name in group_cols},
        }
        for level, level_cols in grouping_sets.items()
    ]

    def merge_stage_masks(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("stages").columns).agg(
            bit_or("stages").alias("stages")
        )

    stage_bit = coalesce(
        *[when(has_code(code), 1 << bit) for bit, code in enumerate(STAGES.values())]
    )
    stage_events = _get_dated_stage_events(events).select(
        "consumer_id",
        "campaign_name",
        week_start("event_ts").alias("week_start"),
        stage_bit.alias("stages"),
    )
    weekly_masks = merge_stage_masks(
        repartition_evenly(stage_events, ["consumer_id"], merge_stage_masks)
    )
    # Unlike GROUPING SETS, a generator preserves the partitioning by consumer.
    return (
        merge_stage_masks(
            weekly_masks.select("consumer_id", "stages", explode_rows(level_exprs))
        )
        .groupBy("total_level", *group_cols)
        .agg(
            *[
                F.sum(bit_get("stages", lit(bit))).alias(stage)
                for bit, stage in enumerate(STAGES)
            ]
        )
    )


def converter_cohorts(events: DataFrame) -> DataFrame:
    """Group consumers into cohorts by first conversion week and count the converters in each later week.

    ``weeks_later`` 0 is the whole cohort. Weeks in which a cohort has no conversions are omitted.
    """
    conversions = (
        filter_not_null(events, "event_ts")
        .where(has_code(CONVERTED))
        .select("consumer_id", week_start("event_ts").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("consumer_id"))
        )
    )
    return (
        conversions.groupBy(
            "cohort_week",
            (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("converters"))
        .withColumn(
            "cohort_share",
            col("converters")
            / F.max("converters").over(Window.partitionBy("cohort_week")),
        )
    )


def rolling_unique_funnel(events: DataFrame, window_days: int = 14) -> DataFrame:
    """Compute each campaign's exact distinct-consumer funnel for the rolling window ending on each ``last_day``.

    An event contributes to the windows ending on its own day and the next ``window_days - 1`` days. These windows
    are encoded as one bitmask per 64-day block, so a single aggregation merges all of a consumer's events, and
    identical masks are counted before being exploded into days.
    """
    first_day = unix_date("event_day")
    block_start = col("block_start")
    last_day = first_day + (window_days - 1)
    block_starts = sequence(
        first_day - pmod(first_day, _WORD_BITS), last_day, lit(_WORD_BITS)
    )
    window_masks = (
        _get_dated_stage_events(events)
        .withColumn("block_start", explode(block_starts))
        .groupBy("consumer_id", "campaign_name", "event_type_id", "block_start")
        .agg(
            bit_or(
                _bit_range_mask(first_day - block_start, last_day - block_start)
            ).alias("windows")
        )
    )
    daily_counts = (
        pivot_event_counts(window_masks, ["campaign_name", "block_start", "windows"])
        .withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .where(bit_get("windows", "bit") == 1)
        .withColumn("last_day", date_from_unix_date(block_start + col("bit")))
    )
    return sum_by_key(daily_counts, ["campaign_name", "last_day"])


def _bit_range_mask(low_bit: Column, high_bit: Column) -> Column:
    """Return a mask with ``low_bit`` through ``high_bit`` set, clipped to the 64-bit range."""
    all_ones = lit(-1).cast("bigint")
    lower_bound_mask = call_function("shiftleft", all_ones, greatest(low_bit, lit(0)))
    upper_bound_mask = call_function(
        "shiftrightunsigned", all_ones, greatest(_WORD_BITS - 1 - high_bit, lit(0))
    )
    return lower_bound_mask.bitwiseAND(upper_bound_mask)
