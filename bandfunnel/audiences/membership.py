"""Track KPI band membership as consumers' KPIs change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from bandfunnel.domain import Band
from bandfunnel.functions.bands import band_position
from bandfunnel.functions.times import min_timestamp
from bandfunnel.operators.consumers import (
    build_band_history,
    get_max_kpis,
    get_latest_updates,
)
from bandfunnel.operators.running import RunningAggregate, add_running_aggregates
from bandfunnel.operators.skew import slice_hot_keys_by_time


def band_membership_periods(
    consumers: DataFrame, updates: DataFrame, band: Band
) -> DataFrame:
    """Return each consumer's contiguous periods in the band, numbered chronologically.

    ``from_ts`` is null if the consumer started in the band, and ``to_ts`` is null if they are still in it.
    """
    key_cols = ["consumer_id"]
    is_inside = col("is_inside")
    # Gaps and islands: in-band rows with the same next exit timestamp form one period.
    next_exit = {
        "to_ts": RunningAggregate(
            F.min, when(~is_inside, col("effective_ts")), backward=True
        )
    }
    slices = slice_hot_keys_by_time(updates, key_cols, "effective_ts")
    periods = (
        add_running_aggregates(
            build_band_history(consumers, updates, band),
            key_cols,
            ["effective_ts"],
            slices,
            next_exit,
            keep=is_inside,
        )
        .groupBy("consumer_id", "to_ts")
        .agg(F.min("effective_ts").alias("effective_ts"))
    )
    numbered_periods = add_running_aggregates(
        periods,
        key_cols,
        ["effective_ts"],
        slices,
        {"period_no": RunningAggregate(F.sum, lit(1))},
    )
    return numbered_periods.select(
        "consumer_id",
        col("period_no").cast("int"),
        nullif("effective_ts", min_timestamp()).alias("from_ts"),
        "to_ts",
    )


def band_migration(consumers: DataFrame, updates: DataFrame, band: Band) -> DataFrame:
    """Count consumers by their position relative to the band before and after applying all updates.

    A consumer is ``absent`` before their first record and after their account is closed.
    """
    position = band_position("kpi1", band)
    initial_positions = get_max_kpis(consumers, ["kpi1"]).select(
        "consumer_id", position.alias("place_before")
    )
    latest_positions = get_latest_updates(updates, ["is_closed", "kpi1"]).select(
        "consumer_id",
        when(col("is_closed"), "absent").otherwise(position).alias("place_after"),
    )
    return (
        initial_positions.join(latest_positions, "consumer_id", "full")
        .groupBy(
            coalesce("place_before", lit("absent")).alias("place_before"),
            coalesce("place_after", "place_before").alias("place_after"),
        )
        .agg(count("*").alias("consumer_count"))
    )
