"""Funnel breakdowns by slab, by funnel definition, and by point-in-time audience."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, explode, greatest, size

from bandfunnel.domain import (
    BY_DAY,
    BY_TIME,
    CONVERTED,
    TARGETED,
    UNIQUE,
    Band,
    Funnel,
    TimeWindow,
)
from bandfunnel.functions.measures import has_code, is_stage
from bandfunnel.functions.times import timestamp_ntz_literal
from bandfunnel.operators.consumers import build_band_history, count_rows_per_consumer
from bandfunnel.operators.filters import filter_time_window
from bandfunnel.operators.funnel import (
    compute_audience_funnel,
    compute_multiple_funnels,
    pivot_event_counts,
    sum_by_key,
)
from bandfunnel.operators.groups import get_campaign_participation
from bandfunnel.operators.running import as_of_join, top_n_per_group
from bandfunnel.operators.segments import get_matching_slab_ids, get_slab_members
from bandfunnel.operators.skew import slice_hot_keys_by_time


def funnel_by_slab(
    events: DataFrame, consumers: DataFrame, slabs: DataFrame, window: TimeWindow
) -> DataFrame:
    """Compute the funnel per slab and campaign in a single pass over the events.

    Each consumer row is joined once with an array of its slab IDs, which is exploded after the join.
    """
    consumer_slabs = consumers.select(
        "consumer_id", get_matching_slab_ids(slabs).alias("slabs")
    )
    audience = count_rows_per_consumer(consumer_slabs, "slabs").where(size("slabs") > 0)
    counts = compute_audience_funnel(filter_time_window(events, window), audience)
    return sum_by_key(
        counts.withColumn("segment_id", explode("slabs")),
        ["segment_id", "campaign_name"],
    )


def top_campaigns_per_slab(
    events: DataFrame,
    consumers: DataFrame,
    slabs: DataFrame,
    window: TimeWindow,
    top_n: int = 3,
    min_targeted: int = 20,
) -> DataFrame:
    """Return the ``top_n`` campaigns in each slab by conversion rate of targeted consumers.

    A campaign must target at least ``min_targeted`` consumers in the slab. Ties are broken by targeted count
    (descending), then by name.
    """
    responses = get_campaign_participation(
        filter_time_window(events, window).where(has_code(TARGETED, CONVERTED))
    )
    # Shuffle each consumer's slab IDs as a single set; its size is bounded by the slab table.
    members = (
        get_slab_members(consumers, slabs)
        .groupBy("consumer_id")
        .agg(collect_set("segment_id").alias("slabs"))
    )
    slab_responses = responses.join(members, "consumer_id").withColumn(
        "segment_id", explode("slabs")
    )
    rates = (
        sum_by_key(
            slab_responses, ["segment_id", "campaign_name"], ["targeted", "converted"]
        )
        .where(col("targeted") >= min_targeted)
        .withColumn("conversion_rate", col("converted") / col("targeted"))
    )
    sort_order = [desc("conversion_rate"), desc("targeted"), "campaign_name"]
    top_campaigns = top_n_per_group(rates, ["segment_id"], sort_order, top_n)
    return top_campaigns.select(
        "segment_id",
        "place",
        "campaign_name",
        "targeted",
        "converted",
        "conversion_rate",
    )


def funnel_variants_compared(
    events: DataFrame,
    consumers: DataFrame,
    band: Band,
    unique_band: Band,
    window: TimeWindow,
) -> DataFrame:
    """Compare the three funnel variants per campaign and stage code using a single join.

    ``by_time`` and ``by_day`` use ``band``. ``by_consumer`` counts distinct consumers and uses ``unique_band``.
    """
    variants = {
        "by_time": Funnel(BY_TIME, band, window),
        "by_day": Funnel(BY_DAY, band, window),
        "by_consumer": Funnel(UNIQUE, unique_band, window),
    }
    return compute_multiple_funnels(
        events.where(is_stage()), consumers, variants
    ).where(greatest(*variants) > 0)


def funnel_as_of_kpi(
    events: DataFrame,
    consumers: DataFrame,
    updates: DataFrame,
    band: Band,
    window: TimeWindow,
) -> DataFrame:
    """Compute each campaign's funnel from events whose consumer was in the band at event time."""
    join_keys = ["consumer_id"]
    events = filter_time_window(events, window)
    updates = updates.where(col("effective_ts") <= timestamp_ntz_literal(window.end))
    slices = slice_hot_keys_by_time(
        events.select(join_keys).unionByName(updates.select(join_keys)),
        join_keys,
        "event_ts",
    )

    counts = pivot_event_counts(events, [*join_keys, "campaign_name", "event_ts"])
    joined = as_of_join(
        counts,
        build_band_history(consumers, updates, band),
        join_keys,
        "event_ts",
        "effective_ts",
        slices,
    )
    return sum_by_key(joined.where("is_inside"), ["campaign_name"])
