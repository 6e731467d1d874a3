"""Lookalike audience expansion based on similarity to recent converters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if

from bandfunnel.domain import CONVERTED, KPI_NAMES, TimeWindow
from bandfunnel.functions.measures import has_code, is_stage
from bandfunnel.functions.times import in_window
from bandfunnel.models.features import get_complete_profiles, scale_kpis
from bandfunnel.models.neighbours import find_nearest_neighbours
from bandfunnel.sources.scratch import checkpoint_to_shared_storage


def lookalike_audience(
    events: DataFrame, consumers: DataFrame, window: TimeWindow, count: int = 3
) -> DataFrame:
    """For each consumer who converted in the window, find the nearest consumers who never took part in a campaign.

    Uses exact Euclidean distance on the scaled KPIs, and only considers consumers who have all of them.
    """
    profiles = scale_kpis(get_complete_profiles(consumers))
    conversions = count_if(has_code(CONVERTED) & in_window("event_ts", window))
    participants = (
        events.where(is_stage())
        .groupBy("consumer_id")
        .agg(conversions.alias("conversions"))
    )

    is_converter = col("conversions") > 0
    is_candidate = col("conversions").isNull()
    points = checkpoint_to_shared_storage(
        profiles.join(participants, "consumer_id", "left")
        .where(is_converter | is_candidate)
        .select(
            col("consumer_id").alias("id"),
            array(*KPI_NAMES).alias("point"),
            "conversions",
        )
    )
    converters, candidates = (
        points.where(condition).drop("conversions")
        for condition in (is_converter, is_candidate)
    )
    return find_nearest_neighbours(converters, candidates, count).toDF(
        "consumer_id", "place", "lookalike_id", "distance"
    )
