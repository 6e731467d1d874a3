"""Greedy maximum coverage: select campaigns to maximize their combined reach."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from bandfunnel.domain import Band, TimeWindow
from bandfunnel.operators.consumers import get_audience_members
from bandfunnel.operators.filters import filter_time_window
from bandfunnel.operators.groups import get_campaign_audiences
from bandfunnel.sources.scratch import persisted
from bandfunnel.sources.tables import create_literal_df


def widest_reach_campaigns(
    events: DataFrame,
    consumers: DataFrame,
    band: Band,
    window: TimeWindow,
    max_campaigns: int = 10,
) -> DataFrame:
    """Greedily select up to ``max_campaigns`` campaigns by incremental reach among consumers in the band.

    Ties are broken by campaign name, and selection stops early when no campaign adds reach. Contacts are
    persisted partitioned and sorted by consumer, so each iteration shuffles only per-campaign counts and
    collects one row.
    """
    spark = events.sparkSession
    contacts = (
        get_campaign_audiences(filter_time_window(events, window))
        .repartition("consumer_id")
        .join(
            get_audience_members(consumers, band).select("consumer_id"), "consumer_id"
        )
        .sortWithinPartitions("consumer_id")
    )
    rows, selected_campaigns, total_reach = [], [], 0
    with persisted(contacts):
        for rank in range(1, max_campaigns + 1):
            reached_consumers = contacts.where(
                col("campaign_name").isin(selected_campaigns)
            ).select("consumer_id")
            incremental_reach = (
                contacts.join(reached_consumers, "consumer_id", "left_anti")
                .groupBy("campaign_name")
                .count()
            )
            best = incremental_reach.orderBy(desc("count"), "campaign_name").first()
            if best is None:
                break
            selected_campaigns.append(best.campaign_name)
            total_reach += best["count"]
            rows.append((rank, best.campaign_name, best["count"], total_reach))
    return create_literal_df(
        spark,
        rows,
        "pick_no int, campaign_name string, added_reach bigint, total_reach bigint",
    )
