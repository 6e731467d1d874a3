"""Streaming audience membership, maintained from consumer KPI updates."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from bandfunnel.domain import Band
from bandfunnel.operators.consumers import (
    get_audience_members,
    is_update_in_band,
    get_latest_updates,
)
from bandfunnel.sources.stored import UpsertTable, LoadId
from bandfunnel.streaming.feeds import KPI_UPDATES
from bandfunnel.streaming.job import StreamJob


class LiveAudience(StreamJob):
    """Upserts and deletes the members of a ``kpi1`` band, initialized from a consumer table.

    The state holds the latest update per consumer, so stale updates that arrive out of order have no effect.
    """

    feed = KPI_UPDATES
    is_stateful = True

    def __init__(
        self, spark: SparkSession, folder: str, consumers: DataFrame, band: Band
    ) -> None:
        super().__init__(spark, folder)
        self.consumers = consumers
        self.band = band
        self.members = UpsertTable(
            spark,
            f"{folder}/members",
            "consumer_id string, kpi1 double, update_id bigint",
            ["consumer_id"],
        )

    def start(self, stream: DataFrame, **trigger_options: Any) -> StreamingQuery:
        self.members.initialize(
            get_audience_members(self.consumers, self.band).withColumn(
                "update_id", lit(None)
            )
        )
        return super().start(stream, **trigger_options)

    def read(self) -> DataFrame:
        return self.members.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_updates(stream, ["is_closed", "kpi1"])

    def merge(self, load_id: LoadId, batch_df: DataFrame) -> None:
        self.members.apply(
            load_id, batch_df.withColumn("is_removed", ~is_update_in_band(self.band))
        )
