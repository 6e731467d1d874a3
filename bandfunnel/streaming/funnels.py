"""Streaming funnel aggregations."""

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from bandfunnel.domain import Funnel
from bandfunnel.functions.times import hour_start, week_start
from bandfunnel.operators.consumers import count_band_rows_per_consumer
from bandfunnel.operators.filters import filter_time_window
from bandfunnel.operators.funnel import (
    FUNNEL_SCHEMA,
    add_up_stages,
    compute_audience_funnel,
    pivot_event_counts,
)
from bandfunnel.sources.stored import (
    DatePartitionedTable,
    LoadId,
    AppendOnlyTable,
    OverwriteTable,
)
from bandfunnel.streaming.job import StreamJob, deduplicate_stream


class RunningFunnel(StreamJob):
    """Publishes each campaign's funnel totals after every micro-batch.

    The audience is snapshotted when the job first starts, so it stays the same across restarts.
    A distinct-consumer funnel keeps state for each consumer, campaign and event type seen within the window.
    An event-count funnel needs no state beyond its totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, consumers: DataFrame, funnel: Funnel
    ) -> None:
        super().__init__(spark, folder)
        self.consumers = consumers
        self.funnel = funnel
        self.is_stateful = funnel.kind.unique
        self.audience = AppendOnlyTable(
            spark, f"{folder}/audience", "consumer_id string, listings bigint"
        )
        self.totals = OverwriteTable(spark, f"{folder}/totals", FUNNEL_SCHEMA)

    def start(self, stream: DataFrame, **trigger_options: Any) -> StreamingQuery:
        self.audience.append(
            LoadId("start"),
            count_band_rows_per_consumer(
                self.consumers, self.funnel.band, self.funnel.kind.kpi
            ),
        )
        return super().start(stream, **trigger_options)

    def read(self) -> DataFrame:
        return self.totals.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        columns = ["consumer_id", "campaign_name", "event_type_id"]
        in_window_df = filter_time_window(stream, self.funnel.exact_window)
        return (
            deduplicate_stream(in_window_df, columns)
            if self.funnel.kind.unique
            else in_window_df.select(*columns)
        )

    def merge(self, load_id: LoadId, batch_df: DataFrame) -> None:
        self.totals.merge(
            load_id,
            compute_audience_funnel(batch_df, self.audience.read()),
            add_up_stages,
        )


class HourlyFunnel(StreamJob):
    """Counts each campaign's events per hour of event time.

    Events with a null timestamp, or received more than ``lateness`` after it, are quarantined. Lateness is
    computed per row, so unlike with a watermark the result does not depend on batch boundaries. Each batch
    writes only its own counts, to the affected weekly partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta = timedelta(days=2)
    ) -> None:
        super().__init__(spark, folder)
        self.lateness = lateness
        schema = f"hour_start timestamp_ntz, {FUNNEL_SCHEMA}, week_start date"
        keys = ["hour_start", "campaign_name"]
        self.counts = DatePartitionedTable(
            spark,
            f"{folder}/counts",
            schema,
            "week_start",
            add_up_stages,
            compact_at=16,
            keys=keys,
        )
        self.set_aside = AppendOnlyTable(spark, f"{folder}/set_aside", self.feed.schema)

    def read(self) -> DataFrame:
        return self.counts.read().drop("week_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        is_timely = col("event_ts") >= col("received_ts") - lit(self.lateness)
        return stream.withColumn("is_timely", coalesce(is_timely, lit(False)))

    def merge(self, load_id: LoadId, batch_df: DataFrame) -> None:
        self.set_aside.append(load_id, batch_df.where(~col("is_timely")))
        on_time_df = batch_df.where("is_timely").withColumn(
            "hour_start", hour_start("event_ts")
        )
        counts_df = pivot_event_counts(on_time_df, ["hour_start", "campaign_name"])
        self.counts.merge(
            load_id, counts_df.withColumn("week_start", week_start("hour_start"))
        )
