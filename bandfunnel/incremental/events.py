"""Incremental tables partitioned by event date. Late-arriving events are assigned to the day they occurred."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from bandfunnel.functions.times import event_day, week_start
from bandfunnel.operators.consumers import get_latest_updates
from bandfunnel.operators.filters import filter_not_null
from bandfunnel.operators.funnel import (
    FUNNEL_SCHEMA,
    add_up_stages,
    compute_audience_funnel,
)
from bandfunnel.operators.sizing import spread, repartition_evenly, estimate_num_tasks
from bandfunnel.operators.skew import lookup_join
from bandfunnel.settings import MAX_BROADCAST_ROWS, SHUFFLE_PARTITIONS, raised_setting
from bandfunnel.sources.scratch import materialize, temporary_folder
from bandfunnel.sources.stored import DatePartitionedTable, LoadId

_EVENT_COLUMNS = ("consumer_id", "campaign_name", "event_ts", "event_type_id")
_EVENT_STORE_SCHEMA = (
    "consumer_id string, campaign_name string, event_ts timestamp_ntz, event_type_id int, "
    "event_day date, first_received_ts timestamp_ntz, delivery_count bigint"
)


class EventStore:
    """Stores deduplicated events with their first received timestamp and delivery count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DatePartitionedTable(
            spark,
            path,
            _EVENT_STORE_SCHEMA,
            "event_day",
            self._one_row_per_event,
            keys=_EVENT_COLUMNS,
        )

    def merge(self, load_id: LoadId, events: DataFrame) -> None:
        """Append a load of deliveries to their ``event_day`` partitions without reading or rewriting stored rows."""
        deliveries = events.select(
            *_EVENT_COLUMNS,
            event_day("event_ts").alias("event_day"),
            col("received_ts").alias("first_received_ts"),
            lit(1).alias("delivery_count"),
        )
        self.table.merge(
            load_id,
            repartition_evenly(deliveries, _EVENT_COLUMNS, self._one_row_per_event),
        )

    def purge(self, updates: DataFrame, cutoff_date: date) -> list[str]:
        """Delete events before ``cutoff_date`` and all events of accounts closed by their latest update.

        Events with a null timestamp expire based on ``first_received_ts``. Only affected partitions are rewritten,
        in one atomic commit, so an interrupted purge changes nothing and is safe to retry.

        Returns:
            Other runs' directories that still contain deleted events after :meth:`DatePartitionedTable.clean_up`.
        """
        day = col("event_day")
        is_expired = coalesce(day, event_day("first_received_ts")) < lit(cutoff_date)
        # Predicates on the partition column alone enable partition pruning.
        may_expire = day.isNull() | (day < cutoff_date)
        may_retain = day.isNull() | (day >= cutoff_date)
        spark = self.table.spark
        table_size = self.table.estimated_size()
        # If there are too many closed accounts to broadcast, the join shuffles the whole store.
        num_tasks = estimate_num_tasks(spark, table_size)
        with temporary_folder(spark, "purge") as temp_dir, raised_setting(
            spark, SHUFFLE_PARTITIONS, num_tasks
        ):
            closed_ids = (
                get_latest_updates(updates, ["is_closed"])
                .where("is_closed")
                .select("consumer_id")
            )
            closed_ids = materialize(closed_ids, temp_dir / "closed")
            # An event is purged iff any of its stored rows matches, so finding the partitions needs no deduplication.
            unmerged_rows = self.table.read_parts()
            expired, recent = unmerged_rows.where(
                may_expire & is_expired
            ), unmerged_rows.where(may_retain)
            if closed_ids.count() > MAX_BROADCAST_ROWS.of(spark):
                # The non-broadcast join aggregates a sample of the rows; its task size must not grow with the files.
                recent = spread(recent, self.table.keys, table_size)
            self.table.remove(
                expired.unionByName(
                    lookup_join(recent, closed_ids, ["consumer_id"], "left_semi")
                ),
                lambda df: lookup_join(
                    df.where(may_retain & ~is_expired),
                    closed_ids,
                    ["consumer_id"],
                    "left_anti",
                ),
            )
        return self.table.clean_up()

    def read(self) -> DataFrame:
        """Return the stored events. Filter on ``event_day`` to prune partitions."""
        return self.table.read()

    @staticmethod
    def _one_row_per_event(deliveries: DataFrame) -> DataFrame:
        return deliveries.groupBy(*_EVENT_COLUMNS, "event_day").agg(
            F.min("first_received_ts").alias("first_received_ts"),
            F.sum("delivery_count").alias("delivery_count"),
        )


class DailyFunnelStore:
    """Stores an audience's daily funnel counts per campaign. Partitioned by week because the data is small."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"event_day date, {FUNNEL_SCHEMA}, week_start date"
        keys = ["event_day", "campaign_name"]
        self.table = DatePartitionedTable(
            spark, path, schema, "week_start", add_up_stages, compact_at=16, keys=keys
        )

    def merge(self, load_id: LoadId, events: DataFrame, audience: DataFrame) -> None:
        """Add a load's counts to the stored totals without rereading earlier loads.

        Args:
            audience: The output of :func:`~bandfunnel.operators.consumers.count_band_rows_per_consumer`.
        """
        dated_events = filter_not_null(events, "event_ts").withColumn(
            "event_day", event_day("event_ts")
        )
        counts = compute_audience_funnel(
            dated_events, audience, by=["event_day", "campaign_name"]
        )
        self.table.merge(
            load_id, counts.withColumn("week_start", week_start("event_day"))
        )

    def read(self) -> DataFrame:
        """Return the stored daily funnel counts."""
        return self.table.read().drop("week_start")
