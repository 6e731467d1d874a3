"""Current-state consumer table, maintained from batches of inserts, updates and account closures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from bandfunnel.domain import KPI_NAMES
from bandfunnel.operators.consumers import get_latest_updates
from bandfunnel.operators.filters import filter_not_null
from bandfunnel.sources.stored import UpsertTable, LoadId
from bandfunnel.sources.tables import SCHEMAS


class ConsumerStore:
    """Stores the latest state of consumers and their KPIs.

    Each updated row records the version of its update, and closed accounts are kept as tombstones.
    This prevents a late-arriving older update from overwriting a newer one or reopening a closed account.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, SCHEMAS["kpi_updates"], ["consumer_id"])

    def initialize(self, consumers: DataFrame) -> None:
        """Write the initial snapshot if the store does not already exist."""
        self.table.initialize(
            consumers.withColumns(
                {
                    "update_id": lit(None),
                    "effective_ts": lit(None),
                    "is_closed": lit(False),
                }
            )
        )

    def merge(self, load_id: LoadId, updates: DataFrame) -> None:
        """Upsert each consumer's latest update in the batch if it is newer than the stored version.

        Stored rows are filtered to the batch's consumers first, so a small batch does not shuffle the whole table.
        """
        version = struct("effective_ts", "update_id")
        existing = filter_not_null(
            self.table.read_matching(updates.select("consumer_id")), "update_id"
        )
        existing = existing.select("consumer_id", version.alias("stored_version"))
        newer_updates = (
            get_latest_updates(updates, ["is_closed", *KPI_NAMES])
            .join(existing, "consumer_id", "left")
            .where(col("stored_version").isNull() | (version > col("stored_version")))
        )
        self.table.apply(load_id, newer_updates.withColumn("is_removed", lit(False)))

    def read(self) -> DataFrame:
        """Return the open accounts. ``update_id`` is null for rows unchanged since the initial snapshot."""
        return (
            self.table.read()
            .where(~col("is_closed"))
            .select("consumer_id", *KPI_NAMES, "update_id")
        )
