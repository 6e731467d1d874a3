"""Streaming ingestion of event export files into a staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from bandfunnel.plans.staging import prepare_events_for_staging
from bandfunnel.sources.exports import EVENT_EXPORT, validate_lines
from bandfunnel.sources.scratch import persisted
from bandfunnel.sources.stored import LoadId, AppendOnlyTable
from bandfunnel.streaming.feeds import EVENT_LINES
from bandfunnel.streaming.job import StreamJob


class EventStagingJob(StreamJob):
    """Appends valid lines to a typed Parquet table and quarantines invalid lines with their rejection reason."""

    feed = EVENT_LINES

    def __init__(self, spark: SparkSession, folder: str, zone: str = "UTC") -> None:
        super().__init__(spark, folder)
        self.zone = zone
        self.staged = AppendOnlyTable(
            spark,
            f"{folder}/staged",
            "consumer_id string, campaign_name string, event_date bigint, event_type_id int",
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", "line_text string, reason string"
        )

    def read(self) -> DataFrame:
        return self.staged.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        # After parsing, the raw text is only needed for invalid lines.
        invalid_line_text = when(col("reason").isNotNull(), col("line_text"))
        return validate_lines(stream, EVENT_EXPORT).withColumn(
            "line_text", invalid_line_text
        )

    def merge(self, load_id: LoadId, batch_df: DataFrame) -> None:
        with persisted(batch_df):
            self.quarantine.append(load_id, batch_df.where(col("reason").isNotNull()))
            self.staged.append(
                load_id,
                prepare_events_for_staging(
                    batch_df.where(col("reason").isNull()), self.zone
                ),
            )
