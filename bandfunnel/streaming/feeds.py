"""File-based streaming sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Feed:
    """Definition of a streaming file source.

    Attributes:
        file_format: Format of the input files.
        schema: DDL schema of the input files.
        table: Name of the table that stores the feed's history.
        arrival_column: Column of that table that defines arrival order.
    """

    file_format: str
    schema: str
    table: str
    arrival_column: str

    def read(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over a folder, or over the folders that match a glob."""
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.load(path)


EVENTS = Feed("parquet", SCHEMAS["campaign_events"], "campaign_events", "received_ts")
KPI_UPDATES = Feed("parquet", SCHEMAS["kpi_updates"], "kpi_updates", "update_id")
EVENT_LINES = Feed("text", "line_text string", "event_lines", "line_id")
