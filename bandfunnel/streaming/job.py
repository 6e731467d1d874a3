"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from bandfunnel.settings import default_settings
from bandfunnel.sources.scratch import persisted
from bandfunnel.sources.stored import LoadId
from bandfunnel.streaming.feeds import EVENTS, Feed

# State grows with the number of consumers, so keep it off the JVM heap unless the session overrides this.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in one folder.

    Each micro-batch is written as an idempotent load keyed by batch ID. On restart, Spark retries the
    unfinished batch with the same ID, and tables that have already committed it skip it. Starting a
    job on the same folder therefore resumes it without data loss or double counting.

    The jobs do not use watermarks, which would drop late events that must be counted.

    Attributes:
        feed: The job's input source.
        is_stateful: Whether Spark keeps state for :meth:`transform`.
    """

    feed: ClassVar[Feed] = EVENTS
    is_stateful = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def watch(
        self, path: str, max_files_per_batch: int | None = None, **trigger_options: Any
    ) -> StreamingQuery:
        """:meth:`start` the job on the files that arrive in a folder."""
        return self.start(
            self.feed.read(self.spark, path, max_files_per_batch), **trigger_options
        )

    def start(self, stream: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the job. ``trigger_options`` are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take_batch)
        )
        with default_settings(stream.sparkSession, _STATE_STORE_CONFIG):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""

    @abstractmethod
    def merge(self, load_id: LoadId, batch_df: DataFrame) -> None:
        """Merge one micro-batch of :meth:`transform`'s output into the tables."""

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = LoadId("stream", batch_id)
        if not self.is_stateful:
            self.merge(load_id, batch_df)
            return
        # Rename the columns because Spark 4.1 fails to cache a sorted batch with the stream's original names.
        with persisted(
            batch_df.toDF(*[f"_{name}" for name in batch_df.columns])
        ) as cached_df:
            # Force evaluation: state is only committed as the batch is consumed, and a retried merge reads no rows.
            cached_df.write.format("noop").mode("append").save()
            self.merge(load_id, cached_df.toDF(*batch_df.columns))


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is constant within a micro-batch, even across
    retries, so a key is new if and only if it has been seen with a single batch timestamp.
    """
    grouped = stream.select(*columns, current_timestamp().alias("batch_ts")).groupBy(
        *columns
    )
    return (
        grouped.agg((F.min("batch_ts") == F.max("batch_ts")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
