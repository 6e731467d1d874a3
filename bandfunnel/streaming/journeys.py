"""Conversion matching and contact sessionization over out-of-order events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
)

from bandfunnel.domain import CONVERSION_HORIZON, CONVERTED, TARGETED
from bandfunnel.functions.measures import has_code, event_time_if_code
from bandfunnel.functions.times import min_timestamp, intervals_between
from bandfunnel.operators.filters import filter_not_null, filter_complete_events
from bandfunnel.operators.groups import add_first_conversion
from bandfunnel.operators.sizing import spread
from bandfunnel.operators.skew import lookup_join
from bandfunnel.sources.scratch import persisted
from bandfunnel.sources.stored import UpsertTable, LoadId, AppendOnlyTable
from bandfunnel.streaming.job import StreamJob, deduplicate_stream

_KEY_COLUMNS = ["consumer_id", "campaign_name"]
_KEY_SCHEMA = "consumer_id string, campaign_name string"


class ConversionMatcher(StreamJob):
    """Matches the first targeting event per consumer and campaign to the next conversion in event time.

    The state per consumer and campaign holds the earliest targeting time and a converted flag.
    A late targeting event can change or retract a match, so every conversion is also logged to a table;
    a list in per-key state would not scale to hot keys such as house accounts. Each batch recomputes
    matches only for the converted consumers it contains.
    """

    is_stateful = True

    def __init__(
        self, spark: SparkSession, folder: str, horizon: timedelta = CONVERSION_HORIZON
    ) -> None:
        super().__init__(spark, folder)
        self.horizon = horizon
        self.conversions = AppendOnlyTable(
            spark, f"{folder}/conversions", f"{_KEY_SCHEMA}, converted_ts timestamp_ntz"
        )
        self.matches = UpsertTable(
            spark,
            f"{folder}/matches",
            f"{_KEY_SCHEMA}, targeted_ts timestamp_ntz, converted_ts timestamp_ntz",
            _KEY_COLUMNS,
        )

    def read(self) -> DataFrame:
        return self.matches.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        # Every event updates its key's summary row (null converted_ts). A conversion also emits its own row.
        converted_ts_values = array_distinct(
            array(lit(None), event_time_if_code(CONVERTED))
        )
        return (
            filter_complete_events(stream, TARGETED, CONVERTED)
            .withColumn("converted_ts", explode(converted_ts_values))
            .groupBy(*_KEY_COLUMNS, "converted_ts")
            .agg(
                F.min(event_time_if_code(TARGETED)).alias("entered_ts"),
                bool_or(has_code(CONVERTED)).alias("has_converted"),
            )
            .where("has_converted")
            .drop("has_converted")
        )

    def merge(self, load_id: LoadId, batch_df: DataFrame) -> None:
        self.conversions.append(load_id, filter_not_null(batch_df, "converted_ts"))
        entries_df = filter_not_null(batch_df, "entered_ts").select(
            *_KEY_COLUMNS, "entered_ts"
        )
        # Filter the conversion log to the batch's keys first, so a small batch shuffles only matching conversions.
        with persisted(
            lookup_join(
                self.conversions.read(),
                entries_df.select(_KEY_COLUMNS),
                _KEY_COLUMNS,
                "left_semi",
            )
        ) as conversions_df:
            matches_df = add_first_conversion(
                entries_df, conversions_df, _KEY_COLUMNS, self.horizon
            )
            change_columns = {
                "targeted_ts": col("entered_ts"),
                "is_removed": col("converted_ts").isNull(),
            }
            self.matches.apply(load_id, matches_df.withColumns(change_columns))


class ContactBurstDetector(StreamJob):
    """Detects bursts of at least ``min_contacts`` contacts per consumer, each within ``gap`` of the previous one.

    The state holds the distinct contacts. The ``runs`` table stores every session, including short ones, since
    a late contact can extend a session or merge two. Sessions are more than ``gap`` apart, so their number per
    consumer is bounded by elapsed time, regardless of contact volume.
    """

    is_stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(hours=1),
        min_contacts: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.min_contacts = min_contacts
        self.runs = UpsertTable(
            spark,
            f"{folder}/runs",
            "consumer_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, contact_count bigint",
            ["consumer_id", "first_ts"],
        )

    def read(self) -> DataFrame:
        # The predicate is monotonic: sessions only grow, and a tombstone carries the merged session's count.
        return self.runs.read_lasting(col("contact_count") >= self.min_contacts)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_not_null(stream, "event_ts").where(has_code(TARGETED)),
            [*_KEY_COLUMNS, "event_ts"],
        )

    def merge(self, load_id: LoadId, batch_df: DataFrame) -> None:
        # Pre-aggregate into time buckets one gap wide, since contacts in a bucket always share a session.
        contacts_df = batch_df.withColumn(
            "stretch", intervals_between(min_timestamp(), "event_ts", self.gap)
        )
        keys = ["consumer_id", "stretch"]
        row_count = batch_df.count()
        new_df = (
            spread(contacts_df, keys, row_count)
            .groupBy(*keys)
            .agg(
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
                count("*").alias("contact_count"),
                lit(True).alias("is_new"),
            )
        )
        existing_df = self.runs.read_matching(batch_df.select("consumer_id"))
        intervals_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            new_df.drop("stretch")
        )
        self.runs.apply(
            load_id,
            self._changes(
                spread(
                    intervals_df,
                    ["consumer_id"],
                    row_count + self.runs.estimated_size(),
                )
            ),
        )

    def _changes(self, intervals_df: DataFrame) -> DataFrame:
        """Sessionize intervals. Each changed session upserts its first key and deletes its other stored keys."""
        consumer_window = Window.partitionBy("consumer_id").orderBy(
            "first_ts", "is_new"
        )
        session_cutoff = F.max("last_ts").over(
            consumer_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(self.gap)
        session_window = Window.partitionBy("consumer_id", "run_no")
        is_session_start = col("starts_run")
        return (
            intervals_df.withColumn(
                "starts_run", coalesce(col("first_ts") > session_cutoff, lit(True))
            )
            .withColumn("run_no", count_if(is_session_start).over(consumer_window))
            .withColumns(
                {
                    "last_ts": F.max("last_ts").over(session_window),
                    "contact_count": F.sum("contact_count").over(session_window),
                    "has_changed": bool_or("is_new").over(session_window),
                }
            )
            .where(col("has_changed") & (is_session_start | ~col("is_new")))
            .withColumn("is_removed", ~is_session_start)
        )
