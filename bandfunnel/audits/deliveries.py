"""Audits of delivered export files and late-arriving events."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, min_by, when

from bandfunnel.domain import TimeWindow
from bandfunnel.functions.measures import is_stage
from bandfunnel.functions.text import count_fields
from bandfunnel.functions.times import timestamp_ntz_literal
from bandfunnel.operators.filters import filter_time_window
from bandfunnel.sources.exports import LAYOUTS

# Arrival cutoff for each restated count, as an offset from the window end.
_LATENESS_CUTOFFS = {
    "at_close": timedelta(0),
    "after_1_day": timedelta(days=1),
    "after_7_days": timedelta(days=7),
}


def export_file_audit(line_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return total, blank and duplicate line counts and min/max field counts for each export file.

    A line is a duplicate if the same text has a smaller ``line_id`` in any file of its table. Duplicates are
    counted by subtracting first occurrences from non-blank lines, which avoids collecting all copies of a line.

    Args:
        line_tables: Archived exports keyed by table name, which determines their layout.
    """
    labelled_tables = [
        lines.withColumns(
            {"source_table": lit(name), "fields": count_fields(LAYOUTS[name].record())}
        )
        for name, lines in line_tables.items()
    ]
    lines = reduce(DataFrame.unionByName, labelled_tables)
    has_text = col("line_text") != ""
    file_stats = lines.groupBy("source_table", "file_name").agg(
        count("*").alias("line_count"),
        count_if(~has_text).alias("blank_lines"),
        F.min(when(has_text, col("fields"))).alias("min_fields"),
        F.max(when(has_text, col("fields"))).alias("max_fields"),
    )
    first_occurrence_counts = (
        lines.where(has_text)
        .groupBy("line_text", "source_table")
        .agg(min_by("file_name", "line_id").alias("file_name"))
        .groupBy("source_table", "file_name")
        .agg(count("*").alias("original_lines"))
    )
    duplicate_count = (
        col("line_count") - col("blank_lines") - coalesce("original_lines", lit(0))
    )
    audit = file_stats.join(
        first_occurrence_counts, ["source_table", "file_name"], "left"
    )
    return audit.select(*file_stats.columns, duplicate_count.alias("repeated_lines"))


def late_event_restatement(events: DataFrame, window: TimeWindow) -> DataFrame:
    """Count the in-window events received by the window end, one day later, one week later and in total.

    Counts are grouped by campaign and stage code. Redelivered events are deduplicated to their earliest arrival.
    """
    first_arrivals = (
        filter_time_window(events, window)
        .where(is_stage())
        .groupBy("consumer_id", "campaign_name", "event_ts", "event_type_id")
        .agg(F.min("received_ts").alias("arrived_ts"))
    )
    cutoff_counts = [
        count_if(col("arrived_ts") <= timestamp_ntz_literal(window.end + offset)).alias(
            name
        )
        for name, offset in _LATENESS_CUTOFFS.items()
    ]
    return first_arrivals.groupBy("campaign_name", "event_type_id").agg(
        *cutoff_counts, count("*").alias("in_the_end")
    )
