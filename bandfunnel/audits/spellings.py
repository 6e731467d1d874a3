"""Detect spelling variants of IDs and names, which drop events from joins and split report rows."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    length,
    lower,
    octet_length,
    trim,
    when,
)

from bandfunnel.functions.columns import explode_rows, alias_columns
from bandfunnel.operators.filters import filter_not_null


def key_spelling_audit(events: DataFrame, consumers: DataFrame) -> DataFrame:
    """Map each variant of an inconsistently spelled consumer ID or campaign name to its ``preferred`` spelling.

    Variants differ only in leading or trailing spaces, case or Unicode normalization form. They are ranked by
    presence in the consumer table, then by highest event count, then by code point order.

    Returns:
        ``key_name``, ``spelling``, ``preferred``, and the spelling's ``event_count`` and ``consumer_rows``.
    """

    def build_occurrence(
        key_col: str, is_event: bool
    ) -> dict[str, Column | str | bool]:
        return {"key_name": key_col, "spelling": col(key_col), "is_event": is_event}

    occurrences = events.select(
        explode_rows(
            [
                build_occurrence("consumer_id", True),
                build_occurrence("campaign_name", True),
            ]
        )
    )
    occurrences = filter_not_null(
        occurrences.unionByName(
            consumers.select(alias_columns(build_occurrence("consumer_id", False)))
        ),
        "spelling",
    )
    spelling_counts = occurrences.groupBy("key_name", "spelling").agg(
        count_if("is_event").alias("event_count"),
        count_if(~col("is_event")).alias("consumer_rows"),
    )
    preference_order = [col("consumer_rows") == 0, desc("event_count"), "spelling"]
    variant_window = Window.partitionBy("key_name", "plain").orderBy(*preference_order)
    variant_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        spelling_counts.withColumn("plain", _normalize_spelling(col("spelling")))
        .withColumns(
            {
                "preferred": first("spelling").over(variant_window),
                "group_size": count("*").over(variant_window),
            }
        )
        .where(col("group_size") > 1)
        .select("key_name", "spelling", "preferred", "event_count", "consumer_rows")
    )


def _normalize_spelling(spelling: Column) -> Column:
    """Trim, lowercase and NFC-normalize text. Spark lacks NFC support, so non-ASCII text uses a Python UDF."""

    @arrow_udf("string")
    def lowercase_and_normalize(texts: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFC", text.lower())
            for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    trimmed = trim(spelling)
    return coalesce(
        lowercase_and_normalize(when(octet_length(trimmed) > length(trimmed), trimmed)),
        lower(trimmed),
    )
