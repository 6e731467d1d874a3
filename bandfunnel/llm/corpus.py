"""Corpus table schemas, document keys and span helpers.

Each row is a separate document, even if its id is null or duplicated. Null text is treated as empty.
Intermediate tables identify a row by ``key``, a composite of its id and text hash. Operators return the full
input row in the ``document`` struct, so extra input columns cannot collide with output columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    xxhash64,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

KEY_TYPE = "struct<id: bigint, digest: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> Column:
    """Build the ``key`` struct from the id and text hash. Null ids compare equal, including in joins."""
    # Cast to the exact type of a materialized key so that joins can reuse an existing partitioning by key.
    return struct("doc_id", xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's ``key`` and ``text``."""
    return documents.select(row_key(), text_or_empty().alias("text"))


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select each document's ``key`` and a ``document`` struct containing all its columns."""
    return documents.select(row_key(), struct("*").alias("document"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[begin, end)`` intervals into a sorted ``spans`` array per ``key``."""
    window = Window.partitionBy("key").orderBy("begin", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_gap_count = count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("after_gap", col("begin") > prev_max_end)
        .withColumn("span_no", running_gap_count)
        .groupBy("key", "span_no")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("begin", "end"))).alias("spans"))
    )


def spans_or_empty() -> Column:
    """Replace null ``spans`` with an empty array after an outer join with the output of :func:`merge_spans`."""
    return coalesce("spans", array())


def covered_length(spans: Column | str) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda total, span: total + span.end - span.begin
    )
