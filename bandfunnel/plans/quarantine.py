"""Quarantine lines that would fail strict validation so that valid lines can still be processed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from bandfunnel.sources.exports import LAYOUTS, validate_lines
from bandfunnel.sources.files import Location

_SCHEMA = "source_table string, line_id bigint, file_name string, line_text string, reason string, verdict string"


def validate_and_route_lines(
    spark: SparkSession, line_tables: Mapping[str, DataFrame], output_path: str
) -> None:
    """Validate each line and write it to the ``verdict=quarantined`` or ``verdict=accepted`` partition.

    Both partitions are written in a single pass and commit, so each line appears in exactly one of them.

    Args:
        line_tables: Archived exports keyed by table name. The name selects the layout to validate against.
    """
    Location(spark, output_path).require_absent()
    validated_tables = [
        validate_lines(lines, LAYOUTS[name]).select(
            lit(name).alias("source_table"),
            "line_id",
            "file_name",
            "line_text",
            "reason",
        )
        for name, lines in line_tables.items()
    ]
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    classified_lines = reduce(DataFrame.unionByName, validated_tables).withColumn(
        "verdict", verdict
    )
    classified_lines.write.parquet(output_path, partitionBy="verdict")


def _read_lines_by_verdict(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    return (
        spark.read.schema(_SCHEMA)
        .parquet(path)
        .where(col("verdict") == verdict)
        .drop("verdict")
    )


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines rejected by :func:`validate_and_route_lines`, with their full text and rejection reason."""
    return _read_lines_by_verdict(spark, path, "quarantined")


def read_accepted_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines accepted by :func:`validate_and_route_lines`."""
    return _read_lines_by_verdict(spark, path, "accepted").drop("reason")
