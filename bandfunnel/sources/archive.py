"""Archive raw exports as line tables (Parquet, one row per line) and restore them to text files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

from bandfunnel.operators.skew import broadcast_if_small
from bandfunnel.sources.exports import LAYOUTS
from bandfunnel.sources.files import Location
from bandfunnel.sources.scratch import (
    checkpoint_to_shared_storage,
    new_scratch_path,
    temporary_folder,
)
from bandfunnel.sources.sinks import write_parquet
from bandfunnel.sources.tables import TableCatalog

_IDS_PER_BLOCK = 2**33


def archive_export(spark: SparkSession, export_path: str, output_path: str) -> None:
    """Archive an export's text files as a line table, the input to the audit and quarantine steps.

    ``line_id`` increases monotonically within each file and across files in path order, but is not consecutive.
    Assigning it sorts only the file blocks (input splits), never the lines.
    """
    Location(spark, output_path).require_absent()
    block_keys = ["file_path", "file_block_start"]
    # The lower bits of monotonically_increasing_id() hold the row number within the partition, in read order.
    lines_df = spark.read.text(export_path).select(
        *[f"_metadata.{name}" for name in (*block_keys, "file_name")],
        col("value").alias("line_text"),
        (monotonically_increasing_id() % _IDS_PER_BLOCK).alias("row_no"),
    )
    blocks_df = (
        lines_df.select(block_keys)
        .distinct()
        .withColumn("block_no", row_number().over(Window.orderBy(block_keys)) - 1)
    )
    line_id = (col("block_no") * _IDS_PER_BLOCK + col("row_no")).alias("line_id")
    numbered_df = lines_df.join(
        broadcast_if_small(checkpoint_to_shared_storage(blocks_df)), block_keys
    )
    write_parquet(numbered_df.select(line_id, "file_name", "line_text"), output_path)


def read_line_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the archived exports in ``data_dir``, keyed by table name."""
    return {name: TableCatalog(spark, data_dir).read(name) for name in LAYOUTS}


def restore_export(lines_df: DataFrame, path: str) -> str:
    """Write every line of a line table, unchanged, to a new directory of text files and return its path."""
    lines_df.select("line_text").write.text(path)
    return path


def restore_export_to_scratch(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore the named line table as text files on shared scratch storage and return the path."""
    return restore_export(
        TableCatalog(spark, data_dir).read(table), new_scratch_path(spark, table)
    )


@contextmanager
def temporary_exports(
    spark: SparkSession, data_dir: str, *tables: str
) -> Iterator[list[str]]:
    """Restore the named line tables for the duration of a ``with`` block and yield their paths."""
    with temporary_folder(spark, "exports") as temp_dir:
        yield [
            restore_export(
                TableCatalog(spark, data_dir).read(table), f"{temp_dir.path}/{table}"
            )
            for table in tables
        ]
