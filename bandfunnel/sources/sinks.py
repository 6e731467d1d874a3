"""Write reports and tables, and read reports back. Writers never overwrite an existing path."""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    split,
    struct,
    to_csv,
)
from pyspark.sql.types import StructType

from bandfunnel.functions.text import field_at

# Quotes are escaped by doubling, and nothing is trimmed or rounded, so that a round trip is lossless.
_REPORT_FORMAT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Column name and data type for each line of a statistics file, in file order.
_STATS_LINES = {
    "kpi_count": "bigint",
    "kpi_sum": "double",
    "kpi_min": "double",
    "kpi_max": "double",
    "kpi_avg": "double",
    "kpi_stddev": "double",
}


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet table."""
    rows.write.parquet(path)


def limit_partitions(rows: DataFrame, max_partitions: int | None) -> DataFrame:
    """Coalesce to at most ``max_partitions`` partitions, without a shuffle. ``None`` means no limit."""
    if max_partitions is None:
        return rows
    if max_partitions < 1:
        raise ValueError(f"the limit must be at least 1, not {max_partitions}")
    return rows.coalesce(max_partitions)


def build_report_writer(report: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Build a writer for headerless CSV, one file per partition.

    Readers strip a byte-order mark (BOM) at the start of a file, so a first field that begins with one is quoted.
    """
    column_names = [
        name if name in partition_by else f"_{index}"
        for index, name in enumerate(report.columns)
    ]
    csv_line = to_csv(
        struct(*[name for name in column_names if name not in partition_by]),
        _REPORT_FORMAT,
    )
    lines_df = report.toDF(*column_names).select(
        regexp_replace(csv_line, "^\ufeff[^,]*", '"$0"').alias("line"), *partition_by
    )
    return (
        lines_df.write.format("text")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_by)
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write an aggregated report as a directory with a single text file.

    ``repartition(1)`` shuffles only the aggregated rows to the write task; ``coalesce(1)`` would run the
    final aggregation in that single task as well.
    """
    build_report_writer(report.repartition(1)).save(path)


def write_report_parts(
    report: DataFrame, path: str, max_files: int | None = None
) -> None:
    """Write a report of any size as a directory of text files, one per partition and at most ``max_files``.

    If ``max_files`` is below the default parallelism, repartition so that upstream stages still use all cores.
    """
    if (
        max_files is not None
        and 0 < max_files < report.sparkSession.sparkContext.defaultParallelism
    ):
        report = report.repartition(max_files)
    build_report_writer(limit_partitions(report, max_files)).save(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report, preserving the distinction between nulls and empty strings."""
    # By default, quoted empty strings are also read as null; a sentinel nullValue that matches no field prevents this.
    return (
        spark.read.schema(schema)
        .options(**_REPORT_FORMAT, multiLine=True, nullValue=uuid4().hex)
        .csv(path)
    )


def write_stats_lines(stats_df: DataFrame, path: str) -> None:
    """Write one row of KPI statistics as six unlabelled lines: count, sum, min, max, mean, standard deviation."""
    lines = [coalesce(col(name).cast("string"), lit("null")) for name in _STATS_LINES]
    stats_df.select(concat_ws("\n", *lines)).coalesce(1).write.text(path)


def read_stats_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the row of statistics written by :func:`write_stats_lines`."""
    lines = split("value", "\n")
    typed_columns = [
        field_at(lines, index).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(_STATS_LINES.items())
    ]
    return spark.read.text(path, wholetext=True).select(*typed_columns)
