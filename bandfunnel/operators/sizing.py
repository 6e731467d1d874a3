"""Partition sizing by row count, to keep per-task memory bounded as tables grow.

Spark sizes tasks by compressed bytes, but a narrow row takes about 20 times as much space in a hash table. When
most grouping keys are unique, map-side aggregation also holds an entire file split in memory for no benefit.
"""

from collections.abc import Callable, Sequence
from math import ceil

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from bandfunnel.operators.skew import build_hot_key_predicate
from bandfunnel.settings import ROWS_PER_TASK

# Approximate size of a narrow row in a Parquet file.
_STORED_ROW_BYTES = 10


def estimate_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows: 1 if they fit in one task, else at least the default parallelism."""
    num_tasks = ceil(row_count / ROWS_PER_TASK.of(spark))
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def estimated_size(df: DataFrame) -> int:
    """Estimate a scan's row count from its file sizes, without opening the files."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        // _STORED_ROW_BYTES
    )


def spread(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``row_count`` rows, unless they fit in one task.

    A subsequent aggregation on these keys, or a superset of them, needs no additional shuffle.
    """
    num_tasks = estimate_num_tasks(df.sparkSession, row_count)
    return df.repartition(num_tasks, *keys) if num_tasks > 1 else df


def repartition_evenly(
    df: DataFrame, keys: Sequence[str], pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the rows and repartition with :func:`spread`, first reducing hot keys map-side with ``pre_aggregate``.

    ``pre_aggregate`` must preserve the columns and must not change the result of the downstream aggregation.
    Key sampling and row counting share a single scan.
    """
    if estimate_num_tasks(df.sparkSession, estimated_size(df)) == 1:
        return df
    observation = Observation()
    is_hot = build_hot_key_predicate(
        df.select(*keys).observe(observation, count("*").alias("size")), keys
    )
    try:
        row_count = observation.get["size"]
    except Py4JJavaError:
        # Spark discards the observation when the input is so small that the sample is empty.
        row_count = df.count()
    if is_hot is not None:
        df = df.where(~is_hot).unionByName(pre_aggregate(df.where(is_hot)))
    return spread(df, keys, row_count)
