"""Compute positions in a global sort order without moving all rows to a single partition."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from bandfunnel.llm.corpus import select_keyed_texts
from bandfunnel.sources.scratch import materialize
from bandfunnel.sources.tables import create_literal_df

# There are at most twice this many block boundaries. Beyond that, the block size grows instead.
_MAX_BLOCKS = 1 << 20


def with_offsets(
    df: DataFrame, order_by: Sequence[str], weight: Column
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``offset``, the cumulative weight of preceding rows by ``order_by``, and the total weight.

    Rows are range-partitioned across the shuffle partitions, and only the partition totals are collected
    to the driver. Nulls sort first, and ties are ordered arbitrarily.
    """
    partitioned, total = _with_partition_offsets(
        df.repartitionByRange(*order_by), weight
    )
    window = (
        Window.partitionBy("slice_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("carry") + F.sum(weight).over(window) - weight
    return partitioned.withColumn("offset", offset).drop("slice_no", "carry"), total


def with_ranks(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``rank``, and the row count. Unlike :func:`with_offsets`, shuffles only once.

    Ties are broken by source partition, so a large group of tied rows is also split across partitions.
    """
    # The lower 33 bits of this id are the row index within the partition.
    local_index = monotonically_increasing_id() % (1 << 33)
    by_range = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *order_by, "origin"
    )
    sorted_df = by_range.sortWithinPartitions(*order_by, "origin").drop("origin")
    partitioned, total = _with_partition_offsets(
        sorted_df.withColumn("rank", local_index), lit(1)
    )
    return (
        partitioned.withColumn("rank", col("carry") + col("rank")).drop(
            "slice_no", "carry"
        ),
        total,
    )


def _with_partition_offsets(df: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with partition offsets, along with the total weight.

    Adds ``slice_no``, the partition id, and ``carry``, the cumulative weight of all preceding partitions.
    """
    partitioned = materialize(df.withColumn("slice_no", spark_partition_id()))
    totals = sorted(partitioned.groupBy("slice_no").agg(F.sum(weight)).collect())
    *offsets, total = accumulate(
        (partition_weight for _, partition_weight in totals), initial=0
    )
    partition_offsets = zip(
        (partition_id for partition_id, _ in totals), offsets, strict=True
    )
    partition_offsets = create_literal_df(
        df.sparkSession, partition_offsets, "slice_no int, carry bigint"
    )
    return partitioned.join(broadcast(partition_offsets), "slice_no"), total


def partition_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``block``, ``key`` and ``text``, sorted by key, with one partition per block of about ``block_bytes``.

    Block boundaries depend only on keys and text sizes, so they are independent of the input layout and the
    texts are shuffled only once. Null ids sort first. If the duplicates of a row exceed one block, their key starts
    as many blocks as they fill, and each task distributes its duplicates across those blocks round-robin.
    """
    texts = select_keyed_texts(documents)
    sort_key = [
        coalesce("key.id", lit(np.iinfo(np.int64).min)).alias("id"),
        col("key.digest"),
    ]
    start_keys = _find_block_start_keys(
        texts.select(*sort_key, (octet_length("text") + 1).alias("size")), block_bytes
    )

    @arrow_udf("int")
    def assign_block(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # Use a round-robin counter per key, so task retries assign the same blocks regardless of row order.
        counters = defaultdict(lambda: count(TaskContext.get().partitionId()))
        for keys in map(np.rec.fromarrays, batches):
            block_ids = np.searchsorted(start_keys, keys, "right") - 1
            blocks_per_key = block_ids + 1 - np.searchsorted(start_keys, keys)
            for row in np.flatnonzero(blocks_per_key > 1).tolist():
                block_ids[row] -= next(counters[block_ids[row]]) % blocks_per_key[row]
            yield pa.array(block_ids, pa.int32())

    blocks = texts.withColumn("block", assign_block(*sort_key))
    return blocks.repartitionById(
        max(len(start_keys), 1), "block"
    ).sortWithinPartitions("key.id", "key.digest")


def _find_block_start_keys(sizes: DataFrame, block_bytes: int) -> np.ndarray:
    """Return the sorted start keys (``id``, ``digest``) of the blocks, given the key and ``size`` of every row."""
    by_key = sizes.groupBy("id", "digest").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    key_offsets, total_bytes = with_offsets(by_key, ["id", "digest"], col("size"))
    block_bytes = max(block_bytes, total_bytes // _MAX_BLOCKS + 1)
    start_keys = key_offsets.groupBy(floor(col("offset") / block_bytes)).agg(
        F.min(struct("id", "digest")).alias("first")
    )
    extra_blocks = least(col("copies") - 1, floor(col("size") / block_bytes)).cast(
        "int"
    )
    repeated_keys = key_offsets.select(
        inline(array_repeat(struct("id", "digest"), extra_blocks))
    )
    return np.sort(
        np.rec.fromarrays(
            start_keys.select("first.*").union(repeated_keys).toArrow().columns
        )
    )
