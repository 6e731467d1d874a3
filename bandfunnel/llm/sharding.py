"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each column is quantised by rank, which preserves order and reduces skew. Adjacent points on the curve are also
adjacent in the resulting grid, so a contiguous curve segment covers a narrow range of every column. Implemented
in pure Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from bandfunnel.llm.ordering import with_offsets, with_ranks


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tiebreakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Sort rows by Hilbert index and split them into ``shards`` ranges whose row counts differ by at most one.

    Nulls sort first in each dimension. Rows in the same grid cell are ordered by ``tiebreakers``, so a skewed
    cell is split like any other range. Duplicate rows get distinct slots. If there are fewer rows than shards,
    the trailing shards are empty. Empty input returns no rows.

    Args:
        dimensions: Clustering columns, of any orderable type.
        bits: Bits per dimension. The grid has ``2 ** bits`` cells along each one.

    Returns:
        One row per input row: ``curve_index``, zero-based ``shard`` and ``slot``, and the original row as ``document``.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError("there must be a shard, and a curve index of 1 to 63 bits")
    coordinates = [_rank_cell(df, dimension, bits) for dimension in dimensions]
    tiebreaker_cols = {f"tie_{i}": col(name) for i, name in enumerate(tiebreakers)}
    indexed = df.select(
        hilbert_index(coordinates, bits).alias("curve_index"),
        *[column.alias(name) for name, column in tiebreaker_cols.items()],
        struct("*").alias("document"),
    )
    ranked, row_count = with_ranks(indexed, ["curve_index", *tiebreaker_cols])

    rows_per_shard, remainder = divmod(row_count, shards)
    rank = col("rank")
    shard = greatest(
        _div(rank, rows_per_shard + 1), _div(rank - remainder, max(rows_per_shard, 1))
    )
    slot = rank - shard * rows_per_shard - least(shard, lit(remainder))
    return ranked.select(
        "curve_index", shard.cast("int").alias("shard"), slot.alias("slot"), "document"
    )


def write_shards(
    sharded: DataFrame, shards: int, path: str, rows_per_file: int = 500_000
) -> None:
    """Write the output of :func:`assign_hilbert_shards` to Parquet, ordered by shard and slot.

    Every shard is split into the same number of partitions of at most ``rows_per_file`` rows, with one task and one
    file per partition. Files contain the original columns and are numbered in curve order. ``path`` must not exist.
    """
    max_shard_rows = (sharded.agg(F.max("slot")).first()[0] or 0) + 1
    files_per_shard = -(-max_shard_rows // rows_per_file)
    file_index = col("shard") * files_per_shard + _div(
        col("slot"), -(-max_shard_rows // files_per_shard)
    )
    partitioned = sharded.repartitionById(
        shards * files_per_shard, file_index.cast("int")
    )
    partitioned.sortWithinPartitions("slot").select("document.*").write.parquet(path)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a grid cell from its coordinates, each from 0 to ``2 ** bits - 1``.

    Follows Skilling, "Programming the Hilbert Curve" (2004). Starting at the most significant bit, each bit of
    each axis inverts or swaps the lower bits. Interleaving the resulting bits gives the index in Gray code.
    """
    steps = array(
        *[
            struct(lit(axis).alias("axis"), lit(1 << bit).cast("bigint").alias("bit"))
            for bit in reversed(range(bits))
            for axis in range(len(coordinates))
        ]
    )

    def is_bit_set(point: Column, step: Column) -> Column:
        return point[step.axis].bitwiseAND(step.bit) != 0

    def invert_or_swap(point: Column, step: Column) -> Column:
        lower_mask = step.bit - 1
        swap_mask = when(is_bit_set(point, step), 0).otherwise(
            point[0].bitwiseXOR(point[step.axis]).bitwiseAND(lower_mask)
        )
        first_axis_mask = when(is_bit_set(point, step), lower_mask).otherwise(swap_mask)
        return transform(
            point,
            lambda value, axis: value.bitwiseXOR(
                when(axis == 0, first_axis_mask)
                .when(axis == step.axis, swap_mask)
                .otherwise(0)
            ),
        )

    def decode_gray(point: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return 2 * index + (index % 2).bitwiseXOR(
                is_bit_set(point, step).cast("bigint")
            )

        return aggregate(steps, lit(0).cast("bigint"), append_bit)

    return aggregate(
        steps, array(*coordinates).cast("array<bigint>"), invert_or_swap, decode_gray
    )


def _rank_cell(df: DataFrame, dimension: str, bits: int) -> Column:
    """Quantise one dimension into grid cells, using each value's midrank across all rows."""
    counts = df.select(col(dimension).alias("value")).groupBy("value").count()
    ranked, row_count = with_offsets(counts, ["value"], col("count"))
    cell = _div(
        (2 * col("offset") + col("count") - 1) * (1 << bits), 2 * max(row_count, 1)
    )
    # Safe to collect: at most one row per cell.
    boundaries = (
        ranked.where(col("value").isNotNull())
        .groupBy(cell)
        .agg(F.min("value"))
        .collect()
    )
    if not boundaries:
        return lit(0)
    cells, lower_bounds = (
        lit(list(column)) for column in zip(*sorted(boundaries), strict=True)
    )

    def binary_search_step(position: Column, step: Column) -> Column:
        meets_bound = try_element_at(lower_bounds, position + step) <= col(dimension)
        return when(meets_bound, position + step).otherwise(position)

    insertion_point = aggregate(
        lit([1 << bit for bit in range(bits, -1, -1)]), lit(0), binary_search_step
    )
    return coalesce(get(cells, insertion_point - 1), lit(0))


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
