"""Running aggregates, ranks, as-of joins and sliding sums over groups that may be too large for one task.

A window partitioned by consumer or campaign sends a hot key (a house account or national campaign) to one task.
These operators split such groups into ordered slices and aggregate each slice. A window over those few partial
aggregates computes a prefix aggregate for each slice, which seeds the slice's own window. The result is exact.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    bool_or,
    coalesce,
    col,
    desc_nulls_first,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from bandfunnel.functions.columns import ColumnOrName, as_column, explode_rows
from bandfunnel.functions.times import MICROSECOND
from bandfunnel.sources.scratch import checkpoint_to_shared_storage


class RunningAggregate(NamedTuple):
    """Specification of a cumulative aggregate up to and including the current row and its ties.

    Attributes:
        aggregate: ``F.sum``, ``F.min`` or ``F.max``.
        value: The column or expression to aggregate. Nulls are ignored.
        backward: Aggregate from the current row to the end of the group instead.
        within: Additional window partition columns.
        exclusive: Exclude the current row. Requires an ordering with no ties.
    """

    aggregate: Callable[[str], Column]
    value: ColumnOrName
    backward: bool = False
    within: tuple[str, ...] = ()
    exclusive: bool = False

    def window(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        """Build the window spec for this aggregate's direction, sorting nulls first."""
        direction = desc_nulls_first if self.backward else asc_nulls_first
        window = Window.partitionBy(*partition_cols, *self.within).orderBy(
            *map(direction, order_cols)
        )
        return (
            window.rowsBetween(Window.unboundedPreceding, -1)
            if self.exclusive
            else window
        )


def add_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``slice_no`` by range partitioning rows into similarly sized slices, regardless of their distribution.

    Range boundaries are sampled, so the result is checkpointed to keep slice assignments stable across uses.
    """
    return checkpoint_to_shared_storage(
        df.repartitionByRange(*order_cols).withColumn("slice_no", spark_partition_id())
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slices: ColumnOrName | None,
    aggregates: Mapping[str, RunningAggregate],
    keep: Column | bool = True,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, shuffling the input rows once.

    Args:
        order_cols: The sort columns within each group. Must not contain nulls.
        slices: A slice number that is non-decreasing in sort order. It may be null for an entire group that
            fits in one task. Pass ``None`` if every group fits in one task.
        aggregates: Aggregate specs keyed by output column name.
        keep: A predicate selecting the rows to return. Other rows only contribute to the aggregates.
    """
    df = df.withColumns(
        {
            "_keep": lit(keep),
            **{name: as_column(spec.value) for name, spec in aggregates.items()},
        }
    )
    partition_cols = list(keys)
    if slices is not None:
        partition_cols.append("_slice")
        df = sliced = df.withColumn("_slice", as_column(slices))
        for subgroup_cols in sorted({spec.within for spec in aggregates.values()}):
            subgroup_aggs = {
                name: spec
                for name, spec in aggregates.items()
                if spec.within == subgroup_cols
            }
            # Prefix aggregate rows have null sort columns, so they sort first in their slice in either direction.
            df = df.unionByName(
                _aggregate_preceding_slices(sliced, keys, subgroup_cols, subgroup_aggs),
                allowMissingColumns=True,
            )

    running_exprs = {
        name: spec.aggregate(name).over(spec.window(partition_cols, order_cols))
        for name, spec in aggregates.items()
    }
    return (
        df.repartition(*partition_cols)
        .withColumns(running_exprs)
        .where("_keep")
        .drop("_slice", "_keep")
    )


def _aggregate_preceding_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    subgroup_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate all preceding slices for each slice that has output rows.

    Rows with a non-null slice are selected with a generator. Unlike a filter, it is not pushed down and prunes no
    columns, so the child plan matches the main branch and Spark reuses its last shuffle instead of rescanning.
    """
    prefix_exprs = {
        name: spec.aggregate(name).over(
            spec.window(keys, ["_slice"]).rowsBetween(Window.unboundedPreceding, -1)
        )
        for name, spec in aggregates.items()
    }
    return (
        sliced.select(inline(when(col("_slice").isNotNull(), array(struct("*")))))
        .groupBy(*keys, *subgroup_cols, "_slice")
        .agg(
            bool_or("_keep").alias("_keep"),
            *[spec.aggregate(name).alias(name) for name, spec in aggregates.items()]
        )
        .withColumns(prefix_exprs)
        .where(
            col("_keep") & reduce(or_, [col(name).isNotNull() for name in aggregates])
        )
        .drop("_keep")
    )


def add_weighted_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slices: ColumnOrName,
    weight: ColumnOrName,
) -> DataFrame:
    """Add ``weight_before`` (cumulative weight of the group's preceding rows) and ``group_weight`` (group total).

    ``order_cols`` must have no ties within a group.
    """
    weight = as_column(weight)
    running_sums = {
        "_up_to": RunningAggregate(F.sum, weight),
        "_from": RunningAggregate(F.sum, weight, backward=True),
    }
    weight_before = col("_up_to") - weight
    ranked = add_running_aggregates(df, keys, order_cols, slices, running_sums)
    return ranked.withColumns(
        {"weight_before": weight_before, "group_weight": weight_before + col("_from")}
    ).drop(*running_sums)


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, slices: Column
) -> DataFrame:
    """Compute ``value_count`` and ``median`` per group, averaging the two middle values when the count is even.

    Args:
        value_counts: One row per group and non-null value, with its frequency in ``copies``.
    """
    weight_before = col("weight_before")
    group_weight = col("group_weight")
    is_middle_value = (2 * weight_before <= group_weight) & (
        2 * (weight_before + col("copies")) >= group_weight
    )
    middle_values = add_weighted_ranks(
        value_counts, keys, [value_col], slices, "copies"
    ).where(is_middle_value)
    return middle_values.groupBy(*keys).agg(
        F.max(group_weight).alias("value_count"), avg(value_col).alias("median")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    slices: Column | None,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    Both timestamps must be non-null, and ``right`` must be unique by key and timestamp. ``slices`` works as in
    :func:`add_running_aggregates` and must be expressed in terms of ``keys`` and ``left_time``.
    """
    payload = struct(
        right_time, *[name for name in right.columns if name not in (*keys, right_time)]
    )
    timeline = left.withColumn("_is_left", lit(True)).unionByName(
        right.select(*keys, col(right_time).alias(left_time), payload.alias("_match")),
        allowMissingColumns=True,
    )
    latest_match = {"_match": RunningAggregate(F.max, "_match")}
    matched = add_running_aggregates(
        timeline, keys, [left_time], slices, latest_match, keep=col("_is_left")
    )
    return matched.select(*left.columns, "_match.*")


def add_interval_totals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight: str,
    slices: Column | None,
) -> DataFrame:
    """Add the total ``weight`` of same-key intervals containing each point's timestamp, without a range join.

    Intervals run from ``from_ts`` to ``to_ts`` inclusive. Each weight is added to a running sum at the start
    and subtracted just after the end. ``slices`` works as in :func:`add_running_aggregates` and must be
    expressed in terms of ``keys`` and ``time_col``.
    """
    start_delta = {time_col: col("from_ts"), weight: col(weight)}
    end_delta = {time_col: col("to_ts") + MICROSECOND, weight: -col(weight)}
    timeline = points.unionByName(
        intervals.select(*keys, explode_rows([start_delta, end_delta])),
        allowMissingColumns=True,
    )
    totals = add_running_aggregates(
        timeline,
        keys,
        [time_col],
        slices,
        {weight: RunningAggregate(F.sum, weight)},
        col(weight).isNull(),
    )
    return totals.withColumn(weight, coalesce(weight, lit(0)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``.

    Spark applies the group limit in each task before the shuffle, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).where(col("place") <= n)
