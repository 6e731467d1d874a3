"""Data skew handling for joins and window functions.

Hot keys are detected by sampling. They only affect partitioning: every row is processed, and the
result is the same regardless of which keys are classified as hot.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from bandfunnel.functions.times import intervals_since_epoch
from bandfunnel.settings import HOT_KEY_ROWS, MAX_BROADCAST_ROWS, SHUFFLE_PARTITIONS

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Track only the most frequent keys; any other key accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 50

# Salts hash to arbitrary partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4
_TIME_SLICE = timedelta(minutes=5)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the broadcast threshold. Assumes narrow rows."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS.of(df.sparkSession) else df


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or ``None`` if there are none.

    Triggers one Spark job to count a small sample of the key columns.
    """
    hot_key_threshold = HOT_KEY_ROWS.of(df.sparkSession)
    key_hash = xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
    )
    hot_keys = (
        sample_counts.where(col("count") >= hot_key_threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def slice_hot_keys_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> Column | None:
    """Build a slice number column that splits each hot key of ``df`` into time buckets of a few minutes.

    The slice number is null for all other keys. Returns ``None`` if there are no hot keys.
    """
    is_hot = build_hot_key_predicate(df, keys)
    return (
        None
        if is_hot is None
        else when(is_hot, intervals_since_epoch(time_col, _TIME_SLICE))
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an equi-join, salting the hot keys of ``skewed`` to distribute them across all shuffle partitions.

    Use this when rows cannot be pre-aggregated: adaptive query execution does not split a skewed
    partition when the other side is an aggregate. Falls back to a regular join if there are no hot keys.

    Args:
        keys_from: A DataFrame with the same key frequencies as ``skewed`` that is cheaper to sample. If set, the
            salt depends only on the join keys and source partition ID, and reads no other column of ``skewed``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    skewed, other, salted_keys = salt_hot_keys(skewed, other, keys, keys_from)
    return skewed.join(other, salted_keys, how).drop("_salt")


def lookup_join(
    skewed: DataFrame, lookup: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Broadcast join a narrow lookup table if its row count is within the threshold; otherwise use a salted join."""
    if lookup.count() <= MAX_BROADCAST_ROWS.of(lookup.sparkSession):
        return skewed.join(broadcast(lookup), list(keys), how)
    return salted_join(skewed, lookup, keys, how)


def salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, adding a salt column if ``skewed`` has hot keys.

    For a hot key, each row of ``skewed`` gets one salt value and the rows of ``other`` are replicated for every salt.
    """
    sample_source = skewed if keys_from is None else keys_from.select(*keys)
    is_hot = build_hot_key_predicate(sample_source, keys)
    if is_hot is None:
        return skewed, other, list(keys)

    num_salts = _SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.of(skewed.sparkSession)
    # The partition ID spreads exact duplicates across salts and, unlike a random number, is stable on task retry.
    salt = pmod(F.hash(spark_partition_id(), *sample_source.columns), lit(num_salts))
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = skewed.withColumn("_salt", when(is_hot, salt).otherwise(0))
    return salted, other.withColumn("_salt", exploded_salts), [*keys, "_salt"]
