"""Session settings for tuning parallelism and data distribution. None of them affects query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting, configurable with ``--conf`` or ``spark.conf.set``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value for this setting, or the default if it is unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# Built-in Spark setting. Also controls how many partitions a hot key is split across.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Built-in Spark setting for the minimum number of scan partitions, provided the input files are large enough.
SCAN_PARTITIONS = Setting("spark.sql.files.minPartitionNum", 1)

# Approximate row count at which a key is treated as hot and its rows are distributed across tasks.
HOT_KEY_ROWS = Setting("spark.bandfunnel.hotKeyRows", 50_000)

# A narrow table is broadcast only if its measured row count does not exceed this threshold.
MAX_BROADCAST_ROWS = Setting("spark.bandfunnel.maxBroadcastRows", 500_000)

# Target number of rows per task for operations that buffer their rows in memory.
ROWS_PER_TASK = Setting("spark.bandfunnel.rowsPerTask", 500_000)


@contextmanager
def raised_setting(spark: SparkSession, setting: Setting, least: int) -> Iterator[None]:
    """Raise a setting to ``least``, if it is lower, for the duration of a ``with`` block."""
    original_value = setting.of(spark)
    with default_settings(spark, {setting.name: str(original_value)}):
        spark.conf.set(setting.name, max(original_value, least))
        try:
            yield
        finally:
            spark.conf.set(setting.name, original_value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the given defaults to unset session settings for the duration of a ``with`` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
