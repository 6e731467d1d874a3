"""Incrementally loaded Parquet tables.

Each load stages its rows and then commits them with a single atomic rename. Readers therefore always see
a complete snapshot, an interrupted run leaves the table unchanged, and retried loads are idempotent.
Files are never overwritten, and superseded data is retained until it is explicitly cleaned up. Concurrent
writers are not supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from posixpath import basename
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from bandfunnel.operators.sizing import estimated_size, spread
from bandfunnel.settings import MAX_BROADCAST_ROWS
from bandfunnel.sources.files import Location, ManagedFolder
from bandfunnel.sources.tables import create_literal_df

Combine = Callable[[DataFrame], DataFrame]

# Spark's placeholder for null values in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LoadId(NamedTuple):
    """Idempotency key for a load. Numbers must increase within a source; sources may load in any order."""

    source: str
    number: int = 0


class AppendOnlyTable:
    """A plain Parquet table with one partition per load, readable by any Parquet tool."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Location(spark, path)

    def append(self, load_id: LoadId, df: DataFrame) -> None:
        """Append the rows, unless the load is already committed."""
        target = (
            self._folder / f"load={quote(load_id.source, safe='')}-{load_id.number}"
        )
        if not target.exists():
            with self._folder.temporary_subfolder("_draft") as staging_folder:
                df.to(self.schema).write.parquet(f"{staging_folder.path}/rows")
                (staging_folder / "rows").move_to(target)

    def read(self) -> DataFrame:
        """Return the rows of all committed loads."""
        if not self._folder.exists():
            return create_literal_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._folder.path)
            .select(self.schema.names)
        )


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    change_folders: list[str] = field(default_factory=list)
    last_loads: dict[str, int] = field(default_factory=dict)

    def has(self, load_id: LoadId) -> bool:
        return (
            load_id.source in self.last_loads
            and self.last_loads[load_id.source] >= load_id.number
        )


class _VersionedTable:
    """A mutable table. The latest manifest in ``versions/`` lists its ``data/`` folders and committed loads."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._data = Location(spark, f"{path}/data")
        self._versions = Location(spark, f"{path}/versions")
        self._own_writes: dict[str, ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self._rows(self._current())

    def current_paths(self) -> list[str]:
        """Return the current snapshot's data paths. Other data is only needed by readers of earlier versions."""
        version = self._current()
        return self._paths([*version.folders, *version.change_folders])

    def estimated_size(self) -> int:
        """Estimate the number of rows in a full scan from file sizes."""
        version = self._current()
        return estimated_size(self._scan([*version.folders, *version.change_folders]))

    def clean_up(self) -> list[str]:
        """Delete superseded folders written by this instance and return the remaining superseded paths.

        The returned paths come from other runs and are left for the table's owner to delete. Call this only
        when no reader is using an earlier version.
        """
        version, unmanaged_paths = self._current(), []
        active_folders = {*version.folders, *version.change_folders}
        active_write_ids = {folder.partition("/")[0] for folder in active_folders}
        for write_id in sorted(set(self._data.names("write_id=*")) - active_folders):
            folder = self._own_writes.get(write_id) or self._data / write_id
            stale_partitions = [
                folder / name
                for name in folder.names("*=*")
                if f"{write_id}/{name}" not in active_folders
            ]
            for location in (
                stale_partitions if write_id in active_write_ids else [folder]
            ):
                if isinstance(location, ManagedFolder):
                    location.remove()
                else:
                    unmanaged_paths.append(location.path)
        return unmanaged_paths

    def _rows(self, version: _TableVersion) -> DataFrame:
        return self._scan(version.folders)

    def _current(self) -> _TableVersion:
        name = self._versions.last_name("*.json")
        return (
            _TableVersion(**json.loads((self._versions / name).read_text()))
            if name
            else _TableVersion()
        )

    def _publish(
        self, previous: _TableVersion, load_id: LoadId | None, **updates: list[str]
    ) -> None:
        last_loads = previous.last_loads | (
            {load_id.source: load_id.number} if load_id else {}
        )
        version = replace(
            previous, number=previous.number + 1, last_loads=last_loads, **updates
        )
        (self._versions / f"{version.number:010d}.json").publish_text(
            json.dumps(asdict(version))
        )

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self._data.path}/{folder}" for folder in folders]

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = self._data.new_subfolder("write_id=")
        self._own_writes[basename(folder.path)] = folder
        df.write.parquet(folder.path, partitionBy=list(partition_by))
        return basename(folder.path)

    def _scan(self, folders: Sequence[str], *extra_fields: StructField) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields])
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("write_id", StringType())])
        )
        return (
            reader.option("basePath", self._data.path)
            .parquet(*self._paths(folders))
            .select(schema.names)
        )


class OverwriteTable(_VersionedTable):
    """A small table that is fully rewritten on every load."""

    def merge(self, load_id: LoadId, df: DataFrame, combine: Combine) -> None:
        """Rewrite the table by applying ``combine`` to existing and new rows, unless the load is already committed."""
        version = self._current()
        if not version.has(load_id):
            merged_df = combine(self._rows(version).unionByName(df))
            self._publish(
                version, load_id, folders=[self._write(merged_df.to(self.schema))]
            )


class DatePartitionedTable(_VersionedTable):
    """A table partitioned by a date column, so that date filters benefit from partition pruning.

    A load writes only its own rows, adding one part to each affected partition. ``combine`` merges the parts
    and must give the same result whether applied all at once or incrementally, like a sum or minimum.
    Reads apply it to partitions with multiple parts, and :meth:`compact` materializes the result. For small
    partitions, set ``compact_at`` to have loads compact each partition that reaches that many parts.
    ``keys`` are the grouping keys of ``combine``, and are also used to repartition large reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        combine: Combine,
        compact_at: int | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.date_column = date_column
        self.compact_at = compact_at
        self.keys = [date_column, *keys]
        self._combine = combine

    def read_parts(self) -> DataFrame:
        """Return the current rows as stored, without merging parts. This avoids a shuffle."""
        return self._scan(self._current().folders)

    def merge(self, load_id: LoadId, df: DataFrame) -> None:
        """Add the rows, unless the load is already committed."""
        version = self._current()
        if not version.has(load_id):
            self._publish(
                version,
                load_id,
                folders=[*version.folders, *self._write_dates(self._combine(df))],
            )
        if self.compact_at:
            self.compact(self.compact_at)

    def compact(self, min_parts: int = 2) -> None:
        """Compact each partition that has at least ``min_parts`` parts. Query results are unchanged."""
        part_counts = Counter(map(basename, self._current().folders))
        self._rewrite(
            {
                partition
                for partition, count in part_counts.items()
                if count >= min_parts
            },
            lambda df: df,
        )

    def remove(self, deletes_df: DataFrame, apply_deletes: Combine) -> None:
        """Rewrite the partitions that occur in ``deletes_df``, keeping the rows that ``apply_deletes`` returns."""
        dates_df = (
            deletes_df.select(self.date_column)
            .distinct()
            .select(col(self.date_column).cast("string"))
        )
        self._rewrite(
            {
                f"{self.date_column}={date or _NULL_PARTITION}"
                for (date,) in dates_df.collect()
            },
            apply_deletes,
        )

    def _rewrite(self, partitions: Collection[str], transform: Combine) -> None:
        version = self._current()
        affected_folders = [
            folder for folder in version.folders if basename(folder) in partitions
        ]
        if affected_folders:
            unchanged_folders = [
                folder
                for folder in version.folders
                if basename(folder) not in partitions
            ]
            new_folders = self._write_dates(
                transform(self._rows(replace(version, folders=affected_folders)))
            )
            self._publish(version, None, folders=[*unchanged_folders, *new_folders])

    def _rows(self, version: _TableVersion) -> DataFrame:
        part_counts = Counter(map(basename, version.folders))
        compacted = [
            folder for folder in version.folders if part_counts[basename(folder)] == 1
        ]
        uncompacted = [
            folder for folder in version.folders if part_counts[basename(folder)] > 1
        ]
        if not uncompacted:
            return self._scan(compacted)
        parts_df = self._scan(uncompacted)
        return self._scan(compacted).unionByName(
            self._combine(spread(parts_df, self.keys, estimated_size(parts_df)))
        )

    def _write_dates(self, df: DataFrame) -> list[str]:
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        write_id = self._write(
            df.to(self.schema).hint("rebalance", self.date_column), self.date_column
        )
        return [
            f"{write_id}/{name}"
            for name in (self._data / write_id).names(f"{self.date_column}=*")
        ]


class UpsertTable(_VersionedTable):
    """A merge-on-read table that supports upserts and deletes by key.

    A load writes only its own changes, which are applied to the base rows at read time. The table is compacted
    every ``compact_after`` loads to keep reads cheap.
    """

    _CHANGE_FIELDS = (
        StructField("is_removed", BooleanType()),
        StructField("version", IntegerType()),
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_after = compact_after

    def initialize(self, df: DataFrame) -> None:
        """Write the initial rows, unless the table already exists. Duplicate keys are allowed."""
        version = self._current()
        if version.number == 0:
            self._publish(version, None, folders=[self._write(df.to(self.schema))])

    def read_lasting(self, condition: Column) -> DataFrame:
        """Return the current rows matching a monotonic predicate: once true for a key, it must hold for later changes.

        Such a predicate can be pushed down to the scans, so non-matching rows are never shuffled.
        """
        return self._rows(self._current(), lambda df: df.where(condition))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_df``, whose columns are a subset of the key columns.

        Both scans are filtered before changes are applied, so a small lookup shuffles only the matching rows.
        """
        keys_df, join_keys = lookup_df.distinct(), lookup_df.columns
        can_broadcast = keys_df.count() <= MAX_BROADCAST_ROWS.of(lookup_df.sparkSession)
        # Spark shuffles the other side of a join to match the side that is already partitioned.
        keys_df = (
            broadcast(keys_df)
            if can_broadcast
            else spread(keys_df, join_keys, self.estimated_size())
        )
        return self._rows(
            self._current(),
            lambda df: df.join(keys_df, join_keys, "left_semi"),
            join_keys,
        )

    def apply(self, load_id: LoadId, changes_df: DataFrame) -> None:
        """Apply upserts and deletes, unless the load is already committed. Expects at most one change per key.

        Each change has the table's columns plus ``is_removed``. It replaces all rows with the same key, or
        deletes them if ``is_removed`` is true.
        """
        version = self._current()
        if version.has(load_id):
            return
        versioned_df = changes_df.withColumn("version", lit(version.number + 1))
        folder = self._write(
            versioned_df.to(StructType([*self.schema, *self._CHANGE_FIELDS]))
        )
        self._publish(
            version, load_id, change_folders=[*version.change_folders, folder]
        )
        if len(version.change_folders) + 1 >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge the accumulated changes into the base rows. Query results are unchanged."""
        version = self._current()
        if version.change_folders:
            self._publish(
                version,
                None,
                folders=[self._write(self._rows(version))],
                change_folders=[],
            )

    def _rows(
        self,
        version: _TableVersion,
        prefilter: Combine = lambda df: df,
        partition_keys: Sequence[str] = (),
    ) -> DataFrame:
        base_df = prefilter(self._scan(version.folders)).select(self.schema.names)
        if not version.change_folders:
            return base_df
        all_changes_df = self._scan(version.change_folders, *self._CHANGE_FIELDS)
        changes_df = prefilter(all_changes_df)
        value_columns = [
            name for name in (*self.schema.names, "is_removed") if name not in self.keys
        ]
        grouped = spread(
            changes_df, partition_keys or self.keys, estimated_size(all_changes_df)
        ).groupBy(*self.keys)
        latest_df = grouped.agg(
            *[max_by(name, "version").alias(name) for name in value_columns]
        )
        # Both sides are plain scans, so AQE can split partitions skewed by duplicate keys in the initial rows.
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.unionByName(
            latest_df.where(~col("is_removed")).drop("is_removed")
        ).select(self.schema.names)
