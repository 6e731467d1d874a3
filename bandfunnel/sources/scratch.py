"""Working storage: the shared folder that the cluster names in ``spark.checkpoint.dir``, and the executors' cache."""

import atexit
import posixpath
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.settings import default_settings
from bandfunnel.sources.files import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's shared checkpoint directory. Only local mode falls back to a local directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if not checkpoint_root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            checkpoint_root = tempfile.mkdtemp(prefix="bandfunnel-")
            atexit.register(shutil.rmtree, checkpoint_root, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_root)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for files that back a lazy DataFrame. The path is not created."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def temporary_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[Location]:
    """Create a directory on shared storage and delete it when the ``with`` block exits."""
    return Location(spark, get_checkpoint_folder(spark)).temporary_subfolder(prefix)


@contextmanager
def temporary_working_files(spark: SparkSession) -> Iterator[None]:
    """Redirect checkpoints and intermediate tables to a directory that is deleted when the ``with`` block exits.

    DataFrames read those files lazily, so write results inside the block. This affects the whole application.
    """
    checkpoint_root = posixpath.dirname(get_checkpoint_folder(spark))
    with temporary_folder(spark, "job") as temp_dir:
        spark.sparkContext.setCheckpointDir(temp_dir.path)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(checkpoint_root)


def checkpoint_to_shared_storage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, delete shuffle files when each query ends instead of waiting for garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(rows: DataFrame, location: Location | None = None) -> DataFrame:
    """Write the DataFrame as Parquet to ``location``, or a new path on shared storage, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = location.path if location else new_scratch_path(spark, "table")
    with shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame on the executors for the duration of a ``with`` block. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
