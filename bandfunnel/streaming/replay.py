"""Replay historical data through a streaming job to inspect its output."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from bandfunnel.incremental.loads import BACKFILL_LOADS, compute_load_boundaries
from bandfunnel.operators.sizing import estimate_num_tasks
from bandfunnel.settings import SCAN_PARTITIONS, SHUFFLE_PARTITIONS, raised_setting
from bandfunnel.sources.files import Location
from bandfunnel.sources.scratch import temporary_folder
from bandfunnel.sources.tables import TableCatalog
from bandfunnel.streaming.job import StreamJob


def replay(
    job: StreamJob, tables: TableCatalog, batches: int = BACKFILL_LOADS
) -> DataFrame:
    """Replay a feed's full history through a new job as files, in arrival order, and return the job's result.

    All batches are staged in one pass. Each is then moved into the input folder once the job has processed
    the previous one. A batch is a fixed fraction of the history, so the scan and state store partition
    counts are sized for the largest batch.
    """
    history_df = tables.read(job.feed.table)
    arrival_column = job.feed.arrival_column
    boundary_flags = [
        (col(arrival_column) >= boundary).cast("int")
        for boundary in compute_load_boundaries(history_df, arrival_column, batches)
    ]
    batched_df = history_df.select(
        *StructType.fromDDL(job.feed.schema).names,
        sum(boundary_flags, lit(0)).alias("delivery"),
    )
    max_batch_rows = max(
        (
            row_count
            for _, row_count in batched_df.groupBy("delivery").count().collect()
        ),
        default=0,
    )

    with temporary_folder(job.spark, "replay") as folder, ExitStack() as stack:
        staging_folder = folder / "waiting"
        batched_df.write.format(job.feed.file_format).partitionBy("delivery").save(
            staging_folder.path
        )
        if (num_tasks := estimate_num_tasks(job.spark, max_batch_rows)) > 1:
            for setting in (SCAN_PARTITIONS, SHUFFLE_PARTITIONS):
                stack.enter_context(raised_setting(job.spark, setting, num_tasks))
        _replay_batches(
            job,
            [staging_folder / f"delivery={index}" for index in range(batches)],
            folder / "inbox",
        )
    return job.read()


def _replay_batches(
    job: StreamJob, batch_folders: Sequence[Location], input_folder: Location
) -> None:
    query = job.watch(f"{input_folder.path}/*")
    try:
        for index, batch_folder in enumerate(batch_folders):
            if batch_folder.exists():
                batch_folder.move_to(input_folder / str(index))
                query.processAllAvailable()
    finally:
        query.stop()
