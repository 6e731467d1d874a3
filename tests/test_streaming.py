"""Tests for the streaming jobs with out-of-order input and failures injected before and after a merge."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bandfunnel.domain import (
    BY_TIME,
    STANDARD_BAND,
    STANDARD_WINDOW,
    UNIQUE,
    WIDE_BAND,
    Funnel,
)
from bandfunnel.plans.sql import QUARANTINE_BAD_LINES
from bandfunnel.sources.stored import UpsertTable, LoadId
from bandfunnel.sources.tables import TableCatalog
from bandfunnel.streaming import sql
from bandfunnel.streaming.audience import LiveAudience
from bandfunnel.streaming.funnels import HourlyFunnel, RunningFunnel
from bandfunnel.streaming.journeys import ContactBurstDetector, ConversionMatcher
from bandfunnel.streaming.staging import EventStagingJob
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    count_shuffled_and_written_rows,
    create_session,
    write_lines,
)

# Job name -> (job class, constructor argument that follows the consumers table, reference SQL for the final table).
# The argument is None for jobs that don't take the consumers table.
JOBS = {
    "staging": (EventStagingJob, None, sql.STREAM_STAGE_EVENTS),
    "event_funnel": (
        RunningFunnel,
        Funnel(BY_TIME, STANDARD_BAND, STANDARD_WINDOW),
        sql.STREAM_CAMPAIGN_FUNNEL,
    ),
    "unique_funnel": (
        RunningFunnel,
        Funnel(UNIQUE, WIDE_BAND, STANDARD_WINDOW),
        sql.STREAM_UNIQUE_FUNNEL,
    ),
    "hourly_funnel": (HourlyFunnel, None, sql.STREAM_HOURLY_FUNNEL),
    "matches": (ConversionMatcher, None, sql.STREAM_CONVERSION_MATCH),
    "audience": (LiveAudience, STANDARD_BAND, sql.STREAM_LIVE_AUDIENCE),
    "bursts": (ContactBurstDetector, None, sql.STREAM_CONTACT_BURSTS),
}

NOON = "TIMESTAMP_NTZ '2014-12-01 12:00:00'"
NO_AUTO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _write_input_batch(tables, feed, input_dir, batch_index):
    """Write one of three batches of the feed's randomly ordered rows to the input directory."""
    table = pq.read_table(tables.path(feed.table))
    batch = table.take(
        random.Random(0).sample(range(len(table)), len(table))[batch_index::3]
    )
    if feed.file_format == "text":
        write_lines(input_dir / f"{batch_index}.csv", batch["line_text"].to_pylist())
    else:
        pq.write_table(batch, input_dir / f"{batch_index}.parquet")


def _run_job(job, input_dir):
    job.watch(str(input_dir), availableNow=True).awaitTermination()


def _run_until_failure(job, input_dir, after_merge):
    original_merge = job.merge

    def inject_failure(load_id, batch_df):
        if after_merge:
            original_merge(load_id, batch_df)
        raise SimulatedCrash("stopped on purpose")

    job.merge = inject_failure
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        _run_job(job, input_dir)


def _run_with_cache_loss(job, input_dir):
    """Simulate executor loss by clearing the cache, forcing each merge to recompute its batch and any state."""
    original_merge = job.merge

    def merge_without_cache(load_id, batch_df):
        job.spark.catalog.clearCache()
        original_merge(load_id, batch_df)

    job.merge = merge_without_cache
    _run_job(job, input_dir)


def _run_with_failures(tables, name, folder):
    """Run a job on three batches, compacting after the first and failing the second before and after its merge."""
    job_class, job_arg, _ = JOBS[name]
    input_dir = folder / "inbox"
    input_dir.mkdir()

    def create_job():
        return job_class(
            tables.spark,
            str(folder / "job"),
            *([tables.consumers, job_arg] if job_arg else []),
        )

    def compact_tables():
        for table in vars(create_job()).values():
            if isinstance(table, UpsertTable):
                table.compact()

    _write_input_batch(tables, job_class.feed, input_dir, 0)
    _run_job(create_job(), input_dir)
    assert not create_job().read().isEmpty()
    compact_tables()
    _write_input_batch(tables, job_class.feed, input_dir, 1)
    _run_until_failure(create_job(), input_dir, after_merge=False)
    _run_until_failure(create_job(), input_dir, after_merge=True)
    _write_input_batch(tables, job_class.feed, input_dir, 2)
    _run_with_cache_loss(create_job(), input_dir)
    return create_job()


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    """Run all jobs concurrently and return their futures, keyed by job name."""
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(
                _run_with_failures,
                TableCatalog(spark.newSession(), odd_dir),
                name,
                tmp_path_factory.mktemp(name),
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_processes_records_exactly_once(runs, odd_dir, name):
    assert_matches_sql(runs[name].result().read(), odd_dir, JOBS[name][2])


def test_staged_table_is_readable_as_plain_parquet(runs, spark, odd_dir):
    staged_df = spark.read.parquet(f"{runs['staging'].result().folder}/staged").drop(
        "load"
    )
    assert_matches_sql(staged_df, odd_dir, sql.STREAM_STAGE_EVENTS)


def test_each_bad_line_is_quarantined_once(runs, odd_dir):
    bad_lines_sql = f"SELECT line_text, reason FROM ({QUARANTINE_BAD_LINES}) WHERE source_table = 'event_lines'"
    assert_matches_sql(
        runs["staging"].result().quarantine.read(), odd_dir, bad_lines_sql
    )


def test_each_late_event_is_quarantined_once(runs, odd_dir):
    late_events_sql = "SELECT * FROM campaign_events WHERE event_ts IS NULL OR event_ts < received_ts - INTERVAL 48 HOURS"
    assert_matches_sql(
        runs["hourly_funnel"].result().set_aside.read(), odd_dir, late_events_sql
    )


def test_uses_rocksdb_state_store_without_changing_session_config(runs):
    job = runs["unique_funnel"].result()
    assert (
        "RocksDBStateStoreProvider"
        in (Path(job.folder) / "checkpoint/offsets/0").read_text()
    )
    assert (
        job.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_small_contact_batch_shuffles_only_runs_of_affected_consumers(spark, tmp_path):
    session = create_session(spark, NO_AUTO_BROADCAST_CONFIG)
    job = ContactBurstDetector(session, str(tmp_path))
    consumers_df = session.range(50_000).selectExpr("string(id) AS consumer_id")
    runs_df = consumers_df.selectExpr(
        "*", f"{NOON} AS first_ts", f"{NOON} AS last_ts", "2 AS contact_count"
    )
    job.runs.initialize(runs_df)
    job.runs.apply(
        LoadId("stream", 0),
        runs_df.where("consumer_id LIKE '1%'").selectExpr("*", "false AS is_removed"),
    )

    batch_df = session.sql(
        f"SELECT '7' AS consumer_id, 'A' AS campaign_name, {NOON} AS event_ts"
    )
    shuffled_rows, written_rows = count_shuffled_and_written_rows(
        session, lambda: job.merge(LoadId("stream", 1), batch_df)
    )
    assert shuffled_rows < 20 and written_rows == 1
    assert [(run.consumer_id, run.contact_count) for run in job.read().collect()] == [
        ("7", 3)
    ]


def test_small_targeting_batch_shuffles_only_matching_conversions(spark, tmp_path):
    session = create_session(spark, NO_AUTO_BROADCAST_CONFIG)
    job = ConversionMatcher(session, str(tmp_path))
    keys_df = session.range(50_000).selectExpr(
        "string(id) AS consumer_id", "'A' AS campaign_name"
    )
    job.conversions.append(
        LoadId("history"), keys_df.selectExpr("*", f"{NOON} AS converted_ts")
    )

    batch_df = keys_df.where("consumer_id = '7'").selectExpr(
        "*", f"{NOON} AS entered_ts", "NULL AS converted_ts"
    )
    shuffled_rows, written_rows = count_shuffled_and_written_rows(
        session, lambda: job.merge(LoadId("stream"), batch_df.coalesce(1))
    )
    assert (
        shuffled_rows < 20
        and written_rows == 1
        and [match.consumer_id for match in job.read().collect()] == ["7"]
    )
