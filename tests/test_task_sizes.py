"""Tests that task sizes stay bounded even when the session has too few partitions. All events are synthetic."""

import pytest

from bandfunnel.catalog import get_reference_sql, standard_queries
from bandfunnel.funnels.trends import weekly_unique_totals
from bandfunnel.incremental.events import EventStore
from bandfunnel.incremental.queries import RETENTION_START_DATE
from bandfunnel.settings import (
    HOT_KEY_ROWS,
    ROWS_PER_TASK,
    SCAN_PARTITIONS,
    SHUFFLE_PARTITIONS,
)
from bandfunnel.sources.stored import LoadId
from bandfunnel.sources.tables import TableCatalog
from bandfunnel.streaming.journeys import ContactBurstDetector
from bandfunnel.streaming.replay import replay
from bandfunnel.streaming.sql import STREAM_CONTACT_BURSTS
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    get_max_task_rows,
    count_rows_read,
    create_session,
)

SIZE, TASK_SIZE = 16_000, 2_000
NOON = "TIMESTAMP_NTZ '2014-12-01 12:00:00'"
DISTRIBUTED_QUERIES = [
    "upsert_consumer_kpis",
    "weekly_unique_totals",
    "event_store_merge",
    "purge_event_store",
]


@pytest.fixture
def session(spark):
    """Create a session with one shuffle partition and partition byte limits scaled down for the test data."""
    config = {
        SHUFFLE_PARTITIONS.name: "1",
        ROWS_PER_TASK.name: str(TASK_SIZE),
        HOT_KEY_ROWS.name: str(TASK_SIZE),
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return create_session(spark, LARGE_DATA_CONFIG | config)


def _create_contacts_df(session):
    """Create four contact events per consumer, one minute apart, in small partitions."""
    return session.range(0, SIZE, 1, SIZE // TASK_SIZE).selectExpr(
        "sha2(string(id div 4), 256) AS consumer_id",
        "'A' AS campaign_name",
        f"timestampadd(MINUTE, id % 4, {NOON}) AS event_ts",
        "5 AS event_type_id",
        f"{NOON} AS received_ts",
    )


def _with_duplicate_contacts(contacts_df):
    """Double the row count by appending duplicates of one extra contact, creating a hot key."""
    return contacts_df.union(
        contacts_df.selectExpr("'house'", "'A'", NOON, "5", "received_ts")
    )


@pytest.mark.parametrize("name", DISTRIBUTED_QUERIES)
def test_repartitioning_preserves_query_results(spark, odd_dir, name):
    query = standard_queries()[name]
    session = create_session(spark, LARGE_DATA_CONFIG | {ROWS_PER_TASK.name: "500"})
    assert_matches_sql(query(session, odd_dir), odd_dir, get_reference_sql(query))


def test_replay_scales_state_partitions_to_batch_size_without_changing_session_config(
    spark, odd_dir, tmp_path
):
    session = create_session(
        spark, {SHUFFLE_PARTITIONS.name: "1", ROWS_PER_TASK.name: "300"}
    )
    bursts_df = replay(
        ContactBurstDetector(session, str(tmp_path)),
        TableCatalog(session, odd_dir),
        batches=2,
    )
    assert_matches_sql(bursts_df, odd_dir, STREAM_CONTACT_BURSTS)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) > 1
    assert (
        SHUFFLE_PARTITIONS.of(session) == 1
        and session.conf.get(SCAN_PARTITIONS.name, None) is None
    )


def test_large_contact_batch_merges_with_stored_runs_in_small_tasks(session, tmp_path):
    job = ContactBurstDetector(session, str(tmp_path))
    contacts_df = _create_contacts_df(session)
    job.merge(LoadId("stream", 0), contacts_df.where("minute(event_ts) = 0"))
    max_task_rows = get_max_task_rows(
        session,
        lambda: job.merge(
            LoadId("stream", 1), contacts_df.where("minute(event_ts) > 0")
        ),
    )
    assert max_task_rows < 3 * TASK_SIZE
    assert job.read().groupBy("contact_count").count().collect() == [(4, SIZE // 4)]


def test_weekly_totals_are_aggregated_in_small_tasks(session):
    events_df = _with_duplicate_contacts(_create_contacts_df(session))
    totals = []
    assert (
        get_max_task_rows(
            session, lambda: totals.extend(weekly_unique_totals(events_df).collect())
        )
        < 3 * TASK_SIZE
    )
    assert [(row.targeted, row.converted) for row in totals] == [(SIZE // 4 + 1, 0)] * 4


def test_large_date_partition_is_loaded_and_read_in_small_tasks(session, tmp_path):
    store = EventStore(session, str(tmp_path))
    events_df = _with_duplicate_contacts(_create_contacts_df(session))

    def load_twice_and_read():
        for load_index in range(2):
            store.merge(LoadId("feed", load_index), events_df)
        assert sorted(store.read().groupBy("delivery_count").count().collect()) == [
            (2, SIZE),
            (2 * SIZE, 1),
        ]

    assert get_max_task_rows(session, load_twice_and_read) < 3 * TASK_SIZE


def test_large_load_is_scanned_once_for_planning_and_once_for_writing(
    session, tmp_path
):
    store = EventStore(session, str(tmp_path))
    assert (
        count_rows_read(
            session, lambda: store.merge(LoadId("feed"), _create_contacts_df(session))
        )
        == 2 * SIZE
    )


@pytest.mark.parametrize("size", [0, 1])
def test_merge_handles_large_table_filtered_to_zero_or_one_row(session, tmp_path, size):
    store = EventStore(session, str(tmp_path))
    store.merge(
        LoadId("feed"),
        _create_contacts_df(session).where(
            f"consumer_id = sha2('0', 256) AND minute(event_ts) < {size}"
        ),
    )
    assert store.read().count() == size


def test_large_store_is_purged_in_small_tasks(session, tmp_path):
    store = EventStore(session, str(tmp_path))
    for load_index in range(2):
        store.merge(LoadId("feed", load_index), _create_contacts_df(session))
    account_closures_df = session.range(100).selectExpr(
        "id AS update_id",
        "sha2(string(id), 256) AS consumer_id",
        f"{NOON} AS effective_ts",
        "true AS is_closed",
    )
    assert (
        get_max_task_rows(
            session, lambda: store.purge(account_closures_df, RETENTION_START_DATE)
        )
        < 3 * TASK_SIZE
    )
    assert store.read().count() == SIZE - 4 * 100
