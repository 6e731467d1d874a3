"""Stored table behaviour under out-of-order, duplicate and interrupted loads."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, expr

from bandfunnel.domain import STANDARD_BAND
from bandfunnel.incremental import sql
from bandfunnel.incremental.consumers import ConsumerStore
from bandfunnel.incremental.events import DailyFunnelStore, EventStore
from bandfunnel.incremental.loads import split_into_loads
from bandfunnel.incremental.queries import RETENTION_START_DATE
from bandfunnel.operators.consumers import count_band_rows_per_consumer
from bandfunnel.sources.stored import UpsertTable, LoadId, AppendOnlyTable
from bandfunnel.sources.tables import SCHEMAS, TableCatalog, create_literal_df
from tests.support import (
    LARGE_DATA_CONFIG,
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    count_shuffled_and_written_rows,
    collect_rows,
    count_rows_read,
    create_session,
    fail_before_publishing,
)


def _merge_with_failure_and_replay(open_store, df, split_column, *merge_args):
    """Merge two loads in reverse order, failing the second merge once, then replay both and return the stored rows."""
    earlier, later = (load for _, load in split_into_loads(df, split_column, 2))
    open_store().merge(LoadId("later"), later, *merge_args)
    rows_before_crash = collect_rows(open_store().read())

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        fail_before_publishing(monkeypatch)
        open_store().merge(LoadId("earlier"), earlier, *merge_args)
    assert_same_rows(open_store().read(), rows_before_crash)

    for name, load in [("earlier", earlier), ("later", later), ("earlier", earlier)]:
        open_store().merge(LoadId(name), load, *merge_args)
    return open_store().read()


def test_consumer_store_handles_failed_and_replayed_loads(spark, odd, tmp_path):
    def open_store():
        store = ConsumerStore(spark, str(tmp_path))
        store.initialize(odd.consumers)
        return store

    assert_matches_sql(
        _merge_with_failure_and_replay(open_store, odd.updates, "update_id"),
        odd.folder,
        sql.UPSERT_CONSUMER_KPIS,
    )
    open_store().merge(LoadId("redelivery"), odd.updates.where("update_id < 100"))
    assert_matches_sql(open_store().read(), odd.folder, sql.UPSERT_CONSUMER_KPIS)


def test_event_store_handles_failed_and_replayed_loads(spark, odd, tmp_path):
    stored = _merge_with_failure_and_replay(
        lambda: EventStore(spark, str(tmp_path)), odd.events, "received_ts"
    )
    assert_matches_sql(stored, odd.folder, sql.EVENT_STORE_MERGE)


def test_daily_funnel_store_handles_failed_and_replayed_loads(spark, odd, tmp_path):
    band_row_counts = count_band_rows_per_consumer(odd.consumers, STANDARD_BAND)
    stored = _merge_with_failure_and_replay(
        lambda: DailyFunnelStore(spark, str(tmp_path)),
        odd.events,
        "received_ts",
        band_row_counts,
    )
    assert_matches_sql(stored, odd.folder, sql.INCREMENTAL_FUNNEL_REFRESH)


def test_event_store_appends_loads_and_prunes_day_partitions(spark, tmp_path):
    def create_events_df(*days):
        rows = [
            ("c1", "A", day and datetime(2014, 12, day), 5, datetime(2014, 12, 9))
            for day in days
        ]
        return create_literal_df(spark, rows, SCHEMAS["campaign_events"])

    store = EventStore(spark, str(tmp_path))
    store.merge(LoadId("feed", 0), create_events_df(1, 2, None))
    initial_paths = set(store.table.current_paths())
    store.merge(LoadId("feed", 1), create_events_df(2, 3, None))

    assert initial_paths < set(store.table.current_paths())
    single_day_df = store.read().where(col("event_day") == date(2014, 12, 2))
    assert (
        "2014-12-02"
        in get_physical_plan(single_day_df)
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )
    assert [row.delivery_count for row in single_day_df.collect()] == [2]

    expected_rows = collect_rows(store.read())
    store.table.compact()
    assert [
        path.rpartition("/")[2]
        for path in initial_paths & set(store.table.current_paths())
    ] == ["event_day=2014-12-01"]
    assert store.table.clean_up() == [] and "Exchange" not in get_physical_plan(
        store.read()
    )
    assert_same_rows(store.read(), expected_rows)
    assert _count_parquet_rows(tmp_path) == len(expected_rows)


def _count_parquet_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def test_hourly_loads_have_no_write_amplification(spark, sample_dir, tmp_path):
    events = TableCatalog(spark, sample_dir).events
    store = EventStore(spark, str(tmp_path))
    hour = expr("timestampdiff(HOUR, TIMESTAMP_NTZ '2014-12-10 09:00:00', received_ts)")
    store.merge(LoadId("history"), events.where(hour < 0))
    for batch_id in range(8):
        load = events.where(hour == batch_id)
        shuffled, written = count_shuffled_and_written_rows(
            spark, partial(store.merge, LoadId("hourly", batch_id), load)
        )
        assert 0 < written <= load.count() and shuffled <= 2 * written
    assert (
        store.read().agg(F.sum("delivery_count")).first()[0]
        == events.where(hour < 8).count()
    )


def test_purge_recovers_from_crash_and_physically_deletes_events(spark, odd, tmp_path):
    store = EventStore(spark, str(tmp_path))
    for load_id, events in split_into_loads(odd.events, "received_ts", 2):
        store.merge(load_id, events)
    (tmp_path / "data/notes.txt").write_text("not the store's")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        fail_before_publishing(monkeypatch)
        store.purge(odd.updates, RETENTION_START_DATE)
    assert_matches_sql(store.read(), odd.folder, sql.EVENT_STORE_MERGE)

    assert store.purge(odd.updates, RETENTION_START_DATE) == []
    paths = store.table.current_paths()
    assert (
        store.purge(odd.updates, RETENTION_START_DATE) == []
        and store.table.current_paths() == paths
    )
    assert_matches_sql(
        store.read().drop("event_day"), odd.folder, sql.PURGE_EVENT_STORE
    )
    assert (
        _count_parquet_rows(tmp_path) == store.read().count()
        and (tmp_path / "data/notes.txt").exists()
    )


def _create_closures_df(spark, *consumer_ids):
    rows = [
        (update_id, consumer_id, datetime(2014, 12, 1), True)
        for update_id, consumer_id in enumerate(consumer_ids)
    ]
    schema = "update_id bigint, consumer_id string, effective_ts timestamp_ntz, is_closed boolean"
    return create_literal_df(spark, rows, schema)


def test_purge_scans_expired_partitions_once_and_aggregates_only_rewritten_partitions(
    spark, tmp_path
):
    # 1,000 synthetic events on each of three days: one expired, one with a closed account, and one unaffected.
    events = spark.range(3000).selectExpr(
        "string(id) AS consumer_id",
        "'A' AS campaign_name",
        "timestampadd(DAY, id % 3, TIMESTAMP_NTZ '2014-11-09 12:00:00') AS event_ts",
        "5 AS event_type_id",
        "TIMESTAMP_NTZ '2014-12-01 12:00:00' AS received_ts",
    )
    store = EventStore(spark, str(tmp_path))
    for batch_id in range(2):
        store.merge(LoadId("feed", batch_id), events)
    assert (
        count_rows_read(
            spark,
            lambda: store.purge(_create_closures_df(spark, "1"), RETENTION_START_DATE),
        )
        < 2 * (3000 + 1000) + 10
    )
    assert store.read().count() == 1999
    shuffled, _ = count_shuffled_and_written_rows(
        spark,
        lambda: store.purge(_create_closures_df(spark, "1"), RETENTION_START_DATE),
    )
    assert shuffled < 10


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONFIG])
def test_purge_uses_earliest_received_ts_across_loads_when_event_ts_is_null(
    spark, tmp_path, settings
):
    session = create_session(spark, settings)
    early = datetime(2014, 11, 9, 23, 59)
    late = datetime(2014, 11, 10)
    store = EventStore(session, str(tmp_path))
    assert (
        store.purge(_create_closures_df(session, "closed"), RETENTION_START_DATE) == []
    )
    # Synthetic deliveries, all with a null campaign, event timestamp and event type.
    loads = [
        [("old", late), ("kept", late), ("kept", late), ("closed", late)],
        [("old", early), ("kept", late)],
    ]
    for batch_id, deliveries in enumerate(loads):
        rows = [
            (consumer_id, None, None, None, received_ts)
            for consumer_id, received_ts in deliveries
        ]
        store.merge(
            LoadId("feed", batch_id),
            create_literal_df(session, rows, SCHEMAS["campaign_events"]),
        )

    store.purge(_create_closures_df(session), RETENTION_START_DATE)
    assert_same_rows(
        store.read().select("consumer_id", "delivery_count"),
        [("closed", 1), ("kept", 3)],
    )
    store.purge(_create_closures_df(session, "closed"), RETENTION_START_DATE)
    assert_same_rows(store.read(), [("kept", None, None, None, None, late, 3)])


def test_purge_reports_superseded_folders_from_other_runs_without_deleting_them(
    spark, odd, tmp_path
):
    EventStore(spark, str(tmp_path)).merge(LoadId("all"), odd.events)
    store = EventStore(spark, str(tmp_path))
    initial_paths = set(store.table.current_paths())
    reported_folders = store.purge(odd.updates, RETENTION_START_DATE)
    superseded = initial_paths - set(store.table.current_paths())
    assert (
        superseded
        and {path for path in initial_paths if path.startswith(tuple(reported_folders))}
        == superseded
    )
    assert all(Path(path).exists() for path in initial_paths)


def test_compaction_preserves_rows_and_load_history(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_after=2
    )

    def apply_changes(batch_id, *changes):
        table.apply(
            LoadId("feed", batch_id),
            create_literal_df(
                spark, changes, "key string, value int, is_removed boolean"
            ),
        )

    table.initialize(
        create_literal_df(
            spark, [("a", 1), ("a", 2), ("b", 1), ("b", 1), ("c", 1)], table.schema
        )
    )
    apply_changes(0, ("a", 3, False), ("c", None, True), ("d", 1, False))
    apply_changes(1, ("a", None, False), ("c", 2, False), ("d", 1, True))
    apply_changes(0, ("a", 99, False))
    assert len(table.current_paths()) == 1
    assert_same_rows(table.read(), [("a", None), ("b", 1), ("b", 1), ("c", 2)])


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "log"), "id bigint")
    with pytest.raises(SparkRuntimeException):
        table.append(
            LoadId("some/source"),
            spark.range(8).where(assert_true(col("id") < 7).isNull()),
        )
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(LoadId("some/source"), spark.range(3))
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_merge_on_read_uses_skew_join_for_hot_key_in_base_rows(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    session = create_session(spark, settings)
    table = UpsertTable(session, str(tmp_path), "key string, value bigint", ["key"])
    table.initialize(
        session.range(0, 50_000, 1, 8).selectExpr("'house' AS key", "id AS value")
    )
    table.apply(
        LoadId("feed"),
        session.range(99).selectExpr(
            "string(id) AS key", "id AS value", "false AS is_removed"
        ),
    )
    count_df = table.read().agg(count("value"))
    assert count_df.collect() == [(50_099,)] and "skew=true" in get_physical_plan(
        count_df
    )
