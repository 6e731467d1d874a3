"""Entry points that incrementally build the stored tables in shared scratch storage from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bandfunnel.domain import STANDARD_BAND
from bandfunnel.incremental.consumers import ConsumerStore
from bandfunnel.incremental.events import DailyFunnelStore, EventStore
from bandfunnel.incremental.loads import split_into_loads
from bandfunnel.operators.consumers import count_band_rows_per_consumer
from bandfunnel.sources.scratch import persisted, new_scratch_path
from bandfunnel.sources.tables import TableCatalog

RETENTION_START_DATE = date(2014, 11, 10)


def upsert_consumer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all update batches and return the resulting consumer table."""
    tables = TableCatalog(spark, data_dir)
    store = ConsumerStore(spark, new_scratch_path(spark, "consumer-store"))
    store.initialize(tables.consumers)
    for load_id, updates in split_into_loads(tables.updates, "update_id"):
        store.merge(load_id, updates)
    return store.read()


def incremental_funnel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard audience's daily funnel incrementally, counting late events on their event date."""
    tables = TableCatalog(spark, data_dir)
    store = DailyFunnelStore(spark, new_scratch_path(spark, "daily-funnel"))
    with persisted(
        count_band_rows_per_consumer(tables.consumers, STANDARD_BAND)
    ) as audience:
        for load_id, events in split_into_loads(tables.events, "received_ts"):
            store.merge(load_id, events, audience)
    return store.read()


def event_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all loads into the event store and return the deduplicated events."""
    return _backfill_event_store(TableCatalog(spark, data_dir)).read()


def purge_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events after hard-deleting expired events and all events of closed accounts."""
    tables = TableCatalog(spark, data_dir)
    store = _backfill_event_store(tables)
    store.purge(tables.updates, RETENTION_START_DATE)
    return store.read().drop("event_day")


def _backfill_event_store(tables: TableCatalog) -> EventStore:
    store = EventStore(tables.spark, new_scratch_path(tables.spark, "event-store"))
    for load_id, events in split_into_loads(tables.events, "received_ts"):
        store.merge(load_id, events)
    return store
