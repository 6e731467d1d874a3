"""DuckDB SQL reference implementations of this package's queries."""

from bandfunnel.functions.sql import EVENT_COLUMNS, KPI_COLUMNS, stage_counts_sql
from bandfunnel.operators.sql import LATEST_UPDATES

UPSERT_CONSUMER_KPIS = f"""
SELECT consumer_id, {KPI_COLUMNS}, update_id FROM {LATEST_UPDATES} WHERE NOT is_closed
UNION ALL
SELECT consumer_id, {KPI_COLUMNS}, NULL FROM consumers ANTI JOIN kpi_updates USING (consumer_id)
"""

INCREMENTAL_FUNNEL_REFRESH = f"""
SELECT event_ts::DATE AS event_day, campaign_name, {stage_counts_sql()}
FROM campaign_events JOIN consumers USING (consumer_id)
WHERE event_ts IS NOT NULL AND kpi1 BETWEEN 10 AND 50 GROUP BY ALL
"""

EVENT_STORE_MERGE = f"""
SELECT {EVENT_COLUMNS}, event_ts::DATE AS event_day, min(received_ts) AS first_received_ts, count(*) AS delivery_count
FROM campaign_events GROUP BY ALL
"""

PURGE_EVENT_STORE = f"""
SELECT * EXCLUDE (event_day) FROM ({EVENT_STORE_MERGE})
WHERE coalesce(event_ts, first_received_ts) >= DATE '2014-11-10'
  AND consumer_id NOT IN (SELECT consumer_id FROM {LATEST_UPDATES} WHERE is_closed)
"""
