"""DuckDB reference SQL for the queries in this package."""

from bandfunnel.functions.sql import IN_WINDOW, stage_counts_sql
from bandfunnel.funnels.sql import entries_with_conversion_sql
from bandfunnel.operators.sql import JOIN_WHERE, LATEST_UPDATES
from bandfunnel.plans.sql import STAGE_EVENTS_TO_PARQUET

STREAM_STAGE_EVENTS = STAGE_EVENTS_TO_PARQUET

STREAM_CAMPAIGN_FUNNEL = f"""
SELECT campaign_name, {stage_counts_sql()} FROM campaign_events JOIN consumers USING (consumer_id)
WHERE {IN_WINDOW} AND kpi2 BETWEEN 10 AND 50 GROUP BY ALL
"""

STREAM_UNIQUE_FUNNEL = (
    f"SELECT campaign_name, {stage_counts_sql()} FROM ({JOIN_WHERE}) GROUP BY ALL"
)

STREAM_HOURLY_FUNNEL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, campaign_name, {stage_counts_sql()}
FROM campaign_events WHERE event_ts >= received_ts - INTERVAL 48 HOURS GROUP BY ALL
"""

STREAM_CONVERSION_MATCH = f"""
SELECT consumer_id, campaign_name, entered_ts AS targeted_ts, converted_ts
FROM {entries_with_conversion_sql(5, 15)} WHERE converted_ts IS NOT NULL
"""

STREAM_LIVE_AUDIENCE = f"""
SELECT consumer_id, kpi1, update_id FROM {LATEST_UPDATES} WHERE kpi1 BETWEEN 10 AND 50 AND NOT is_closed
UNION ALL
SELECT consumer_id, max(kpi1), NULL FROM consumers ANTI JOIN kpi_updates USING (consumer_id)
WHERE kpi1 BETWEEN 10 AND 50 GROUP BY consumer_id
"""

STREAM_CONTACT_BURSTS = """
WITH contacts AS (
    SELECT DISTINCT consumer_id, campaign_name, event_ts FROM campaign_events
    WHERE event_type_id = 5 AND event_ts IS NOT NULL
),
marked AS (
    SELECT *, event_ts > lag(event_ts) OVER in_order + INTERVAL 60 MINUTES AS is_apart
    FROM contacts WINDOW in_order AS (PARTITION BY consumer_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY consumer_id ORDER BY event_ts) AS burst_no FROM marked
)
SELECT consumer_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS contact_count
FROM numbered GROUP BY consumer_id, burst_no HAVING count(*) >= 3
"""
