"""DuckDB reference SQL for the queries in this package."""

from bandfunnel.functions.sql import IN_WINDOW, START, stage_counts_sql, place
from bandfunnel.operators.sql import BAND_HISTORY, MAX_KPI1, LATEST_UPDATES
from bandfunnel.sources.sql import AUDIENCE_ROWS

AUDIENCE_EXPORT = AUDIENCE_ROWS

CONSUMER_RESPONSE_PROFILE = f"""
SELECT coalesce(c.consumer_id, e.consumer_id) AS consumer_id, c.consumer_id IS NOT NULL AS is_listed, kpi1,
       {stage_counts_sql()}, count(DISTINCT campaign_name) AS campaign_count,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM {MAX_KPI1} AS c FULL JOIN campaign_events AS e ON c.consumer_id = e.consumer_id GROUP BY ALL
"""

UNTOUCHED_AUDIENCE = f"""
WITH earlier AS (
    SELECT consumer_id, max(event_ts) AS last_targeted_ts FROM campaign_events
    WHERE event_type_id = 5 AND event_ts < {START} GROUP BY ALL
)
SELECT consumer_id, max(kpi) AS kpi1, last_targeted_ts
FROM ({AUDIENCE_ROWS}) LEFT JOIN earlier USING (consumer_id)
WHERE consumer_id NOT IN (SELECT consumer_id FROM campaign_events WHERE event_type_id IN (5, 30) AND {IN_WINDOW})
GROUP BY ALL
"""

BAND_MEMBERSHIP_PERIODS = f"""
WITH crossings AS (
    SELECT * FROM {BAND_HISTORY}
    QUALIFY is_inside <> lag(is_inside, 1, false) OVER (PARTITION BY consumer_id ORDER BY effective_ts)
)
SELECT consumer_id, (count(*) FILTER (is_inside) OVER in_order)::INTEGER AS period_no,
       CASE WHEN isfinite(effective_ts) THEN effective_ts END AS from_ts, lead(effective_ts) OVER in_order AS to_ts
FROM crossings WINDOW in_order AS (PARTITION BY consumer_id ORDER BY effective_ts) QUALIFY is_inside
"""

BAND_MIGRATION = f"""
WITH places AS (
    SELECT CASE WHEN c.consumer_id IS NULL THEN 'absent' ELSE {place("c.kpi1")} END AS place_before,
           CASE WHEN u.consumer_id IS NULL THEN place_before WHEN is_closed THEN 'absent'
                ELSE {place("u.kpi1")} END AS place_after
    FROM {MAX_KPI1} AS c FULL JOIN {LATEST_UPDATES} AS u ON c.consumer_id = u.consumer_id
)
SELECT *, count(*) AS consumer_count FROM places GROUP BY ALL
"""
