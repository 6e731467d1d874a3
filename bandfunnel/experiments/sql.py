"""DuckDB reference SQL for the queries in this package."""

from bandfunnel.functions.sql import IN_WINDOW
from bandfunnel.funnels.sql import distinct_events_sql
from bandfunnel.operators.sql import (
    FINITE_KPI_VALUES,
    GROUP_COUNTS,
    MAX_KPI1,
    build_memberships_sql,
)

CONTROL_GROUP_BALANCE = f"""
WITH largest AS (SELECT consumer_id, kpi_name, max(kpi_value) AS kpi FROM {FINITE_KPI_VALUES} GROUP BY ALL),
moments AS (
    SELECT campaign_name, kpi_name, event_type_id, count(*) AS n, avg(kpi) AS mean,
           CASE WHEN min(kpi) = max(kpi) THEN 0 ELSE var_pop(kpi) END AS variance
    FROM (SELECT DISTINCT consumer_id, campaign_name, event_type_id FROM campaign_events)
    JOIN largest USING (consumer_id) GROUP BY ALL
),
compared AS (
    SELECT campaign_name, kpi_name, t.n AS targeted_count, c.n AS cg_count, t.mean AS targeted_avg, c.mean AS cg_avg,
           (t.mean - c.mean) / nullif(sqrt((t.variance + c.variance) / 2), 0) AS gap
    FROM moments AS t JOIN moments AS c USING (campaign_name, kpi_name)
    WHERE t.event_type_id = 5 AND c.event_type_id = 30
)
SELECT * EXCLUDE (gap), CASE WHEN abs(gap) <= 1e-12 THEN 0 ELSE gap END AS std_difference FROM compared
"""

CONTROL_GROUP_CONTAMINATION = f"""
WITH held_out AS (
    SELECT campaign_name, consumer_id, min(event_ts) AS held_out_ts FROM {distinct_events_sql(30)}
    WHERE {IN_WINDOW} GROUP BY ALL
)
SELECT h.*, count(*) FILTER (c.campaign_name = h.campaign_name) AS own_contacts,
       count(*) FILTER (c.campaign_name <> h.campaign_name) AS other_contacts
FROM held_out AS h JOIN {distinct_events_sql(5)} AS c ON c.consumer_id = h.consumer_id AND event_ts >= held_out_ts
WHERE {IN_WINDOW} GROUP BY ALL
"""

CAMPAIGN_LIFT = f"""
WITH sizes AS (SELECT campaign_name, {GROUP_COUNTS} FROM {build_memberships_sql(IN_WINDOW)} WHERE has_5 OR has_30 GROUP BY ALL)
SELECT * EXCLUDE (p), converted / nullif(targeted, 0) AS conversion_rate, cg_converted / nullif(cg, 0) AS cg_rate,
       conversion_rate - cg_rate AS lift, lift * targeted AS extra_conversions,
       lift / nullif(sqrt(p * (1 - p) * (1 / nullif(targeted, 0) + 1 / nullif(cg, 0))), 0) AS z_score
FROM (SELECT *, (converted + cg_converted) / (targeted + cg) AS p FROM sizes)
"""

MATCHED_CONTROL_LIFT = f"""
WITH members AS (SELECT * FROM {build_memberships_sql()} JOIN {MAX_KPI1} USING (consumer_id) WHERE kpi1 IS NOT NULL),
controls AS (
    SELECT campaign_name, kpi1 AS control_kpi, avg(has_32::INTEGER) AS rate
    FROM members WHERE has_30 AND NOT has_5 GROUP BY ALL
),
matched AS (
    SELECT campaign_name, consumer_id, has_15, arg_min(rate, (abs(kpi1 - control_kpi), control_kpi)) AS baseline
    FROM members JOIN controls USING (campaign_name) WHERE has_5 GROUP BY ALL
)
SELECT campaign_name, count(*) AS targeted, count(*) FILTER (has_15) AS converted,
       sum(baseline) AS expected_conversions,
       CASE WHEN abs(converted - expected_conversions) / targeted <= 1e-12 THEN 0
            ELSE (converted - expected_conversions) / targeted END AS matched_lift
FROM matched GROUP BY campaign_name
"""

BEST_BAND_PER_CAMPAIGN = f"""
WITH bands AS (
    SELECT low::DOUBLE AS band_min, unnest(range(low + 10, 101, 10))::DOUBLE AS band_max
    FROM range(0, 100, 10) AS r(low)
),
sizes AS (
    SELECT campaign_name, band_min, band_max, {GROUP_COUNTS}
    FROM {build_memberships_sql()} JOIN {MAX_KPI1} USING (consumer_id) JOIN bands ON kpi1 BETWEEN band_min AND band_max
    GROUP BY ALL
)
SELECT *, (converted * cg - targeted * cg_converted) / cg AS extra_conversions
FROM sizes WHERE targeted >= 10 AND cg >= 10
WINDOW best_first AS (PARTITION BY campaign_name ORDER BY extra_conversions DESC, band_max - band_min, band_min)
QUALIFY row_number() OVER best_first = 1
"""
