"""DuckDB SQL reference implementations of this package's queries."""

from bandfunnel.functions.sql import (
    IN_WINDOW,
    IS_STAGE,
    ON_WINDOW_DAYS,
    stage_counts_sql,
)
from bandfunnel.operators.sql import BAND_HISTORY, SLAB_MEMBERS, build_memberships_sql

_DATED_STAGE_EVENTS = f"(SELECT *, event_ts::DATE AS event_day FROM campaign_events WHERE event_ts IS NOT NULL AND {IS_STAGE})"


def distinct_events_sql(event_code: int) -> str:
    """Build SQL for the distinct events with ``event_code``, excluding null campaigns and timestamps."""
    return f"""(
    SELECT DISTINCT consumer_id, campaign_name, event_ts FROM campaign_events
    WHERE campaign_name IS NOT NULL AND event_ts IS NOT NULL AND event_type_id = {event_code}
    )"""


def entries_with_conversion_sql(
    entry_code: int, conversion_code: int, horizon_hours: int = 336
) -> str:
    """Build SQL for each consumer's entry into a campaign group and first conversion within ``horizon_hours``."""
    return f"""(
    SELECT e.*, min(c.event_ts) AS converted_ts
    FROM (SELECT consumer_id, campaign_name, min(event_ts) AS entered_ts FROM {distinct_events_sql(entry_code)}
          GROUP BY ALL) AS e
    LEFT JOIN {distinct_events_sql(conversion_code)} AS c
      ON c.consumer_id = e.consumer_id AND c.campaign_name = e.campaign_name
     AND c.event_ts BETWEEN entered_ts AND entered_ts + INTERVAL {horizon_hours} HOURS
    GROUP BY ALL
    )"""


_GROUP_ENTRIES = f"""(
SELECT *, 'targeted' AS group_name FROM {entries_with_conversion_sql(5, 15)}
UNION ALL SELECT *, 'cg' FROM {entries_with_conversion_sql(30, 32)}
)"""

FUNNEL_BY_SLAB = f"""
SELECT segment_id, campaign_name, {stage_counts_sql()}
FROM campaign_events JOIN {SLAB_MEMBERS} USING (consumer_id) WHERE {IN_WINDOW} GROUP BY ALL
"""

TOP_CAMPAIGNS_PER_SLAB = f"""
WITH rates AS (
    SELECT segment_id, campaign_name, count(*) AS targeted, count(*) FILTER (has_15) AS converted,
           converted / targeted AS conversion_rate
    FROM {build_memberships_sql(IN_WINDOW)} JOIN (SELECT DISTINCT segment_id, consumer_id FROM {SLAB_MEMBERS}) USING (consumer_id)
    WHERE has_5 GROUP BY segment_id, campaign_name HAVING targeted >= 20
)
SELECT segment_id, (row_number() OVER best_first)::INTEGER AS place, campaign_name, targeted, converted, conversion_rate
FROM rates WINDOW best_first AS (PARTITION BY segment_id ORDER BY conversion_rate DESC, targeted DESC, campaign_name)
QUALIFY place <= 3
"""

FUNNEL_VARIANTS_COMPARED = f"""
WITH pairs AS (
    SELECT campaign_name, event_type_id, 'time' AS variant
    FROM campaign_events JOIN consumers USING (consumer_id) WHERE {IN_WINDOW} AND kpi2 BETWEEN 10 AND 50
    UNION ALL
    SELECT campaign_name, event_type_id, 'day'
    FROM campaign_events JOIN consumers USING (consumer_id) WHERE {ON_WINDOW_DAYS} AND kpi1 BETWEEN 10 AND 50
    UNION ALL
    SELECT campaign_name, event_type_id, 'consumer'
    FROM (SELECT DISTINCT consumer_id, campaign_name, event_type_id FROM campaign_events WHERE {IN_WINDOW})
    JOIN consumers USING (consumer_id) WHERE kpi1 BETWEEN 2 AND 52
)
SELECT campaign_name, event_type_id, count(*) FILTER (variant = 'time') AS by_time,
       count(*) FILTER (variant = 'day') AS by_day, count(*) FILTER (variant = 'consumer') AS by_consumer
FROM pairs WHERE {IS_STAGE} GROUP BY ALL
"""

FUNNEL_AS_OF_KPI = f"""
SELECT campaign_name, {stage_counts_sql()}
FROM (SELECT * FROM campaign_events WHERE {IN_WINDOW}) AS e
ASOF JOIN {BAND_HISTORY} AS s ON e.consumer_id = s.consumer_id AND event_ts >= effective_ts
WHERE is_inside GROUP BY ALL
"""

DAILY_FUNNEL_TREND = f"""
WITH calendar AS (
    SELECT campaign_name, unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS event_day
    FROM {_DATED_STAGE_EVENTS} GROUP BY campaign_name
),
daily AS (
    SELECT c.campaign_name, c.event_day, {stage_counts_sql()}
    FROM calendar AS c LEFT JOIN {_DATED_STAGE_EVENTS} AS e
      ON e.campaign_name IS NOT DISTINCT FROM c.campaign_name AND e.event_day = c.event_day
    GROUP BY ALL
)
SELECT *, (sum(targeted) OVER so_far)::BIGINT AS targeted_to_date,
       (sum(converted) OVER so_far)::BIGINT AS converted_to_date, (sum(cg) OVER so_far)::BIGINT AS cg_to_date,
       (sum(cg_converted) OVER so_far)::BIGINT AS cg_converted_to_date
FROM daily WINDOW so_far AS (PARTITION BY campaign_name ORDER BY event_day)
"""

WEEKLY_UNIQUE_TOTALS = f"""
SELECT ['campaign_week', 'campaign', 'week', 'all'][grouping(campaign_name, week_start) + 1] AS total_level,
       campaign_name, week_start, {stage_counts_sql("DISTINCT consumer_id")}
FROM (SELECT *, date_trunc('week', event_day)::DATE AS week_start FROM {_DATED_STAGE_EVENTS})
GROUP BY CUBE (campaign_name, week_start) HAVING count(*) > 0
"""

ROLLING_UNIQUE_FUNNEL = f"""
SELECT campaign_name, last_day, {stage_counts_sql("DISTINCT consumer_id")}
FROM (SELECT *, event_day + unnest(range(14))::INTEGER AS last_day FROM {_DATED_STAGE_EVENTS}) GROUP BY ALL
"""

ORDERED_FUNNEL = f"""
SELECT campaign_name, group_name, count(*) AS entered, count(converted_ts) AS converted,
       median((epoch_us(converted_ts) - epoch_us(entered_ts)) / 1e6) AS median_delay_seconds
FROM {_GROUP_ENTRIES} GROUP BY ALL
"""

LAST_TOUCH_ATTRIBUTION = f"""
WITH latest AS (
    SELECT c.*, CASE WHEN t.event_ts >= c.event_ts - INTERVAL 336 HOURS THEN t.event_ts END AS touch_ts
    FROM {distinct_events_sql(15)} AS c
    ASOF LEFT JOIN {distinct_events_sql(5)} AS t ON c.consumer_id = t.consumer_id AND c.event_ts >= t.event_ts
)
SELECT l.consumer_id, l.campaign_name, l.event_ts,
       first(t.campaign_name ORDER BY t.campaign_name <> l.campaign_name, t.campaign_name) AS touch_campaign, touch_ts
FROM latest AS l LEFT JOIN {distinct_events_sql(5)} AS t ON t.consumer_id = l.consumer_id AND t.event_ts = touch_ts
GROUP BY ALL
"""

CONTACT_FREQUENCY_RESPONSE = f"""
WITH conversions AS (
    SELECT consumer_id, campaign_name, min(event_ts) AS converted_ts FROM {distinct_events_sql(15)} GROUP BY ALL
),
pairs AS (
    SELECT consumer_id, campaign_name, converted_ts, least(count(*), 10) AS level
    FROM {distinct_events_sql(5)} LEFT JOIN conversions USING (consumer_id, campaign_name)
    WHERE converted_ts IS NULL OR event_ts <= converted_ts GROUP BY ALL
)
SELECT n::INTEGER AS contact_no, count(level) AS reached, count(converted_ts) FILTER (level = n) AS converted,
       converted / nullif(reached, 0) AS conversion_rate
FROM range(1, 11) AS numbers(n) LEFT JOIN pairs ON level >= n GROUP BY n
"""

MULTI_TOUCH_ATTRIBUTION = f"""
WITH shares AS (
    SELECT t.*, 1 / count(*) OVER (PARTITION BY c.consumer_id, c.campaign_name, c.event_ts) AS share
    FROM {distinct_events_sql(15)} AS c JOIN {distinct_events_sql(5)} AS t
      ON t.consumer_id = c.consumer_id AND t.event_ts BETWEEN c.event_ts - INTERVAL 336 HOURS AND c.event_ts
),
credits AS (SELECT consumer_id, campaign_name, event_ts, sum(share) AS credit FROM shares GROUP BY ALL)
SELECT campaign_name, count(*) AS contacts, count(credit) AS assisting_contacts,
       coalesce(sum(credit), 0) AS credited_conversions
FROM {distinct_events_sql(5)} LEFT JOIN credits USING (consumer_id, campaign_name, event_ts) GROUP BY ALL
"""

CONVERSION_CURVE = f"""
WITH member_days AS (
    SELECT *, entered_ts + to_days(day_no) AS day_end
    FROM (SELECT *, unnest(range(1, 15))::INTEGER AS day_no FROM {_GROUP_ENTRIES})
),
days AS (
    SELECT campaign_name, group_name, day_no, count(*) AS at_risk, count(*) FILTER (converted_ts < day_end) AS converted
    FROM member_days
    WHERE day_end <= (SELECT max(received_ts) FROM campaign_events)
      AND (converted_ts IS NULL OR converted_ts >= day_end - INTERVAL 1 DAY)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - converted / at_risk) OVER so_far AS converted_share
FROM days WINDOW so_far AS (PARTITION BY campaign_name, group_name ORDER BY day_no)
"""

CONVERTER_COHORTS = f"""
WITH conversions AS (
    SELECT consumer_id, date_trunc('week', event_day)::DATE AS week_start FROM {_DATED_STAGE_EVENTS} WHERE event_type_id = 15
),
members AS (SELECT consumer_id, min(week_start) AS cohort_week FROM conversions GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS size FROM members GROUP BY ALL)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT consumer_id) AS converters, converters / size AS cohort_share
FROM conversions JOIN members USING (consumer_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, size
"""
