"""DuckDB reference SQL for the queries in this package."""

from bandfunnel.functions.sql import END, EVENT_COLUMNS, IN_WINDOW, IS_STAGE
from bandfunnel.funnels.sql import distinct_events_sql

EXPORT_FILE_AUDIT = """
WITH lines AS (
    SELECT 'kpi_lines' AS source_table, *, line_text AS record FROM kpi_lines
    UNION ALL SELECT 'wide_kpi_lines', *, split_part(line_text, ' ', 1) FROM wide_kpi_lines
    UNION ALL SELECT 'event_lines', *, line_text FROM event_lines
),
measured AS (
    SELECT *, CASE WHEN line_text <> '' THEN len(string_split(record, ','))::INTEGER END AS fields,
           min(line_id) OVER (PARTITION BY source_table, line_text) AS first_id
    FROM lines
)
SELECT source_table, file_name, count(*) AS line_count, count(*) FILTER (line_text = '') AS blank_lines,
       min(fields) AS min_fields, max(fields) AS max_fields,
       count(*) FILTER (line_text <> '' AND line_id > first_id) AS repeated_lines
FROM measured GROUP BY ALL
"""

LATE_EVENT_RESTATEMENT = f"""
WITH arrivals AS (
    SELECT {EVENT_COLUMNS}, min(received_ts) AS arrived
    FROM campaign_events WHERE {IS_STAGE} AND {IN_WINDOW} GROUP BY ALL
)
SELECT campaign_name, event_type_id, count(*) FILTER (arrived <= {END}) AS at_close,
       count(*) FILTER (arrived <= {END} + INTERVAL 24 HOURS) AS after_1_day,
       count(*) FILTER (arrived <= {END} + INTERVAL 168 HOURS) AS after_7_days, count(*) AS in_the_end
FROM arrivals GROUP BY ALL
"""

REPEATED_CONSUMER_AUDIT = f"""
WITH repeated AS (
    SELECT consumer_id, count(*) AS row_count, count(*) FILTER (kpi1 BETWEEN 10 AND 50) AS band_rows
    FROM consumers GROUP BY ALL HAVING count(*) > 1
),
versions AS (SELECT consumer_id, count(*) AS version_count FROM (SELECT DISTINCT * FROM consumers) GROUP BY ALL),
activity AS (SELECT consumer_id, count(*) AS events FROM campaign_events WHERE {IN_WINDOW} GROUP BY ALL)
SELECT consumer_id, row_count, version_count, band_rows, coalesce(events, 0) AS window_events,
       window_events * greatest(band_rows - 1, 0) AS extra_pairs
FROM repeated JOIN versions USING (consumer_id) LEFT JOIN activity USING (consumer_id)
"""

FUNNEL_LOSS_AUDIT = f"""
WITH fates AS (
    SELECT campaign_name, CASE
        WHEN event_ts IS NULL THEN 1
        WHEN NOT {IN_WINDOW} THEN 2
        WHEN consumer_id NOT IN (SELECT consumer_id FROM consumers) THEN 3
        WHEN consumer_id NOT IN (SELECT consumer_id FROM consumers WHERE kpi1 BETWEEN 10 AND 50) THEN 4
        WHEN {IS_STAGE} THEN 6 ELSE 5 END AS fate
    FROM campaign_events
)
SELECT campaign_name, count(*) AS event_count, count(*) FILTER (fate = 1) AS no_time,
       count(*) FILTER (fate = 2) AS outside_window, count(*) FILTER (fate = 3) AS unknown_consumer,
       count(*) FILTER (fate = 4) AS outside_band, count(*) FILTER (fate = 5) AS other_code,
       count(*) FILTER (fate = 6) AS counted
FROM fates GROUP BY ALL
"""

CONTACT_CAP_BREACHES = f"""
WITH contacts AS (
    SELECT *, count(*) OVER (PARTITION BY consumer_id ORDER BY event_ts RANGE INTERVAL 168 HOURS PRECEDING) AS recent
    FROM {distinct_events_sql(5)}
)
SELECT campaign_name, count(*) AS contacts, count(*) FILTER (recent > 3) AS breaches,
       count(DISTINCT consumer_id) FILTER (recent > 3) AS consumers
FROM contacts GROUP BY ALL
"""

KEY_SPELLING_AUDIT = """
WITH uses AS (
    SELECT 'consumer_id' AS key_name, consumer_id AS spelling, true AS is_event FROM campaign_events
    UNION ALL SELECT 'campaign_name', campaign_name, true FROM campaign_events WHERE campaign_name IS NOT NULL
    UNION ALL SELECT 'consumer_id', consumer_id, false FROM consumers
),
spellings AS (
    SELECT key_name, spelling, nfc_normalize(lower(trim(spelling, ' '))) AS plain,
           count(*) FILTER (is_event) AS event_count, count(*) FILTER (NOT is_event) AS consumer_rows
    FROM uses GROUP BY key_name, spelling
),
proposals AS (
    SELECT key_name, plain, first(spelling ORDER BY consumer_rows = 0, event_count DESC, spelling) AS preferred
    FROM spellings GROUP BY ALL HAVING count(*) > 1
)
SELECT key_name, spelling, preferred, event_count, consumer_rows FROM spellings JOIN proposals USING (key_name, plain)
"""
