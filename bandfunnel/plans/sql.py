"""DuckDB SQL equivalents of the queries in this package."""

from bandfunnel.functions.sql import (
    FIELDS,
    IN_WINDOW,
    ON_WINDOW_DAYS,
    SEGMENT_ID,
    SLAB,
    START,
    WIDE_FIELDS,
    code,
    stage_counts_sql,
    number,
    stats,
    summary_sql,
    time,
)
from bandfunnel.sources.sql import PLAIN_EVENTS, PLAIN_KPIS, PLAIN_WIDE_KPIS

KPI_BAND_STATS = f"""
WITH lines AS (SELECT {FIELDS} AS f FROM kpi_lines)
SELECT {stats("kpi1")} FROM (SELECT {number("f[2]")} AS kpi1 FROM lines WHERE len(f) >= 3) WHERE kpi1 BETWEEN 10 AND 50
"""

KPI_SLAB_SUMMARY = f"""
SELECT {SEGMENT_ID}, {SLAB}, {summary_sql("kpi1")} FROM {PLAIN_KPIS} WHERE slab IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_FUNNEL_BY_TIME = f"""
WITH audience AS (SELECT {FIELDS} AS k FROM kpi_lines WHERE {number("k[3]")} BETWEEN 10 AND 50),
events AS (
    SELECT {FIELDS} AS e FROM event_lines
    WHERE len(e) >= 4 AND e[3] BETWEEN '2014-12-01 05:36:55' AND '2014-12-15 05:36:55'
)
SELECT e[2] AS campaign_name, count(*) FILTER (e[4] = '5') AS targeted, count(*) FILTER (e[4] = '15') AS converted,
       count(*) FILTER (e[4] = '30') AS cg, count(*) FILTER (e[4] = '32') AS cg_converted
FROM events JOIN audience ON e[1] = k[1] GROUP BY ALL
"""

CAMPAIGN_FUNNEL_BY_DAY = f"""
SELECT campaign_name, {stage_counts_sql()} FROM {PLAIN_EVENTS} JOIN {PLAIN_KPIS} USING (consumer_id)
WHERE kpi1 BETWEEN 10 AND 50 AND {ON_WINDOW_DAYS} GROUP BY ALL
"""

CAMPAIGN_FUNNEL_UNIQUE = f"""
SELECT campaign_name, {stage_counts_sql()}
FROM (SELECT DISTINCT consumer_id, campaign_name, event_type_id FROM {PLAIN_EVENTS} WHERE {IN_WINDOW})
JOIN {PLAIN_WIDE_KPIS} USING (consumer_id)
WHERE kpi1 BETWEEN 2 AND 52 GROUP BY ALL
"""

REPORTS_FROM_STAGED = f"""
SELECT 1 AS report_no, * FROM ({CAMPAIGN_FUNNEL_UNIQUE})
UNION ALL
SELECT 2, campaign_name, {stage_counts_sql()}
FROM (SELECT DISTINCT consumer_id, campaign_name, event_type_id FROM {PLAIN_EVENTS}
      WHERE event_ts BETWEEN TIMESTAMP '2014-11-01 00:00:00' AND {START})
JOIN {PLAIN_WIDE_KPIS} USING (consumer_id)
WHERE kpi1 BETWEEN 50 AND 250 GROUP BY ALL
"""

SQL_OVER_EXPORTS = f"""
WITH events AS (
    SELECT f[1] AS consumer_id, ({time("f[3]")})::DATE AS event_day, {code("f[4]", "BIGINT")} AS event_type_id
    FROM (SELECT {FIELDS} AS f FROM event_lines) WHERE event_day IS NOT NULL AND event_type_id IS NOT NULL
)
SELECT event_day, event_type_id, count(*) AS pair_count, count(DISTINCT consumer_id) AS consumer_count,
       avg(kpi1) AS kpi_avg
FROM events JOIN {PLAIN_KPIS} USING (consumer_id) WHERE kpi1 BETWEEN 10 AND 50 GROUP BY ALL
"""

STAGE_KPIS_TO_PARQUET = f"SELECT * FROM {PLAIN_WIDE_KPIS}"

STAGE_EVENTS_TO_PARQUET = f"""
SELECT consumer_id, campaign_name, epoch_ms(event_ts) AS event_date, event_type_id FROM {PLAIN_EVENTS}
"""

FILTER_EPOCH_WINDOW = f"{STAGE_EVENTS_TO_PARQUET} WHERE {IN_WINDOW}"

STAGE_TO_PARQUET = f"""
SELECT 'staged_kpis' AS view_name, count(*) AS row_count, count(DISTINCT consumer_id) AS consumer_count
FROM {PLAIN_WIDE_KPIS}
UNION ALL
SELECT 'staged_events', count(*), count(DISTINCT consumer_id) FROM {PLAIN_EVENTS}
"""

STAGED_SLAB_SUMMARY = f"""
SELECT {SEGMENT_ID}, {SLAB}, {summary_sql("kpi1")} FROM {PLAIN_WIDE_KPIS} WHERE slab IS NOT NULL GROUP BY ALL
"""

QUARANTINE_BAD_LINES = f"""
WITH lines AS (
    SELECT 'kpi_lines' AS source_table, *, {FIELDS} AS f FROM kpi_lines
    UNION ALL SELECT 'wide_kpi_lines', *, {WIDE_FIELDS} FROM wide_kpi_lines
    UNION ALL SELECT 'event_lines', *, {FIELDS} FROM event_lines
)
SELECT source_table, line_id, file_name, line_text,
       CASE WHEN source_table = 'event_lines' THEN
            CASE WHEN len(f) < 4 THEN 'short'
                 WHEN {time("f[3]")} IS NULL THEN 'bad_time'
                 WHEN {code("f[4]")} IS NULL THEN 'bad_code' END
            WHEN len(f) < 3 THEN 'short'
            WHEN {number("f[2]")} IS NULL OR {number("f[3]")} IS NULL THEN 'bad_number' END AS reason
FROM lines WHERE reason IS NOT NULL
"""

FUNNELS_BY_REQUEST = f"""
WITH requests AS (
    SELECT * FROM report_requests
    WHERE funnel_kind IN ('by_time', 'by_day', 'unique') AND NOT isnan(band_min) AND NOT isnan(band_max)
),
events AS (
    SELECT request_id, consumer_id, campaign_name, event_type_id
    FROM requests JOIN campaign_events ON funnel_kind = 'by_time' AND event_ts BETWEEN start_ts AND end_ts
    UNION ALL
    SELECT request_id, consumer_id, campaign_name, event_type_id
    FROM requests JOIN campaign_events
      ON funnel_kind = 'by_day' AND event_ts::DATE BETWEEN start_ts::DATE AND end_ts::DATE
    UNION ALL
    SELECT DISTINCT request_id, consumer_id, campaign_name, event_type_id
    FROM requests JOIN campaign_events ON funnel_kind = 'unique' AND event_ts BETWEEN start_ts AND end_ts
)
SELECT request_id, campaign_name, {stage_counts_sql()}
FROM events JOIN requests USING (request_id) JOIN consumers USING (consumer_id)
WHERE CASE WHEN funnel_kind = 'by_time' THEN kpi2 ELSE kpi1 END BETWEEN band_min AND band_max
GROUP BY ALL
"""
