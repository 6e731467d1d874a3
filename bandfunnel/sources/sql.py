"""DuckDB SQL that defines the expected results of this package's queries."""

from bandfunnel.functions.sql import (
    FIELDS,
    IN_WINDOW,
    WIDE_FIELDS,
    code,
    stage_counts_sql,
    number,
    stats,
    time,
)


def _build_csv_fields_sql(table: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",][^,]*|),'
    return f"""
    SELECT [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line_text || ',', '{field_pattern}', 1)] AS f
    FROM {table} WHERE regexp_full_match(line_text || ',', '({field_pattern})+')
    """


def _build_typed_kpis_sql(fields_sql: str) -> str:
    return f"""(
    SELECT f[1] AS consumer_id, {number("f[2]")} AS kpi1, {number("f[3]")} AS kpi2
    FROM ({fields_sql}) WHERE kpi1 IS NOT NULL AND kpi2 IS NOT NULL
    )"""


def _build_typed_events_sql(fields_sql: str) -> str:
    return f"""(
    SELECT f[1] AS consumer_id, f[2] AS campaign_name, {time("f[3]")} AS event_ts, {code("f[4]")} AS event_type_id
    FROM ({fields_sql}) WHERE event_ts IS NOT NULL AND event_type_id IS NOT NULL
    )"""


# Subqueries that return the valid rows of each export, parsed with the plain dialect.
PLAIN_KPIS = _build_typed_kpis_sql(f"SELECT {FIELDS} AS f FROM kpi_lines")
PLAIN_WIDE_KPIS = _build_typed_kpis_sql(
    f"SELECT {WIDE_FIELDS} AS f FROM wide_kpi_lines"
)
PLAIN_EVENTS = _build_typed_events_sql(f"SELECT {FIELDS} AS f FROM event_lines")

AUDIENCE_ROWS = (
    "SELECT consumer_id, kpi1 AS kpi FROM consumers WHERE kpi1 BETWEEN 10 AND 50"
)

SCAN_TEXT = "SELECT line_text FROM event_lines"

READ_CONSUMERS = (
    f"SELECT * FROM {_build_typed_kpis_sql(_build_csv_fields_sql('kpi_lines'))}"
)

READ_CAMPAIGN_EVENTS = f"""
SELECT consumer_id, campaign_name, event_ts, event_ts::DATE AS event_day, event_type_id
FROM {_build_typed_events_sql(_build_csv_fields_sql("event_lines"))}
"""

READ_SELECTED_KPIS = f"""
SELECT f[1] AS consumer_id, {number("f[12]")} AS kpi1, {number("f[3]")} AS kpi2, kpi2 AS kpi3, {number("f[8]")} AS kpi4
FROM (SELECT {WIDE_FIELDS} AS f FROM wide_kpi_lines)
WHERE kpi1 IS NOT NULL AND kpi2 IS NOT NULL AND kpi4 IS NOT NULL
"""

SELECT_POSITIONS = f"""
SELECT {number("f[4]")} AS field_3, {number("f[10]")} AS field_9, {number("f[13]")} AS field_12
FROM (SELECT string_split(rtrim(array_to_string({WIDE_FIELDS}, ','), ','), ',') AS f FROM wide_kpi_lines)
WHERE (f[4] IS NULL) = (field_3 IS NULL) AND (f[10] IS NULL) = (field_9 IS NULL)
  AND (f[13] IS NULL) = (field_12 IS NULL)
"""

APPLY_SCHEMA = f"SELECT consumer_id, campaign_name, event_ts::DATE AS event_day, event_type_id FROM {PLAIN_EVENTS}"

SCAN_PARQUET = "SELECT * FROM campaign_events"

WRITE_PARQUET = "SELECT * FROM consumers"

WRITE_REPORT = (
    f"SELECT campaign_name, {stage_counts_sql()} FROM campaign_events GROUP BY ALL"
)

WRITE_REPORT_PARTS = (
    f"SELECT consumer_id, {stage_counts_sql()} FROM campaign_events GROUP BY ALL"
)

WRITE_STATS_LINES = f"SELECT {stats('kpi')} FROM ({AUDIENCE_ROWS})"

LIMIT_PARTITIONS = "SELECT * FROM consumers"

REGISTER_VIEWS = AUDIENCE_ROWS

CACHE_TABLE = AUDIENCE_ROWS

RUN_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT consumer_id) AS consumer_count, avg(kpi) AS kpi_avg FROM ({AUDIENCE_ROWS})
"""

DERIVED_TABLE = f"""
WITH pairs AS (SELECT DISTINCT consumer_id, campaign_name FROM campaign_events WHERE {IN_WINDOW})
SELECT campaign_count, count(*) AS consumer_count
FROM (SELECT count(*) AS campaign_count FROM pairs GROUP BY consumer_id) GROUP BY ALL
"""

SQL_EVENT_CODE_CENSUS = f"""
SELECT event_type_id, count(*) AS event_count, count(DISTINCT consumer_id) AS consumer_count,
       count(DISTINCT campaign_name) AS campaign_count
FROM campaign_events SEMI JOIN ({AUDIENCE_ROWS}) USING (consumer_id)
WHERE {IN_WINDOW} GROUP BY ALL
"""
