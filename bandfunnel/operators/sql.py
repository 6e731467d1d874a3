"""DuckDB SQL equivalents of the queries in this package."""

from bandfunnel.functions.sql import (
    EVENT_COLUMNS,
    FIELDS,
    IN_WINDOW,
    KPI_COLUMNS,
    ON_WINDOW_DAYS,
    SEGMENT_ID,
    SLAB,
    stage_counts_sql,
    finite_or_null_sql,
    stats,
    summary_sql,
)
from bandfunnel.sources.sql import AUDIENCE_ROWS

# Subqueries shared with other packages.
KPI_VALUES = (
    f"(SELECT * FROM consumers UNPIVOT (kpi_value FOR kpi_name IN ({KPI_COLUMNS})))"
)
FINITE_KPI_VALUES = f"(SELECT * FROM {KPI_VALUES} WHERE isfinite(kpi_value))"
MAX_KPI1 = f"(SELECT consumer_id, max({finite_or_null_sql('kpi1')}) AS kpi1 FROM consumers GROUP BY ALL)"
SLAB_MEMBERS = f"""(
SELECT segment_id, consumer_id, kpi_value FROM {KPI_VALUES} JOIN kpi_slabs USING (kpi_name)
WHERE kpi_value BETWEEN band_min AND band_max AND NOT isnan(band_min) AND NOT isnan(band_max)
)"""
LATEST_UPDATES = """(
SELECT * FROM kpi_updates
QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY effective_ts DESC, update_id DESC) = 1
)"""
BAND_HISTORY = f"""(
SELECT consumer_id, effective_ts, coalesce(kpi1 BETWEEN 10 AND 50 AND NOT is_closed, false) AS is_inside
FROM kpi_updates QUALIFY row_number() OVER (PARTITION BY consumer_id, effective_ts ORDER BY update_id DESC) = 1
UNION ALL SELECT DISTINCT consumer_id, TIMESTAMP '-infinity', true FROM ({AUDIENCE_ROWS})
)"""


def build_memberships_sql(condition: str = "true") -> str:
    """Build a subquery returning one row per consumer and non-null campaign, with a flag per stage code."""
    flags = ", ".join(
        f"count(*) FILTER (event_type_id = {code}) > 0 AS has_{code}"
        for code in (5, 15, 30, 32)
    )
    return f"""(
    SELECT consumer_id, campaign_name, {flags}
    FROM campaign_events WHERE campaign_name IS NOT NULL AND {condition} GROUP BY ALL
    )"""


# Member and converter counts for the targeted and control groups, aggregated over the membership rows above.
GROUP_COUNTS = """
count(*) FILTER (has_5) AS targeted, count(*) FILTER (has_5 AND has_15) AS converted,
count(*) FILTER (has_30) AS cg, count(*) FILTER (has_30 AND has_32) AS cg_converted
"""

_INDICATORS = """
(event_type_id IS NOT DISTINCT FROM 5)::INTEGER AS targeted,
(event_type_id IS NOT DISTINCT FROM 15)::INTEGER AS converted,
(event_type_id IS NOT DISTINCT FROM 30)::INTEGER AS cg,
(event_type_id IS NOT DISTINCT FROM 32)::INTEGER AS cg_converted
"""

PROJECT = "SELECT consumer_id, campaign_name, event_type_id FROM campaign_events"

RENAME_RETYPE = "SELECT consumer_id, kpi1::FLOAT AS kpi FROM consumers"

KEY_BY_CONSUMER = f"""
SELECT f[1] AS consumer_id, (len(f) - 1)::INTEGER AS payload_fields,
       coalesce(array_to_string(f[2:], ','), '') AS payload_text
FROM (SELECT {FIELDS} AS f FROM event_lines)
"""

FILTER_KPI_BAND = "SELECT * FROM consumers WHERE kpi1 BETWEEN 10 AND 50"

FILTER_TIME_WINDOW = f"SELECT {EVENT_COLUMNS} FROM campaign_events WHERE {IN_WINDOW}"

FILTER_DAY_WINDOW = (
    f"SELECT {EVENT_COLUMNS} FROM campaign_events WHERE {ON_WINDOW_DAYS}"
)

SEGMENT_CONSUMERS = f"SELECT consumer_id, kpi1, {SEGMENT_ID}, {SLAB} FROM consumers"

FILTER_NOT_NULL = f"{SEGMENT_CONSUMERS} WHERE slab IS NOT NULL"

ORDER_BY_SEGMENT = (
    f"{SEGMENT_CONSUMERS} ORDER BY segment_id, consumer_id, kpi1 NULLS FIRST"
)

GLOBAL_STATS = f"SELECT {stats('kpi1')} FROM consumers WHERE isfinite(kpi1)"

GROUPED_STATS = f"""
SELECT segment_id, slab, {summary_sql("kpi1")} FROM ({SEGMENT_CONSUMERS}) WHERE isfinite(kpi1) GROUP BY ALL
"""

SEGMENT_COMPARISON = f"""
SELECT segment_id, slab, count(*) AS row_count, {summary_sql(finite_or_null_sql("kpi1"))}
FROM ({SEGMENT_CONSUMERS}) GROUP BY ALL ORDER BY segment_id
"""

SLAB_TABLE_SUMMARY = f"""
SELECT segment_id, kpi_name, {stats(finite_or_null_sql("kpi_value"))}
FROM kpi_slabs LEFT JOIN {SLAB_MEMBERS} USING (segment_id) GROUP BY ALL
"""

EVENT_INDICATORS = f"SELECT {EVENT_COLUMNS}, {_INDICATORS} FROM campaign_events"

PIVOT_EVENT_COUNTS = (
    f"SELECT campaign_name, {stage_counts_sql()} FROM campaign_events GROUP BY ALL"
)

SUM_BY_KEY = PIVOT_EVENT_COUNTS

DISTINCT_EVENTS = (
    "SELECT DISTINCT consumer_id, campaign_name, event_type_id FROM campaign_events"
)

JOIN_AUDIENCE = (
    f"SELECT * FROM ({FILTER_TIME_WINDOW}) JOIN ({AUDIENCE_ROWS}) USING (consumer_id)"
)

JOIN_WHERE = f"""
SELECT e.*, c.kpi1
FROM ({DISTINCT_EVENTS} WHERE {IN_WINDOW}) AS e
JOIN consumers AS c ON e.consumer_id = c.consumer_id AND c.kpi1 BETWEEN 2 AND 52
"""

AUDIENCE_EVENT_DETAIL = f"SELECT *, {_INDICATORS} FROM ({JOIN_AUDIENCE})"
