"""DuckDB SQL reference implementations of this package's queries."""

from bandfunnel.functions.sql import (
    KPI_COLUMNS,
    WIDE_FIELDS,
    finite_or_null_sql,
    number,
    place,
    stats,
    summary_sql,
)
from bandfunnel.operators.sql import FINITE_KPI_VALUES, LATEST_UPDATES

KPI_PROFILE = f"""
WITH fields AS (
    SELECT (generate_subscripts(f, 1) - 1)::INTEGER AS field_position, unnest(f) AS field
    FROM (SELECT {WIDE_FIELDS} AS f FROM wide_kpi_lines)
),
numbers AS (SELECT field_position, {number("field")} AS parsed, {finite_or_null_sql("parsed")} AS kpi FROM fields)
SELECT field_position, count(*) AS field_count, count(*) - count(kpi) AS unusable_count, {stats("kpi")}
FROM numbers WHERE field_position >= 1 GROUP BY ALL
"""

KPI_HISTOGRAM = f"""
WITH slabs AS (SELECT kpi_name, unnest(range(-1, 21))::INTEGER AS slab_no FROM (VALUES ('kpi1'), ('kpi2')) k(kpi_name)),
counts AS (
    SELECT s.kpi_name, slab_no, count(kpi_value) AS kpi_count
    FROM slabs AS s LEFT JOIN {FINITE_KPI_VALUES} AS v ON v.kpi_name = s.kpi_name
     AND (slab_no = -1 OR kpi_value >= 10 * slab_no) AND (slab_no = 20 OR kpi_value < 10 * (slab_no + 1))
    GROUP BY ALL
)
SELECT *, (sum(kpi_count) OVER (PARTITION BY kpi_name ORDER BY slab_no))::BIGINT AS running_count,
       running_count / nullif(sum(kpi_count) OVER (PARTITION BY kpi_name), 0) AS running_share
FROM counts
"""

KPI_DECILE_SLABS = f"""
WITH ranked AS (
    SELECT kpi_name, kpi_value, rank() OVER (PARTITION BY kpi_name ORDER BY kpi_value) - 1 AS smaller,
           count(*) OVER (PARTITION BY kpi_name) AS n
    FROM {FINITE_KPI_VALUES}
)
SELECT kpi_name, (10 * smaller // n + 1)::INTEGER AS decile, {summary_sql("kpi_value")} FROM ranked GROUP BY ALL
"""

KPI_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS kpi_a, '{b}' AS kpi_b, count(*) AS row_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM consumers WHERE isfinite({a}) AND isfinite({b})
    """ for a in KPI_COLUMNS.split(", ") for b in KPI_COLUMNS.split(", ") if a < b)

KPI_BAND_CROSSTAB = f"""
SELECT {place("kpi1")} AS kpi1_place, {place("kpi2")} AS kpi2_place,
       count(*) AS row_count, count(DISTINCT consumer_id) AS consumer_count
FROM consumers GROUP BY ALL
"""

KPI_DRIFT = f"""
WITH snapshot AS (SELECT consumer_id, kpi_name, max(kpi_value) AS kpi_value FROM {FINITE_KPI_VALUES} GROUP BY ALL),
sides AS (
    SELECT kpi_name, kpi_value, 0 AS side FROM snapshot
    UNION ALL SELECT kpi_name, kpi_value, 1 FROM snapshot ANTI JOIN kpi_updates USING (consumer_id)
    UNION ALL SELECT kpi_name, kpi_value, 1 FROM {LATEST_UPDATES} UNPIVOT (kpi_value FOR kpi_name IN ({KPI_COLUMNS}))
    WHERE NOT is_closed AND isfinite(kpi_value)
),
shares AS (
    SELECT *, sum(1 - side) OVER up_to / nullif(sum(1 - side) OVER whole, 0) AS share_before,
           sum(side) OVER up_to / nullif(sum(side) OVER whole, 0) AS share_after
    FROM sides WINDOW whole AS (PARTITION BY kpi_name), up_to AS (PARTITION BY kpi_name ORDER BY kpi_value)
)
SELECT kpi_name, count(*) FILTER (side = 0) AS count_before, count(*) FILTER (side = 1) AS count_after,
       max(abs(share_before - share_after)) AS ks_distance
FROM shares GROUP BY ALL
"""
