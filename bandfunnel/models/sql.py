"""Reference DuckDB SQL for the queries in this package that do not depend on a trained model."""

from bandfunnel.functions.sql import IN_WINDOW, IS_STAGE
from bandfunnel.operators.sql import FINITE_KPI_VALUES

# The scaled KPI vector of each consumer who has all six KPIs.
SCALED_POINTS = f"""(
WITH logs AS (
    SELECT consumer_id, kpi_name, sign(max(kpi_value)) * ln(1 + abs(max(kpi_value))) AS x
    FROM {FINITE_KPI_VALUES} GROUP BY consumer_id, kpi_name QUALIFY count(*) OVER (PARTITION BY consumer_id) = 6
),
scales AS (
    SELECT kpi_name, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) = max(x) AS is_constant FROM logs GROUP BY ALL
)
SELECT consumer_id, list(CASE WHEN is_constant THEN 0 ELSE (x - mean) / deviation END ORDER BY kpi_name) AS point
FROM logs JOIN scales USING (kpi_name) GROUP BY ALL
)"""

LOOKALIKE_AUDIENCE = f"""
WITH points AS {SCALED_POINTS},
converters AS (
    SELECT * FROM points
    WHERE consumer_id IN (SELECT consumer_id FROM campaign_events WHERE event_type_id = 15 AND {IN_WINDOW})
),
candidates AS (
    SELECT * FROM points WHERE consumer_id NOT IN (SELECT consumer_id FROM campaign_events WHERE {IS_STAGE})
),
nearest AS (
    SELECT consumer_id, (
        SELECT min({{'distance': list_distance(converters.point, point), 'id': consumer_id}}, 3) FROM candidates
    ) AS best
    FROM converters
)
SELECT consumer_id, generate_subscripts(best, 1)::INTEGER AS place, unnest(best).id AS lookalike_id,
       unnest(best).distance AS distance
FROM nearest
"""
