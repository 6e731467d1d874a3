"""DuckDB SQL that defines the expected results of this package's queries."""

from bandfunnel.functions.sql import IN_WINDOW


def _build_overlap_ctes(condition: str) -> str:
    return f"""
    audiences AS (
        SELECT campaign_name, consumer_id, count(*) OVER (PARTITION BY campaign_name) AS size
        FROM (SELECT DISTINCT campaign_name, consumer_id FROM campaign_events
              WHERE event_type_id = 5 AND campaign_name IS NOT NULL AND {condition})
    ),
    pairs AS (
        SELECT a.campaign_name AS campaign_a, b.campaign_name AS campaign_b, a.size AS size_a, b.size AS size_b,
               count(*) AS shared_count
        FROM audiences AS a JOIN audiences AS b USING (consumer_id) GROUP BY ALL
    )
    """


CAMPAIGN_OVERLAP = f"""
WITH {_build_overlap_ctes(IN_WINDOW)}
SELECT *, shared_count / (size_a + size_b - shared_count) AS jaccard FROM pairs WHERE campaign_a < campaign_b
"""

CAMPAIGN_OVERLAP_GROUPS = f"""
WITH RECURSIVE {_build_overlap_ctes("true")},
links AS (SELECT campaign_a, campaign_b FROM pairs WHERE 10 * shared_count >= size_a + size_b - shared_count),
chained AS (
    SELECT * FROM links
    UNION
    SELECT c.campaign_a, l.campaign_b FROM chained AS c JOIN links AS l ON l.campaign_a = c.campaign_b
)
SELECT campaign_a AS campaign_name, min(campaign_b) AS group_name, count(*) AS group_size FROM chained GROUP BY ALL
"""
