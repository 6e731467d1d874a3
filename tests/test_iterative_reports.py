"""Compare the iterative reports with plain Python reference implementations."""

import numpy as np

from bandfunnel.domain import KPI_NAMES
from bandfunnel.functions.sql import IN_WINDOW
from bandfunnel.kpis.queries import trimmed_kpi_band
from bandfunnel.reach.queries import widest_reach_campaigns
from bandfunnel.sources.sql import AUDIENCE_ROWS
from tests.support import assert_same_rows, fetch_sql_rows


def _compute_trimmed_stats(values):
    inliers, passes = np.array(values).ravel(), 0
    while (
        passes < 10
        and (outliers := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers, passes = inliers[~outliers], passes + 1
    return (
        passes,
        len(values) - len(inliers),
        len(inliers),
        inliers.sum(),
        inliers.min(),
        inliers.max(),
        inliers.mean(),
        inliers.std(),
    )


def test_trimmed_kpi_band_matches_iterative_sigma_clipping(spark, data_dir):
    values = {
        kpi: fetch_sql_rows(
            data_dir, f"SELECT {kpi} FROM consumers WHERE isfinite({kpi})"
        )
        for kpi in KPI_NAMES
    }
    assert_same_rows(
        trimmed_kpi_band(spark, data_dir),
        [(kpi, *_compute_trimmed_stats(values[kpi])) for kpi in KPI_NAMES],
    )


def test_widest_reach_matches_greedy_maximum_coverage(spark, data_dir):
    reach_sql = f"""
    SELECT campaign_name, list(consumer_id) FROM campaign_events SEMI JOIN ({AUDIENCE_ROWS}) USING (consumer_id)
    WHERE event_type_id = 5 AND campaign_name IS NOT NULL AND {IN_WINDOW} GROUP BY ALL
    """
    audiences = {
        name: set(consumers) for name, consumers in fetch_sql_rows(data_dir, reach_sql)
    }
    expected, reached = [], set()
    while len(expected) < 10:
        name = min(audiences, key=lambda name: (-len(audiences[name] - reached), name))
        if not (newly_reached := audiences[name] - reached):
            break
        reached |= newly_reached
        expected.append((len(expected) + 1, name, len(newly_reached), len(reached)))
    assert_same_rows(widest_reach_campaigns(spark, data_dir), expected)


def test_empty_tables(spark, empty_dir):
    assert_same_rows(
        trimmed_kpi_band(spark, empty_dir),
        [(kpi, 0, 0, 0, 0.0, *[None] * 4) for kpi in KPI_NAMES],
    )
    assert widest_reach_campaigns(spark, empty_dir).isEmpty()
