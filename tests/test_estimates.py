"""Tests for sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from bandfunnel.domain import KPI_NAMES
from bandfunnel.functions.sql import IN_WINDOW, stage_counts_sql
from bandfunnel.kpis.queries import approx_kpi_quantiles
from bandfunnel.reach import queries
from tests import odd_tables
from tests.odd_tables import END, START
from tests.support import collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables with enough consumers to force sketches into estimation mode. The empty ID is a hot key."""
    events = [
        (f"c{i}", campaign, START + timedelta(days=i % 9), 5, END)
        for campaign, id_range in {
            "A": range(60_000),
            "B": range(45_000, 90_000),
            "C": range(30),
        }.items()
        for i in id_range
    ]
    events += [("", None, START, 5, END)] * 140 + [("c1", "A", END, 5, END)] * 60
    tables = {
        "consumers": [
            (f"c{i}", 20.0, i**0.5, -i, i % 7, None, 0.0) for i in range(90_000)
        ],
        "campaign_events": events,
        "report_requests": [(1, None, None, None, START, END)],
    }
    return odd_tables.write(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["odd_dir", "sample_dir", "crowded_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _assert_close_counts(estimates_df, exact_rows, num_key_columns):
    estimates_by_key = {
        row[:num_key_columns]: row[num_key_columns:]
        for row in collect_rows(estimates_df)
    }
    assert estimates_by_key.keys() == {row[:num_key_columns] for row in exact_rows}
    for row in exact_rows:
        for estimate, count in zip(
            estimates_by_key[row[:num_key_columns]], row[num_key_columns:], strict=True
        ):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_unique_funnel(spark, folder):
    exact_sql = f"""
    SELECT campaign_name, {stage_counts_sql("DISTINCT consumer_id")} FROM campaign_events
    WHERE {IN_WINDOW} AND consumer_id IN (SELECT consumer_id FROM consumers WHERE kpi1 BETWEEN 2 AND 52) GROUP BY ALL
    """
    _assert_close_counts(
        queries.approx_unique_funnel(spark, folder),
        fetch_sql_rows(folder, exact_sql),
        1,
    )


def test_reach_by_window(spark, folder):
    exact_sql = """
    SELECT request_id, campaign_name, count(DISTINCT consumer_id)
    FROM report_requests JOIN campaign_events ON event_ts::DATE BETWEEN start_ts::DATE AND end_ts::DATE
    WHERE event_type_id = 5 GROUP BY ALL
    """
    _assert_close_counts(
        queries.approx_reach_by_window(spark, folder),
        fetch_sql_rows(folder, exact_sql),
        2,
    )


def test_campaign_overlap(spark, folder):
    contacts_sql = """
    SELECT campaign_name, list(consumer_id) FROM campaign_events
    WHERE event_type_id = 5 AND campaign_name IS NOT NULL GROUP BY ALL
    """
    contacts = dict(fetch_sql_rows(folder, contacts_sql))
    top_campaigns = sorted(contacts, key=lambda name: (-len(contacts[name]), name))[:30]

    pairs = collect_rows(queries.approx_campaign_overlap(spark, folder))
    assert sorted(pair[:2] for pair in pairs) == list(
        combinations(sorted(top_campaigns), 2)
    )
    for name_a, name_b, union, intersection in pairs:
        a = set(contacts[name_a])
        b = set(contacts[name_b])
        tolerance = max(0.05 * len(a | b), 2)
        assert (
            abs(union - len(a | b)) <= tolerance
            and abs(intersection - len(a & b)) <= tolerance
            and 0 <= intersection <= union
        )


def test_heavy_consumers(spark, folder):
    counts = Counter(
        dict(
            fetch_sql_rows(
                folder, "SELECT consumer_id, count(*) FROM campaign_events GROUP BY ALL"
            )
        )
    )
    total = counts.total()
    heavy_hitters = collect_rows(queries.approx_heavy_consumers(spark, folder))
    assert {
        consumer for consumer, count in counts.items() if count >= total / 1000
    } <= {row[0] for row in heavy_hitters}
    for consumer, estimate, total_events in heavy_hitters:
        assert total_events == total and counts[consumer] >= total / 2000
        assert 0 <= estimate - counts[consumer] <= total / 2000


def test_kpi_quantiles(spark, folder):
    quantiles = sorted(collect_rows(approx_kpi_quantiles(spark, folder)))
    assert len(quantiles) == 42
    for kpi in KPI_NAMES:
        values = sorted(
            value
            for (value,) in fetch_sql_rows(
                folder, f"SELECT {kpi} FROM consumers WHERE isfinite({kpi})"
            )
        )
        percentiles, counts, estimates = zip(
            *(row[1:] for row in quantiles if row[0] == kpi), strict=True
        )
        assert set(counts) == {len(values)} and set(estimates) <= set(values or [None])
        if values:
            assert list(estimates) == sorted(estimates)
            tolerance = len(values) / 1000 + 1
            for percentile, estimate in zip(percentiles, estimates, strict=True):
                rank = percentile * len(values) / 100
                assert (
                    bisect_left(values, estimate) - tolerance
                    <= rank
                    <= bisect_right(values, estimate) + tolerance
                )
