"""Physical plan properties that the reports need in order to scale."""

import re

import pytest

from bandfunnel.catalog import standard_queries
from bandfunnel.domain import BY_TIME, STANDARD_BAND, STANDARD_WINDOW, Band, Funnel
from bandfunnel.operators.filters import filter_epoch_window, filter_time_window
from bandfunnel.operators.funnel import compute_campaign_funnel
from bandfunnel.operators.segments import slab_summary
from bandfunnel.plans.queries import stage_events_to_parquet
from bandfunnel.plans.requests import request_funnels
from bandfunnel.sources.exports import EVENT_EXPORT, parse_lines
from tests.support import LARGE_DATA_CONFIG, get_physical_plan, create_session

REPORT_PACKAGES = (
    "operators",
    "functions",
    "kpis",
    "audits",
    "funnels",
    "experiments",
    "audiences",
)
REPORTS = {
    name: query
    for name, query in standard_queries().items()
    if query.__module__.split(".")[1] in REPORT_PACKAGES
}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(spark, odd_dir, name):
    plan = get_physical_plan(
        REPORTS[name](create_session(spark, LARGE_DATA_CONFIG), odd_dir)
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_band_filter_is_pushed_down_to_single_column_scan(odd):
    plan = get_physical_plan(slab_summary(odd.consumers, STANDARD_BAND))
    assert "GreaterThanOrEqual(kpi1,10.0), LessThanOrEqual(kpi1,50.0)" in plan
    assert "ReadSchema: struct<kpi1:double>" in plan


def test_time_window_filter_is_pushed_down_to_staged_events_scan(spark, odd_dir):
    plan = get_physical_plan(
        filter_epoch_window(stage_events_to_parquet(spark, odd_dir), STANDARD_WINDOW)
    )
    assert "GreaterThanOrEqual(event_date,1417412215000)" in plan


def test_funnel_prunes_unused_columns(odd):
    plan = get_physical_plan(
        compute_campaign_funnel(
            odd.events, odd.consumers, Funnel(BY_TIME, STANDARD_BAND, STANDARD_WINDOW)
        )
    )
    assert (
        "ReadSchema: struct<consumer_id:string,kpi2:double>" in plan
        and "received_ts" not in plan
    )


def test_batched_requests_share_one_scan_per_table(odd):
    funnels = {i: Funnel(BY_TIME, Band(0, i), STANDARD_WINDOW) for i in range(20)}
    assert (
        get_physical_plan(request_funnels(odd.events, odd.consumers, funnels)).count(
            "FileScan"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["last_touch_attribution", "funnel_as_of_kpi", "contact_cap_breaches"]
)
def test_hot_key_handling_adds_no_event_scan_beyond_sampling(spark, odd_dir, name):
    result = REPORTS[name](create_session(spark, LARGE_DATA_CONFIG), odd_dir)
    result.collect()
    plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert (
        "_slice" in plan
        and len(re.findall(r"FileScan parquet \[[^\]]*campaign_name", plan)) == 1
    )


def test_lines_are_split_once_regardless_of_filters(odd):
    events = filter_time_window(
        parse_lines(odd.read("event_lines"), EVENT_EXPORT), STANDARD_WINDOW
    )
    assert get_physical_plan(events.where("event_type_id = 5")).count("split(") == 1
