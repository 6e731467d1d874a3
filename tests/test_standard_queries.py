"""Tests that each standard query matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bandfunnel.catalog import get_reference_sql, standard_queries
from tests.support import LARGE_DATA_CONFIG, assert_matches_sql, create_session

QUERIES = {
    name: query
    for name, query in standard_queries().items()
    if get_reference_sql(query)
}

# Packages whose query plans change when keys are skewed or tables are too large to broadcast.
SIZE_AWARE_PACKAGES = (
    "operators",
    "audits",
    "funnels",
    "experiments",
    "audiences",
    "reach",
    "incremental",
    "streaming",
)

# Case name -> (data directory fixture name, session config).
CASES = {
    "sample": ("sample_dir", {}),
    "odd": ("odd_dir", {}),
    "odd_as_if_large": ("odd_dir", LARGE_DATA_CONFIG),
    "empty": ("empty_dir", {}),
}


def _is_case_applicable(case, query_name):
    return (
        case != "odd_as_if_large"
        or QUERIES[query_name].__module__.split(".")[1] in SIZE_AWARE_PACKAGES
    )


def _assert_query_matches_sql(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because such small tables leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for params in selected_params:
        fixture_name, config = CASES[params["case"]]
        futures[params["case"], params["name"]] = pool.submit(
            _assert_query_matches_sql,
            create_session(spark, config),
            QUERIES[params["name"]],
            request.getfixturevalue(fixture_name),
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("case", "name"),
    [
        (case, name)
        for case in CASES
        for name in QUERIES
        if _is_case_applicable(case, name)
    ],
)
def test_query_matches_reference_sql(comparisons, case, name):
    comparisons[case, name].result()
