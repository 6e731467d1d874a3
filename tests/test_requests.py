"""Running and resuming a batch of funnel requests."""

import pytest

from bandfunnel.domain import FUNNEL_KINDS, STANDARD_BAND, STANDARD_WINDOW, Funnel
from bandfunnel.operators.funnel import compute_campaign_funnel
from bandfunnel.plans import requests
from bandfunnel.sources.tables import SCHEMAS, create_literal_df
from tests.odd_tables import END, START
from tests.support import SimulatedCrash, assert_same_rows

REQUESTS = [
    (0, "by_time", 10.0, 50.0, START, END),
    (1, "by_day", 10.0, 50.0, START, END),
    (2, "unique", 10.0, 50.0, START, END),
    (3, "unique", 50.0, 10.0, START, END),
    (4, "weekly", 10.0, 50.0, START, END),
    (5, "by_day", 10.0, None, START, END),
]


def _stat_report_files(folder):
    return {
        path.parent.name: path.stat() for path in folder.glob("reports/*/report.csv")
    }


def test_interrupted_batch_resumes_without_rewriting_completed_reports(
    spark, odd, tmp_path, monkeypatch
):
    requests_df = create_literal_df(spark, REQUESTS, SCHEMAS["report_requests"])
    original_request_funnels = requests.request_funnels
    passes = []

    def fail_on_second_pass(events, consumers, funnels):
        passes.append(list(funnels))
        if len(passes) == 2:
            raise SimulatedCrash
        return original_request_funnels(events, consumers, funnels)

    monkeypatch.setattr(requests, "request_funnels", fail_on_second_pass)
    with pytest.raises(SimulatedCrash):
        requests.run_requests(
            requests_df, odd.events, odd.consumers, str(tmp_path), requests_per_pass=2
        )
    initial_stats = _stat_report_files(tmp_path)
    requests.run_requests(
        requests_df, odd.events, odd.consumers, str(tmp_path), requests_per_pass=2
    )
    final_stats = _stat_report_files(tmp_path)

    assert passes == [[0, 1], [2, 3], [2, 3]]
    assert len(initial_stats) == 2 and all(
        final_stats[name].st_mtime_ns == stat.st_mtime_ns
        for name, stat in initial_stats.items()
    )
    assert len(final_stats) == 4 and final_stats["request_id=3"].st_size == 0
    assert_same_rows(
        requests.read_rejected_requests(spark, str(tmp_path)),
        [(4, "unknown_funnel_kind"), (5, "missing_band_max")],
    )
    expected_rows = [
        (request_id, *row)
        for request_id, kind in enumerate(FUNNEL_KINDS.values())
        for row in compute_campaign_funnel(
            odd.events, odd.consumers, Funnel(kind, STANDARD_BAND, STANDARD_WINDOW)
        ).collect()
    ]
    assert_same_rows(requests.read_request_reports(spark, str(tmp_path)), expected_rows)
