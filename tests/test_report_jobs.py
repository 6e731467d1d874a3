"""End-to-end tests of the report jobs, from text input to text output."""

from math import nan

import pytest
from pyspark.errors import SparkRuntimeException

from bandfunnel.domain import STANDARD_BAND, STANDARD_WINDOW, WIDE_BAND, Band
from bandfunnel.plans import quarantine, reports, staging
from bandfunnel.sources.archive import read_line_tables
from bandfunnel.sources.exports import OnError
from tests import worked_example as example
from tests.support import (
    assert_same_rows,
    list_data_files,
    read_report_lines,
    write_lines,
)


@pytest.fixture
def kpis(tmp_path):
    return write_lines(tmp_path / "kpis.csv", example.KPI_LINES)


@pytest.fixture
def events(tmp_path):
    return write_lines(tmp_path / "events.csv", example.EVENT_LINES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def _quote_fields(line):
    return ",".join(f'"{field}"' for field in line.split(","))


@pytest.mark.parametrize("spell", [str, _quote_fields], ids=["bare", "quoted"])
def test_each_funnel_kind_matches_worked_example(spark, tmp_path, spell):
    kpis = write_lines(tmp_path / "kpis.csv", map(spell, example.KPI_LINES))
    events = write_lines(tmp_path / "events.csv", map(spell, example.EVENT_LINES))
    reports.write_funnel_by_time(
        spark, STANDARD_BAND, STANDARD_WINDOW, kpis, events, str(tmp_path / "time")
    )
    reports.write_funnel_by_day(
        spark, STANDARD_BAND, STANDARD_WINDOW, kpis, events, str(tmp_path / "day")
    )
    staging.write_staged_reports(
        spark,
        STANDARD_BAND,
        WIDE_BAND,
        STANDARD_WINDOW,
        kpis,
        events,
        str(tmp_path / "all"),
    )

    assert sorted(read_report_lines(tmp_path / "time")) == example.FUNNEL_BY_TIME
    assert sorted(read_report_lines(tmp_path / "day")) == example.FUNNEL_BY_DAY
    assert (
        sorted(read_report_lines(tmp_path / "all" / staging.UNIQUE_FUNNEL))
        == example.UNIQUE_FUNNEL
    )
    assert (
        read_report_lines(tmp_path / "all" / staging.SLAB_SUMMARY)
        == example.SLAB_SUMMARY
    )


def test_unique_funnel_deduplicates_events_but_not_consumers(spark, tmp_path, output):
    kpis = write_lines(tmp_path / "kpis.csv", [*example.KPI_LINES, "c2,50.0,20.0"])
    events = write_lines(tmp_path / "events.csv", example.EVENT_LINES * 3)
    staging.write_staged_reports(
        spark, STANDARD_BAND, WIDE_BAND, STANDARD_WINDOW, kpis, events, str(output)
    )
    assert sorted(read_report_lines(output / staging.UNIQUE_FUNNEL)) == [
        "A,2,2,1,0",
        *example.UNIQUE_FUNNEL[1:],
    ]


@pytest.mark.parametrize(
    ("band", "expected"),
    [
        (STANDARD_BAND, [4, 110, 10, 50, 27.5, 14.790199]),
        (Band(0, 9.5), [1, 9.5, 9.5, 9.5, 9.5, 0]),
        (Band(1000, 2000), [0, 0, None, None, None, None]),
        (Band(50, 10), [0, 0, None, None, None, None]),
        (Band(10, nan), [0, 0, None, None, None, None]),
    ],
)
def test_band_stats_are_six_unlabelled_lines(spark, kpis, output, band, expected):
    reports.write_band_stats(spark, band, kpis, str(output))
    assert [
        None if line == "null" else float(line) for line in read_report_lines(output)
    ] == pytest.approx(expected)


def test_slab_label_uses_band_bounds(spark, kpis, output):
    reports.write_slab_summary(
        spark, Band(60, 1e7), kpis, str(output), single_file=False
    )
    assert (
        "".join(file.read_text() for file in list_data_files(output))
        == "1,60.0 - 10000000.0,1,70.0,70.0,70.0,70.0\n"
    )


def test_empty_slab_writes_one_empty_file(spark, kpis, output):
    reports.write_slab_summary(spark, Band(1000, 2000), kpis, str(output))
    assert read_report_lines(output) == []


def test_malformed_line_fails_job_even_outside_band(spark, tmp_path):
    kpis = write_lines(tmp_path / "kpis.csv", [*example.KPI_LINES, "c8,99,N/A"])
    with pytest.raises(
        SparkRuntimeException, match=r"malformed line \(bad_number\): c8,99,N/A"
    ):
        reports.write_slab_summary(spark, STANDARD_BAND, kpis, str(tmp_path / "strict"))
    reports.write_slab_summary(
        spark, STANDARD_BAND, kpis, str(tmp_path / "lenient"), OnError.DROP
    )
    assert read_report_lines(tmp_path / "lenient") == example.SLAB_SUMMARY


def test_zero_padded_event_code_counts_in_by_day_funnel_but_not_by_time(
    spark, kpis, tmp_path
):
    events = write_lines(tmp_path / "events.csv", ["c2,A,2014-12-05 12:00:00,05"])
    reports.write_funnel_by_time(
        spark, STANDARD_BAND, STANDARD_WINDOW, kpis, events, str(tmp_path / "time")
    )
    reports.write_funnel_by_day(
        spark, STANDARD_BAND, STANDARD_WINDOW, kpis, events, str(tmp_path / "day")
    )
    assert read_report_lines(tmp_path / "time") == ["A,0,0,0,0"]
    assert read_report_lines(tmp_path / "day") == ["A,1,0,0,0"]


def test_all_jobs_raise_if_output_folder_exists(spark, kpis, events, output):
    output.mkdir()
    jobs = {
        reports.write_band_stats: (STANDARD_BAND, kpis),
        reports.write_slab_summary: (STANDARD_BAND, kpis),
        reports.write_funnel_by_time: (STANDARD_BAND, STANDARD_WINDOW, kpis, events),
        reports.write_funnel_by_day: (STANDARD_BAND, STANDARD_WINDOW, kpis, events),
        staging.stage_kpis: (kpis,),
        staging.stage_events: (events,),
        staging.write_staged_slab_summary: (STANDARD_BAND, kpis),
        staging.write_staged_reports: (
            STANDARD_BAND,
            WIDE_BAND,
            STANDARD_WINDOW,
            kpis,
            events,
        ),
    }
    for job, arguments in jobs.items():
        with pytest.raises(FileExistsError):
            job(spark, *arguments, str(output))
    assert not list(output.iterdir())


def test_staged_tables_map_kpi_positions_and_are_queryable_by_name(
    spark, kpis, events, output
):
    staging.stage_exports(spark, kpis, events, str(output), positions=[2, 1, 2])
    assert_same_rows(
        spark.sql("SELECT kpi1, kpi2, kpi3 FROM staged_kpis WHERE consumer_id = 'c1'"),
        [(60, 10, 60)],
    )
    assert_same_rows(
        spark.sql("SELECT count(*), min(event_date) FROM staged_events"),
        [(12, 1417412214000)],
    )


def test_every_line_is_either_accepted_or_quarantined(spark, odd_dir, output):
    tables = read_line_tables(spark, odd_dir)
    quarantine.validate_and_route_lines(spark, tables, str(output))
    accepted = quarantine.read_accepted_lines(spark, str(output))
    rejected = quarantine.read_quarantined_lines(spark, str(output))
    assert not accepted.isEmpty() and not rejected.isEmpty()
    input_lines = [
        (name, *line) for name, lines in tables.items() for line in lines.collect()
    ]
    assert_same_rows(accepted.unionByName(rejected.drop("reason")), input_lines)
