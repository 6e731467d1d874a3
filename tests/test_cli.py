"""Tests for the CLI, run in-process with the shared test SparkSession."""

import re
import shlex
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from bandfunnel.catalog import standard_queries
from bandfunnel.cli import main
from bandfunnel.commands import COMMANDS
from bandfunnel.experiments.sql import CAMPAIGN_LIFT
from bandfunnel.incremental import sql
from bandfunnel.incremental.consumers import ConsumerStore
from bandfunnel.incremental.events import DailyFunnelStore, EventStore
from bandfunnel.streaming.funnels import HourlyFunnel
from bandfunnel.streaming.sql import STREAM_HOURLY_FUNNEL
from tests import worked_example as example
from tests.support import assert_matches_sql, read_report_lines, write_lines

WINDOW_ARGS = "--window '2014-12-01 05:36:55' '2014-12-15 05:36:55'"

pytestmark = pytest.mark.usefixtures("spark")


def _run_cli(command):
    main(shlex.split(command))


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        _run_cli(f"{command} --help")
    assert f"usage: bandfunnel {command}" in capsys.readouterr().out


def test_every_query_is_listed(capsys):
    _run_cli("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        standard_queries()
    )


def test_every_query_and_command_is_documented():
    repo_root = Path(__file__).parents[1]
    assert re.findall(
        r"^- `(\w+)`", (repo_root / "QUERIES.md").read_text(), re.MULTILINE
    ) == list(standard_queries())
    assert all(
        f"`{command}`" in (repo_root / "README.md").read_text() for command in COMMANDS
    )


@pytest.mark.parametrize(
    "command",
    [
        "band-stats --kpis k --output o",
        "funnel-by-day --band 1 2 --window 2014-12-01T00:00Z 2014-12-02 --kpis k --events e --output o",
        "query no_such_query --tables t",
        "--conf no_value list",
    ],
)
def test_invalid_arguments_exit_with_usage_error(command):
    with pytest.raises(SystemExit, match="2"):
        _run_cli(command)


def test_report_jobs(tmp_path):
    kpis_path = write_lines(tmp_path / "kpis.csv", [*example.KPI_LINES, "id,kpi1,kpi2"])
    input_args = f"--kpis {kpis_path} --events {write_lines(tmp_path / 'events.csv', example.EVENT_LINES)} --on-error drop"
    _run_cli(
        f"band-stats --band 0 50 --kpis {kpis_path} --on-error drop --output {tmp_path}/stats"
    )
    _run_cli(
        f"staged-reports --slab-band 10 50 --band 2 52 {WINDOW_ARGS} {input_args} --output {tmp_path}/staged"
    )
    assert read_report_lines(tmp_path / "stats")[:2] == ["5", "119.5"]
    assert (
        sorted(read_report_lines(tmp_path / "staged/unique_funnel"))
        == example.UNIQUE_FUNNEL
    )


def test_reports_and_sql_run_on_staged_tables_without_source_exports(tmp_path):
    kpis_path = tmp_path / "kpis.csv"
    events_path = tmp_path / "events.csv"
    _run_cli(
        f"stage-kpis --kpis {write_lines(kpis_path, example.KPI_LINES)} --output {tmp_path}/k"
    )
    _run_cli(
        f"stage-events --events {write_lines(events_path, example.EVENT_LINES)} --output {tmp_path}/e"
    )
    kpis_path.unlink()
    events_path.unlink()

    report_command = f"report-staged {WINDOW_ARGS} --staged-kpis {tmp_path}/k --staged-events {tmp_path}/e"
    _run_cli(f"{report_command} --band 2 52 --output {tmp_path}/wide")
    _run_cli(f"{report_command} --band 10 50 --output {tmp_path}/narrow")
    assert (
        sorted(read_report_lines(tmp_path / "wide/unique_funnel"))
        == example.UNIQUE_FUNNEL
    )
    assert read_report_lines(tmp_path / "narrow/slab_summary") == example.SLAB_SUMMARY
    with pytest.raises(FileExistsError):
        _run_cli(f"{report_command} --band 2 52 --output {tmp_path}/wide")

    codes_path = write_lines(
        tmp_path / "codes.csv",
        ["c1,4294967301", "c2,05", "c3,5.0", "c4,9223372036854775808"],
    )
    query = "SELECT id, code, kpi1 FROM codes JOIN k ON id = consumer_id ORDER BY code"
    sql_command = f"sql '{query}' --text codes {codes_path} 'id string, code bigint' --staged k {tmp_path}/k --format text"
    _run_cli(f"{sql_command} --on-error drop --output {tmp_path}/joined")
    assert read_report_lines(tmp_path / "joined") == ["c2,5,50.0", "c1,4294967301,10.0"]
    with pytest.raises(SparkRuntimeException, match="bad_code"):
        _run_cli(f"{sql_command} --output {tmp_path}/strict")


def test_query_result_is_written_as_parquet(spark, odd_dir, tmp_path):
    _run_cli(f"query campaign_lift --tables {odd_dir} --output {tmp_path}/lift")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/lift"), odd_dir, CAMPAIGN_LIFT)


def test_sql_accepts_named_parameters(odd_dir, capsys):
    _run_cli(
        f"""sql 'SELECT DISTINCT upper(consumer_id) FROM consumers WHERE consumer_id = :id' --tables {odd_dir}
             --parameters '{{"id": "house"}}'"""
    )
    assert "HOUSE" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "store", "expected"),
    [
        ("merge-events", "campaign_events", EventStore, sql.EVENT_STORE_MERGE),
        (
            "merge-updates --consumers {}",
            "kpi_updates",
            ConsumerStore,
            sql.UPSERT_CONSUMER_KPIS,
        ),
        (
            "refresh-funnel --band 10 50 --consumers {}",
            "campaign_events",
            DailyFunnelStore,
            sql.INCREMENTAL_FUNNEL_REFRESH,
        ),
    ],
    ids=["events", "updates", "funnel"],
)
def test_merge_is_idempotent_across_equivalent_load_paths(
    spark, odd, tmp_path, command, table, store, expected
):
    for data_dir in (odd.folder, f"{odd.folder}/."):
        _run_cli(
            f"{command.format(odd.path('consumers'))} --store {tmp_path} --load {data_dir}/{table}.parquet"
        )
    assert_matches_sql(store(spark, str(tmp_path)).read(), odd.folder, expected)


def test_purge_prints_directories_still_containing_deleted_events(
    spark, odd, tmp_path, capsys
):
    _run_cli(f"merge-events --store {tmp_path} --load {odd.path('campaign_events')}")
    _run_cli(f"compact-events --store {tmp_path}")
    assert capsys.readouterr().out.split() == []
    _run_cli(
        f"purge-events --store {tmp_path} --updates {odd.path('kpi_updates')} --first-day 2014-11-10"
    )
    assert capsys.readouterr().out.startswith(f"{tmp_path}/data/write_id=")
    assert_matches_sql(
        EventStore(spark, str(tmp_path)).read().drop("event_day"),
        odd.folder,
        sql.PURGE_EVENT_STORE,
    )


def test_stream_can_stop_after_processing_available_files(spark, odd_dir, tmp_path):
    _run_cli(
        f"stream hourly-funnel --inbox {odd_dir}/campaign_events* --store {tmp_path} --no-keep-running"
    )
    assert_matches_sql(
        HourlyFunnel(spark, str(tmp_path)).read(), odd_dir, STREAM_HOURLY_FUNNEL
    )
