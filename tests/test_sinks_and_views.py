"""Report sinks, SQL views, and checkpoint and temporary file handling."""

from datetime import datetime
from math import inf, nan
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from bandfunnel.audiences.selection import export_audience
from bandfunnel.domain import STANDARD_BAND
from bandfunnel.operators.consumers import get_audience_rows
from bandfunnel.operators.segments import segment_comparison
from bandfunnel.sources import sinks, views
from bandfunnel.sources.files import Location
from bandfunnel.sources.scratch import (
    get_checkpoint_folder,
    checkpoint_to_shared_storage,
    materialize,
    temporary_working_files,
)
from bandfunnel.sources.tables import create_literal_df
from tests.odd_tables import CAMPAIGNS, EDGE_CASE_IDS
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    collect_rows,
)


def test_report_round_trip_is_lossless(spark, tmp_path):
    numbers = [None, nan, inf, -inf, -0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    timestamp = datetime(2015, 3, 8, 2, 30, 0, 1)
    texts = [*EDGE_CASE_IDS, *CAMPAIGNS, "tab\t", "cr\r", "cr\r\nlf", "\0"]
    rows = [(text, number, timestamp) for text in texts for number in numbers]
    report = create_literal_df(
        spark, rows, "text string, number double, moment timestamp_ntz"
    )
    sinks.write_report_parts(report, str(tmp_path / "report"))
    read_back = sinks.read_report(spark, str(tmp_path / "report"), report.schema)
    assert sorted(map(repr, collect_rows(read_back))) == sorted(map(repr, rows))


@pytest.mark.parametrize("max_files", [1, 3, 100])
def test_export_respects_max_files(odd, tmp_path, max_files):
    exported = export_audience(
        odd.consumers.repartition(120), STANDARD_BAND, str(tmp_path / "list"), max_files
    )
    assert min(2, max_files) <= len(list_data_files(tmp_path / "list")) <= max_files
    assert_same_rows(exported, get_audience_rows(odd.consumers, STANDARD_BAND))
    with pytest.raises(FileExistsError):
        export_audience(odd.consumers, STANDARD_BAND, str(tmp_path / "list"))


def test_limit_partitions_never_increases_partition_count(spark):
    df = spark.range(0, 100, 1, 6)
    assert [
        sinks.limit_partitions(df, limit).rdd.getNumPartitions()
        for limit in (2, 9, None)
    ] == [2, 6, 6]
    with pytest.raises(ValueError, match="at least 1"):
        sinks.limit_partitions(df, 0)


@pytest.mark.parametrize(
    "write", [sinks.write_parquet, sinks.write_report, sinks.write_report_parts]
)
def test_writers_do_not_overwrite_existing_folder(spark, tmp_path, write):
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark.range(1), str(tmp_path))


def test_segment_comparison_is_sorted_by_segment_id(odd):
    assert [
        row.segment_id
        for row in segment_comparison(odd.consumers, STANDARD_BAND).collect()
    ] == [0, 1]


def test_bound_parameters_prevent_sql_injection(spark, odd):
    views.register_views(listed=odd.consumers)
    statement = "SELECT DISTINCT consumer_id FROM listed WHERE consumer_id = :text"
    assert_same_rows(views.run_sql(spark, statement, text="house"), [("house",)])
    # A simulated SQL injection attempt.
    assert views.run_sql(spark, statement, text="x' OR '1' = '1").isEmpty()


def test_datetime_parameter_binds_as_timestamp_ntz(spark):
    statement = "SELECT TIMESTAMP_NTZ '2015-03-08 02:30:00' = :skipped"
    assert views.run_sql(spark, statement, skipped=datetime(2015, 3, 8, 2, 30)).first()[
        0
    ]


def test_table_is_cached_until_context_exits(spark, odd):
    with views.cached_table(odd.slabs, "ready") as cached_df:
        assert spark.catalog.isCached("ready")
        assert_same_rows(cached_df, odd.slabs)
    assert not spark.catalog.isCached("ready")


def _make_fake_cluster_session(settings):
    folders = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_shared_checkpoint_folder_without_local_fallback():
    assert (
        get_checkpoint_folder(
            _make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(_make_fake_cluster_session({}))


def test_temporary_subfolder_is_removed_on_error_and_siblings_are_preserved(
    spark, tmp_path
):
    (tmp_path / "kept.txt").touch()
    with pytest.raises(SimulatedCrash), Location(
        spark, str(tmp_path)
    ).temporary_subfolder("work") as folder:
        (folder / "note.txt").publish_text("half done")
        raise SimulatedCrash
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


@pytest.mark.parametrize(
    "odd_id",
    ["a\rb", "a\r\nb", "\r", "\ufeffC1", "\ufeff", "\ufeffa,b", '\ufeff"', "#x", ""],
)
def test_export_preserves_edge_case_id_in_first_row(spark, tmp_path, odd_id):
    rows = [(odd_id, 20.0), ("C1", 30.0), (odd_id, 40.0)]
    consumers = create_literal_df(
        spark, rows, "consumer_id string, kpi1 double"
    ).coalesce(1)
    assert (
        collect_rows(
            export_audience(consumers, STANDARD_BAND, f"{tmp_path}/audience", None)
        )
        == rows
    )


def test_temporary_working_files_removes_only_files_created_in_context(spark):
    existing_df = materialize(spark.range(3))
    with temporary_working_files(spark):
        folder = Location(spark, get_checkpoint_folder(spark))
        assert (
            materialize(checkpoint_to_shared_storage(existing_df)).count() == 3
            and len(folder.names()) == 2
        )
    assert (
        not folder.exists() and checkpoint_to_shared_storage(existing_df).count() == 3
    )
