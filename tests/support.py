"""Test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from bandfunnel.settings import HOT_KEY_ROWS, MAX_BROADCAST_ROWS
from bandfunnel.sources.files import Location
from bandfunnel.sources.tables import SCHEMAS

# Config overrides that force small tables through the large-data code paths.
LARGE_DATA_CONFIG = {
    HOT_KEY_ROWS.name: "12",
    MAX_BROADCAST_ROWS.name: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect the rows of a DataFrame or iterable as tuples."""
    if isinstance(result, DataFrame):
        return list(
            zip(
                *(column.to_pylist() for column in result.toArrow().columns),
                strict=True,
            )
        )
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (True, 0) if math.isnan(value) else (False, value)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats, [value is None for value in row]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two results are equal as multisets, tolerating float differences caused by summation order."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row!r:.400} != {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        spark_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def create_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Create a session with isolated temp views and the given config overrides."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def count_shuffled_and_written_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run the action and return the number of rows shuffled and the number written to files."""
    stages = _run_and_get_stages(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows scanned. A row that is read twice counts twice."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def count_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return its total shuffle write size in bytes."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def get_max_task_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the maximum rows read per task in stages that sort, aggregate or join in memory."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    row_counts = []
    for stage in _run_and_get_stages(spark, action):
        if stage.peakExecutionMemory():
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            for metrics in (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            ):
                row_counts.append(
                    metrics.inputMetrics().recordsRead()
                    + metrics.shuffleReadMetrics().recordsRead()
                )
    return max(row_counts)


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early, so some may be missing.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def fail_before_publishing(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make stored tables fail after writing a load's rows but before committing them."""

    def publish_text(location: Location, text: str) -> None:
        raise SimulatedCrash(location.path)

    monkeypatch.setattr(Location, "publish_text", publish_text)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def list_data_files(output_dir: Path) -> list[Path]:
    """List the files in an output directory, excluding marker and checksum files."""
    return sorted(
        path for path in output_dir.iterdir() if not path.name.startswith(("_", "."))
    )


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a report, which must consist of a single data file."""
    (file,) = list_data_files(report_dir)
    return file.read_text().splitlines()
