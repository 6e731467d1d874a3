"""Tests for parsing export lines. All lines are synthetic, and many are deliberately malformed."""

import csv
from datetime import datetime
from itertools import product
from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import transform
from pyspark.sql.types import BinaryType

from bandfunnel.functions.parsing import (
    cast_value,
    parse_code,
    parse_event_time,
    parse_number,
)
from bandfunnel.functions.text import split_quoted_fields, unquote
from bandfunnel.sources import exports
from bandfunnel.sources.archive import archive_export
from bandfunnel.sources.exports import EVENT_EXPORT, KPI_EXPORT, Dialect, OnError
from bandfunnel.sources.tables import TableCatalog, create_literal_df
from tests.support import assert_same_rows, collect_rows, create_session, write_lines


def _create_lines_df(spark, *lines):
    return create_literal_df(spark, [(line,) for line in lines], "line_text string")


@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            parse_number,
            {
                "50.2": 50.2,
                " 7 ": 7.0,
                "+.5e2": 50.0,
                "1.": 1.0,
                "1e400": inf,
                "-INFINITY": -inf,
                "nAn": nan,
            },
            [
                "",
                " ",
                "12.5d",
                "0x10",
                "1_0",
                "12,5",
                "-nan",
                "\t1",
                ".",
                "1e",
                "N/A",
                "١٢",
            ],
        ),
        (
            parse_code,
            {
                "5": 5,
                "05": 5,
                " +15 ": 15,
                "-2147483648": -(2**31),
                "000000000000030": 30,
            },
            ["", "5.0", "1e1", "2147483648", "- 5", "five"],
        ),
        (
            parse_event_time,
            {
                "2014-12-5 1:2:3": datetime(2014, 12, 5, 1, 2, 3),
                "2015-03-08 02:30:00": datetime(2015, 3, 8, 2, 30),
                "0001-01-01 00:00:00": datetime.min,
            },
            [
                "",
                "2014",
                "2014-12-05",
                "2014-02-30 00:00:00",
                "2014-12-05 24:00:00",
                "2014-12-05T10:00:00",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, parse, valid, invalid):
    parsed_df = _create_lines_df(spark, *valid, *invalid).withColumn(
        "value", parse("line_text")
    )
    assert_same_rows(parsed_df, (valid | dict.fromkeys(invalid)).items())


def test_csv_splitting_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_strict_csv(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a ,"', repeat=length)
    ]
    split_df = _create_lines_df(spark, *lines).withColumn(
        "fields", transform(split_quoted_fields("line_text"), unquote)
    )
    assert dict(split_df.collect()) == {line: parse_strict_csv(line) for line in lines}


def test_dialects_differ_on_quoted_commas_and_unescaped_quotes(spark):
    lines_df = _create_lines_df(spark, '"c,8",1,2', 'c"9,1,2,extra', ",1,2")
    csv_df, plain_df = (
        exports.parse_lines(lines_df, KPI_EXPORT, dialect)
        for dialect in (Dialect.CSV, Dialect.PLAIN)
    )
    assert_same_rows(csv_df, [("c,8", 1.0, 2.0), ('c"9', 1.0, 2.0), ("", 1.0, 2.0)])
    assert_same_rows(plain_df, [("c", 8.0, 1.0), ("c9", 1.0, 2.0), ("", 1.0, 2.0)])


def test_validation_reports_first_error_per_line(spark):
    expected_reasons = {
        '"c1,A,x,y': "bad_quoting",
        "": "short",
        "c1,A,x": "short",
        "c1,A,x,y": "bad_time",
        "c1,A,2014-12-05 10:00:00,y": "bad_code",
        "c1,A,2014-12-05 10:00:00,5,y": None,
    }
    validated_df = exports.validate_lines(
        _create_lines_df(spark, *expected_reasons), EVENT_EXPORT, Dialect.CSV
    )
    assert_same_rows(
        validated_df.select("line_text", "reason"), expected_reasons.items()
    )


def test_strict_read_validates_unselected_columns(spark, tmp_path):
    consumers_df = exports.read_consumers(
        spark, write_lines(tmp_path / "kpis.csv", ["c1,1,2", "c2,1,oops"])
    )
    with pytest.raises(SparkRuntimeException, match="bad_number"):
        consumers_df.select("consumer_id").count()


def test_selected_kpis_are_named_by_list_order(spark, tmp_path):
    path = write_lines(tmp_path / "wide.csv", ["c1,1,oops,3 a remark, 9", "c2,1,2"])
    kpis_df = exports.read_selected_kpis(spark, path, [3, 1, 1], OnError.DROP)
    assert kpis_df.columns == ["consumer_id", "kpi1", "kpi2", "kpi3"]
    assert_same_rows(kpis_df, [("c1", 3.0, 1.0, 1.0)])


def test_rejects_invalid_layouts(spark):
    with pytest.raises(ValueError, match="count from 0"):
        exports.build_kpi_layout([-1])
    with pytest.raises(ValueError, match="at least one position"):
        exports.select_positions(_create_lines_df(spark), [])
    with pytest.raises(ValueError, match="binary"):
        cast_value("line_text", BinaryType())


def test_archive_preserves_all_lines_in_order_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": ["", ' "x', *map(str, range(900))],
        "b.csv": ["same", "same"],
        "c.csv": ["same", "é"] * 400,
    }
    (tmp_path / "export").mkdir()
    for name, lines in files.items():
        write_lines(tmp_path / "export" / name, lines)

    session = create_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    )
    archive_export(
        session, str(tmp_path / "export"), str(tmp_path / "kpi_lines.parquet")
    )
    archived_rows = sorted(
        collect_rows(TableCatalog(spark, str(tmp_path)).read("kpi_lines"))
    )
    assert [row[1:] for row in archived_rows] == [
        (name, line) for name, lines in files.items() for line in lines
    ]
    assert len({row[0] for row in archived_rows}) == len(archived_rows)
