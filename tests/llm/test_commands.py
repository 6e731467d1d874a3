"""Tests for the corpus operators' CLI, run in the shared test SparkSession."""

import pytest

from bandfunnel.llm.__main__ import COMMANDS, main
from bandfunnel.llm.corpus import read_table
from tests.support import assert_same_rows, list_data_files


@pytest.mark.parametrize("command", COMMANDS)
def test_help_prints_usage(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: bandfunnel.llm {command}" in capsys.readouterr().out


def test_shard_writes_one_file_per_shard(spark, odd_corpus, tmp_path):
    main(
        [
            "shard",
            "--documents",
            f"{odd_corpus}/documents.parquet",
            "--shards",
            "3",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert len(list_data_files(tmp_path / "out")) == 3
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        read_table(spark, odd_corpus, "documents"),
    )


def test_extract_text_writes_table_and_rejects_existing_output(
    spark, sample_dir, tmp_path
):
    argv = [
        "extract-text",
        "--pages",
        f"{sample_dir}/pages.parquet",
        "--output",
        f"{tmp_path}/out",
    ]
    main(argv)
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == read_table(spark, sample_dir, "pages").count()
    )
    with pytest.raises(FileExistsError):
        main(argv)
