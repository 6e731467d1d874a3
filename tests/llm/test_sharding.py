"""Tests for Hilbert curve indexing, shard assignment and file-level data skipping."""

import re
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from bandfunnel.llm import queries
from bandfunnel.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from bandfunnel.sources.tables import create_literal_df
from tests.llm import corpora
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_rows,
)


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 3), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    grid_df = create_literal_df(
        spark,
        product(range(2**bits), repeat=len(axes)),
        ", ".join(f"{axis} int" for axis in axes),
    )
    curve = np.array(
        sorted(
            collect_rows(
                grid_df.select(hilbert_index(list(map(col, axes)), bits), *axes)
            )
        )
    )
    assert curve[:, 0].tolist() == list(range(len(curve)))
    assert (np.abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_contiguous_hilbert_ranges(result_of, corpus):
    rows = sorted(
        result_of(queries.document_shards, corpus),
        key=lambda row: (row.shard, row.slot),
    )
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in corpora.read_document_texts(corpus)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    sizes = map(len, np.array_split(range(len(rows)), 8))
    assert [(row.shard, row.slot) for row in rows] == [
        (shard, slot) for shard, n in enumerate(sizes) for slot in range(n)
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


def test_filter_on_either_skewed_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS size", "lpad(id DIV 64, 2, '0') AS site"
    )
    write_shards(
        assign_hilbert_shards(
            corpora.with_conflicting_columns(df), ["size", "site"], 16
        ),
        16,
        f"{tmp_path}/shards",
    )
    shards = [
        pq.read_table(path).to_pandas() for path in list_data_files(tmp_path / "shards")
    ]
    assert [len(shard) for shard in shards] == [256] * 16 and list(shards[0]) == [
        *df.columns,
        *corpora.CONFLICTING_COLUMNS,
    ]
    for column, value in (("size", np.exp(20)), ("site", "40")):
        assert (
            sum(shard[column].min() <= value <= shard[column].max() for shard in shards)
            == 4
        )


@pytest.mark.parametrize(("row_count", "sizes"), [(1000, [250] * 4), (2, [1, 1])])
def test_rows_in_single_cell_are_sharded_evenly(spark, row_count, sizes):
    sharded_df = assign_hilbert_shards(
        spark.range(row_count).selectExpr("id AS doc_id", "'en' AS lang"), ["lang"], 4
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded_df))
    assert Counter(row.shard for row in sharded_df.collect()) == dict(enumerate(sizes))


@pytest.mark.parametrize(
    "row_count, sizes", [(0, [0]), (20, [10, 10]), (51, [9, 9, 8, 9, 9, 7])]
)
def test_large_shard_is_split_into_ordered_files(spark, tmp_path, row_count, sizes):
    sharded_df = assign_hilbert_shards(
        spark.range(row_count).selectExpr("id AS doc_id", "id % 7 AS slot"),
        ["slot"],
        shards=2,
    )
    write_shards(sharded_df, 2, f"{tmp_path}/shards", rows_per_file=10)
    ids_per_file = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("shards/*.parquet"))
    ]
    assert list(map(len, ids_per_file)) == sizes
    assert sum(ids_per_file, []) == [
        row.document.doc_id for row in sharded_df.orderBy("shard", "slot").collect()
    ]
