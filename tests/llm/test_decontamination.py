"""Tests for winnowing-based decontamination, checked against brute-force n-gram matching."""

import random

from bandfunnel.llm import decontamination, queries, sql
from bandfunnel.llm.corpus import SCHEMAS
from bandfunnel.sources.tables import create_literal_df
from tests.llm import corpora
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, create_session


def test_contamination_matches_brute_force_sql(result_of, corpus):
    actual = result_of(queries.benchmark_contamination, corpus)
    assert_same_rows(
        actual, corpora.fetch_sql_rows(corpus, sql.BENCHMARK_CONTAMINATION)
    )


def test_finds_all_matches_with_hash_ties_saturated_filter_and_shuffle_join(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    documents = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))), "en", "a", 0)
        for doc_id in range(200)
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=size)))
        for item_id, size in enumerate([*range(6, 14), 30])
    ]
    corpus_dir = corpora.write(tmp_path, documents=documents, benchmark=items)
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    result_df = queries.benchmark_contamination(
        create_session(spark, LARGE_DATA_CONFIG), corpus_dir
    )
    assert_same_rows(
        result_df, corpora.fetch_sql_rows(corpus_dir, sql.BENCHMARK_CONTAMINATION)
    )


def test_spans_stay_within_documents_and_input_rows_are_preserved(spark):
    docs_df = corpora.create_documents_df(
        spark, ["x a b", "c y", "a b c d e; A-B-C"], partitions=1
    )
    benchmark_df = create_literal_df(spark, [(7, "a b c d")], SCHEMAS["benchmark"])
    result_df = decontamination.find_contamination(
        docs_df, benchmark_df, window_words=3
    )
    assert [row.spans for row in result_df.orderBy("doc_id").collect()] == [
        [],
        [],
        [(0, 4), (5, 8)],
    ]
    assert_same_rows(result_df.select("document.*"), docs_df)
