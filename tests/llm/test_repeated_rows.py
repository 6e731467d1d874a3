"""Data skew tests: when exact duplicates of one row dominate a table, they are spread across tasks and none is lost."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map

from bandfunnel.llm import queries, sql
from bandfunnel.llm.corpus import SCHEMAS, read_table
from bandfunnel.llm.decontamination import find_contamination
from bandfunnel.llm.language_model import score_documents, train_language_model
from bandfunnel.llm.ordering import partition_into_blocks, with_ranks
from bandfunnel.llm.quality_rules import apply_quality_rules
from bandfunnel.llm.site_templates import extract_main_text
from bandfunnel.llm.suffix_dedup import remove_repeats
from bandfunnel.llm.token_files import read_token_files, write_token_files
from bandfunnel.llm.tokens import get_tokenizer_path
from bandfunnel.sources.tables import create_literal_df
from tests.llm import corpora
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    get_physical_plan,
    create_session,
)

REPEATED_ID = 7
IDS = sorted([*range(20), *[REPEATED_ID] * 60])


@pytest.fixture(scope="module")
def large(spark):
    return create_session(spark, LARGE_DATA_CONFIG)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        (doc_id, f"{corpora.prose(doc_id)} xylophone", "en", "a", 0) for doc_id in IDS
    ]
    return corpora.write(
        tmp_path_factory.mktemp("repeated"),
        documents=rows,
        benchmark=corpora.BENCHMARK_ITEMS,
    )


@pytest.fixture
def documents(large, folder):
    """Skewed documents in several partitions, with an extra map column, which Spark cannot hash."""
    return (
        read_table(large, folder, "documents")
        .repartition(5)
        .withColumn("tags", create_map("lang", "source"))
    )


@pytest.mark.parametrize("least_id", [0, REPEATED_ID])
def test_duplicates_are_partitioned_into_ordered_blocks_of_bounded_size(
    documents, least_id
):
    rows = partition_into_blocks(
        documents.where(col("doc_id") >= least_id), block_bytes=5000
    ).collect()
    assert [row.key.id for row in rows] == IDS[least_id:]
    block_sizes = Counter()
    for row in rows:
        block_sizes[row.block] += len(row.text.encode())
    assert max(block_sizes.values()) < 3 * 5000 < sum(block_sizes.values()) / 4


def test_token_files_preserve_duplicates(large, documents, tmp_path):
    write_token_files(
        documents,
        f"{tmp_path}/tokens",
        get_tokenizer_path("byte_bpe_50k.json"),
        0,
        block_bytes=20_000,
    )
    rows = read_token_files(large, f"{tmp_path}/tokens").collect()
    assert [row.doc_id for row in sorted(rows, key=lambda row: row.start)] == IDS


def test_tied_rows_are_ranked_across_multiple_tasks(spark):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    ranked_df, total = with_ranks(
        session.range(800, numPartitions=8).selectExpr("id DIV 800 AS value"), ["value"]
    )
    assert (
        sorted(row.rank for row in ranked_df.collect()) == list(range(total))
        and len(ranked_df.inputFiles()) > 4
    )


def test_quality_rules_use_salting_and_preserve_duplicates(documents):
    result_df = apply_quality_rules(documents)
    assert "_salt" in get_physical_plan(result_df)
    assert_same_rows(
        result_df.select("document.doc_id", "n_words", "kept"),
        [(doc_id, 121, True) for doc_id in IDS],
    )


def test_flags_all_duplicates_as_contaminated(large, folder):
    result_df = queries.benchmark_contamination(large, folder)
    assert_same_rows(
        result_df, corpora.fetch_sql_rows(folder, sql.BENCHMARK_CONTAMINATION)
    )


def test_handles_ngram_repeated_in_both_benchmark_and_document(large):
    benchmark_df = create_literal_df(
        large, [(item_id, "yes") for item_id in range(2000)], SCHEMAS["benchmark"]
    )
    (result,) = find_contamination(
        corpora.create_documents_df(large, ["yes " * 50_000]), benchmark_df
    ).collect()
    assert (result.spans, len(result.item_ids)) == ([(0, 50_000)], 2000)


def test_substring_dedup_removes_text_from_all_duplicates(documents):
    kept_fraction_df = remove_repeats(documents).selectExpr(
        "doc_id", "1 - n_removed / n_bytes"
    )
    assert_same_rows(
        kept_fraction_df, [(doc_id, float(doc_id != REPEATED_ID)) for doc_id in IDS]
    )


def test_duplicate_scores_match_deduplicated_scores(documents):
    model = train_language_model(documents, steps=0, lexicon_size=9)
    scores_by_id = {
        row.doc_id: row
        for row in score_documents(
            documents.dropDuplicates(["doc_id"]), model
        ).collect()
    }
    assert_same_rows(
        score_documents(documents, model), [scores_by_id[doc_id] for doc_id in IDS]
    )


def test_extracts_article_without_boilerplate_from_duplicate_pages(large):
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<div>Home</div><p>Story {page_id}</p>",
        )
        for page_id in IDS
    ]
    texts_df = extract_main_text(create_literal_df(large, rows, SCHEMAS["pages"]))
    assert_same_rows(
        texts_df.select("page_id", "text"),
        [(page_id, f"Story {page_id}") for page_id in IDS],
    )
