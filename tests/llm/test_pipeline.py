"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bandfunnel.llm.corpus import read_table
from bandfunnel.llm.tokens import get_tokenizer_path
from bandfunnel.sources.scratch import materialize
from tests.llm import corpora
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def after(spark, odd_corpus):
    """Output rows by stage name, starting from the edge-case documents with conflicting columns."""
    docs_df = corpora.with_conflicting_columns(
        read_table(spark, odd_corpus, "documents")
    )
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        results[name] = docs_df.collect()
    return results


def _get_texts(rows):
    return [row.text for row in rows]


def test_drops_empty_short_and_corrupted_documents(after):
    candidates = [
        row
        for row in corpora.make_edge_case_documents()
        if row[1] and len(set(row[1].split())) > 50 and "###" not in row[1]
    ]
    assert_same_rows(
        [row[:5] for row in after["quality_rules"]],
        [row for row in candidates if not row[1].isupper()],
    )


def test_keeps_one_document_per_near_duplicate_cluster(after):
    deduped = after["simhash_near_dedup"]
    assert sorted(_get_texts(deduped)) == sorted(
        set(_get_texts(after["quality_rules"])) - {corpora.prose(41, 900) + " more"}
    )
    assert [row.doc_id for row in deduped if row.text == corpora.prose(2)] == [7]


def test_removes_shared_passage_and_leaves_other_documents_unchanged(after):
    changed = set(after["suffix_array_dedup"]) - set(after["simhash_near_dedup"])
    assert len(changed) == 5 and len(after["suffix_array_dedup"]) == len(
        after["simhash_near_dedup"]
    )
    assert all(
        corpora.prose(900, 70)[:50] not in row.text and row.n_chars == len(row.text)
        for row in changed
    )


def test_drops_contaminated_documents(after):
    dropped = set(_get_texts(after["suffix_array_dedup"])) - set(
        _get_texts(after["benchmark_decontamination"])
    )
    assert sorted(text[:99] for text in dropped) == sorted(
        corpora.prose(seed)[:99] for seed in (60, 62, 63)
    )


def test_packs_all_remaining_documents(after):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = [
        (row.doc_id, len(tokenizer.encode(row.text)) + 1)
        for row in after["benchmark_decontamination"]
    ]
    assert_same_rows(
        [
            (piece.doc_id, piece.doc_tokens)
            for piece in after["packing"]
            if piece.start == 0
        ],
        expected,
    )
    assert sum(piece.length for piece in after["packing"]) == sum(
        n_tokens for _, n_tokens in expected
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
