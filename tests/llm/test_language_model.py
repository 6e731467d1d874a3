"""Tests for the language model: exact counts, normalized probabilities and improved held-out likelihood."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest

from bandfunnel.llm import queries
from bandfunnel.llm.corpus import read_table
from bandfunnel.llm.language_model import score_documents, train_language_model
from bandfunnel.llm.maxent import BINS, HISTORY, MaxEnt, Tokens, table_bits_for
from bandfunnel.sources.tables import create_literal_df
from tests.llm import corpora
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    count_shuffle_bytes,
    create_session,
)


def _tokenize(text):
    return [*text.encode().lower().split(), None]


def _compute_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in _tokenize(text))
    total = counts.total()
    for tokens in map(_tokenize, texts):
        score = sum(
            log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, score


def _make_random_model():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.random(BINS) + 0.1, table_bits=6)
    return model._replace(
        weights=rng.normal(0, 0.3, model.weights.shape).astype(np.float32)
    )


def test_counts_and_base_scores_match_unigram_reference(result_of, corpus):
    documents = corpora.read_document_texts(corpus)
    test_mask = [
        doc_id is not None and crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in documents
    ]
    texts = [text for _, text in documents]
    baseline = _compute_unigram_scores(
        [text for text, is_test in zip(texts, test_mask, strict=True) if not is_test],
        texts,
    )
    expected = [
        (doc_id, is_test, *stats)
        for (doc_id, _), is_test, stats in zip(
            documents, test_mask, baseline, strict=True
        )
    ]
    scores = result_of(queries.language_model_scores, corpus)
    assert_same_rows([row[:-1] for row in scores], expected)
    assert all(-np.inf < row.score < 0 for row in scores)


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    result_of, sample_dir
):
    held_out = [
        row
        for row in result_of(queries.language_model_scores, sample_dir)
        if row.held_out
    ]
    gains = np.array([row.score - row.base_score for row in held_out])
    assert (
        gains.sum() / sum(row.n_tokens for row in held_out) > 0.15
        and (gains > 0).mean() > 0.9
    )


def test_learns_word_order(spark):
    rng = random.Random(0)
    phrases = [" ".join(rng.sample(corpora.WORDS, 5)) for _ in range(20)]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(301)]
    model = train_language_model(
        corpora.create_documents_df(spark, texts[1:]), class_hint=None
    )
    test_df = corpora.create_documents_df(
        spark, [texts[0], " ".join(reversed(texts[0].split()))]
    )
    forward, backward = sorted(score_documents(test_df, model).collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > forward.base_score / 3 and forward.score > backward.score / 3


def test_out_of_lexicon_words_have_exact_counts(spark):
    texts = [corpora.prose(seed) + " " + "long" * 20 for seed in range(30)]
    docs_df = corpora.create_documents_df(
        create_session(spark, LARGE_DATA_CONFIG), texts
    )
    scores_df = score_documents(
        docs_df,
        train_language_model(docs_df.where("doc_id < 20"), steps=0, lexicon_size=9),
    )
    for row, (n_tokens, n_known, _, base_score) in zip(
        sorted(scores_df.collect()),
        _compute_unigram_scores(texts[:20], texts),
        strict=True,
    ):
        assert row[1:] == pytest.approx(
            (n_tokens, n_known, base_score, base_score), rel=1e-6
        )


def test_scores_are_independent_of_lexicon_size(spark):
    texts = [
        f"{corpora.prose(seed % 25)} {'long' * 20} once{seed}" for seed in range(30)
    ]
    docs_df = corpora.create_documents_df(
        create_session(spark, LARGE_DATA_CONFIG), [*texts, "", "unseen"]
    )
    train_df = docs_df.where("doc_id < 20").selectExpr("text", "doc_id % 3 AS lang")
    small_lexicon_scores, large_lexicon_scores = (
        np.array(sorted(score_documents(docs_df.union(docs_df), model).collect()))
        for model in (
            train_language_model(train_df, steps=2, lexicon_size=size)
            for size in (3, 10_000)
        )
    )
    assert len(small_lexicon_scores) == 64 and small_lexicon_scores == pytest.approx(
        large_lexicon_scores, rel=1e-6
    )
    assert (small_lexicon_scores[:40, -1] > small_lexicon_scores[:40, -2]).all()


@pytest.mark.parametrize("steps", [0, 2])
def test_training_scores_match_inference_scores(spark, steps):
    rows = [(seed % 7, f"{corpora.prose(seed)} once{seed}") for seed in range(10)]
    rows += [
        rows[0],
        (None, corpora.prose(1)),
        (None, None),
        (20, None),
        (21, ""),
        (22, " \n"),
    ]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string")
    model = train_language_model(
        docs_df, None, steps, lexicon_size=9, table_bits=8, with_scores=True
    )
    assert model.training_scores.count() == len(rows)
    assert_same_rows(model.training_scores, score_documents(docs_df, model))


def test_scoring_does_not_reshuffle_training_texts(spark, tmp_path):
    # These synthetic words are too long for the lexicon, so every lookup goes through the join.
    rng = random.Random(0)
    words = [f"{'a' * 70}{i}" for i in range(20)]
    train_ids = [doc_id for doc_id in range(50) if crc32(str(doc_id).encode()) % 10]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=4000)), "en", "a", 0)
        for doc_id in train_ids
    ]
    corpus_dir = corpora.write(tmp_path, documents=rows)
    train_bytes = count_shuffle_bytes(
        spark, lambda: train_language_model(read_table(spark, corpus_dir, "documents"))
    )
    assert (
        count_shuffle_bytes(
            spark, lambda: queries.language_model_scores(spark, corpus_dir).collect()
        )
        < 1.05 * train_bytes
    )


def test_learns_order_of_out_of_lexicon_words(spark):
    words = [f"{'a' * 40}{i}{'z' * 40}" for i in range(10, 30)]
    texts = [
        " ".join((words * 4)[start % 20 :][: 40 + start // 20]) for start in range(100)
    ]
    model = train_language_model(
        corpora.create_documents_df(spark, texts),
        class_hint=None,
        steps=2,
        lexicon_size=1,
    )
    test_df = corpora.create_documents_df(
        spark, [" ".join(words), " ".join(reversed(words))]
    )
    forward, backward = sorted(score_documents(test_df, model).collect())
    assert (
        forward.base_score == pytest.approx(backward.base_score)
        and forward.score > backward.score + 10
    )


def test_weight_tables_scale_with_token_count_up_to_limit(spark):
    model = train_language_model(
        corpora.create_documents_df(spark, ["ka lo " * 150_000]), steps=0
    )
    assert model.maxent.weights.shape[2] == 1 << 15
    assert [table_bits_for(n_tokens) for n_tokens in (0, 600_000, 10**12)] == [
        14,
        16,
        16,
    ]


def test_conditional_probabilities_sum_to_one():
    bins = np.array([[3, 200, 17, next_bin] for next_bin in range(BINS)]).ravel()
    log_probs = _make_random_model().log10_bin_probabilities(
        Tokens(bins, bins, 4 * np.arange(BINS + 1))
    )
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5) and len(
        set(log_probs[::4])
    ) == 1


def test_slice_with_history_matches_full_document_scores():
    model = _make_random_model()
    bins = np.random.default_rng(1).integers(BINS, size=40)
    full_log_probs = model.log10_bin_probabilities(
        Tokens(bins, bins, np.array([0, 40]))
    )
    slice_log_probs = model.log10_bin_probabilities(
        Tokens(bins[10:], bins[10:], np.array([0, 30]), HISTORY)
    )
    assert slice_log_probs == pytest.approx(full_log_probs[10 + HISTORY :])


def test_observed_minus_expected_counts_match_numerical_gradient():
    model = _make_random_model()
    bins = np.random.default_rng(1).integers(BINS, size=500)
    tokens = Tokens(bins, bins, np.array([0, 200, 500]))
    counts = np.zeros((2, *model.weights.shape), np.float32)
    model.count(tokens, counts)
    delta = (
        np.random.default_rng(2)
        .normal(0, 0.003, model.weights.shape)
        .astype(np.float32)
    )
    plus, minus = (
        model._replace(weights=model.weights + step).log10_bin_probabilities(tokens)
        for step in (delta, -delta)
    )
    assert (plus - minus).sum() * np.log(10) / 2 == pytest.approx(
        ((counts[0] - counts[1]) * delta).sum(), rel=0.01
    )
