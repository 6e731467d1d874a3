"""Tests for text statistics against reference SQL, sketches against exact quantiles, and per-group thresholds."""

import numpy as np
import pytest

from bandfunnel.llm import quantile_sketch, queries, sql
from bandfunnel.llm.corpus import SCHEMAS
from bandfunnel.llm.quality_rules import apply_quality_rules
from bandfunnel.sources.tables import create_literal_df
from tests.llm import corpora
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, create_session


def test_counts_and_base_rules_match_reference_sql(result_of, corpus):
    results = result_of(queries.quality_verdicts, corpus)
    assert_same_rows(
        [row[:7] for row in results],
        corpora.fetch_sql_rows(corpus, sql.TEXT_COUNTS_AND_BASE_RULES),
    )
    assert all(row.kept == (not row.base_failed and not row.reasons) for row in results)


def test_thresholds_separate_high_and_low_quality_after_base_rules(
    result_of, sample_dir
):
    labels_by_id = dict(
        corpora.fetch_sql_rows(sample_dir, "SELECT doc_id, quality FROM labels")
    )
    results = [
        row
        for row in result_of(queries.quality_verdicts, sample_dir)
        if not row.base_failed
    ]
    keep_rate = [
        np.mean([row.kept for row in results if labels_by_id.get(row.doc_id) == label])
        for label in (0, 1)
    ]
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    def make_symbol_text(seed):
        return " ".join(
            word + "*" * (i % 2) for i, word in enumerate(corpora.prose(seed).split())
        )

    groups = [
        ("en", "code"),
        ("en", "news"),
        ("en", "tiny"),
        ("sh", "code"),
        ("sh", "tiny"),
        (None, None),
    ]
    test_rows = [
        (doc_id, make_symbol_text(0), *group, 0) for doc_id, group in enumerate(groups)
    ]
    code_rows = [
        (None, make_symbol_text(seed), lang, "code", 0)
        for lang in ("en", "sh")
        for seed in range(30)
    ]
    news_rows = [(None, corpora.prose(seed), "en", "news", 0) for seed in range(300)]
    docs_df = create_literal_df(
        create_session(spark, LARGE_DATA_CONFIG),
        test_rows + code_rows + news_rows,
        SCHEMAS["documents"],
    )
    result_df = apply_quality_rules(corpora.with_conflicting_columns(docs_df))
    assert_same_rows(
        result_df.where("NOT kept").select("doc_id", "failed_rules"),
        [(i, ["symbols"]) for i in (1, 2, 5)],
    )


def test_merged_sketches_approximate_exact_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 4, 3000), np.zeros(500))
    df = create_literal_df(
        spark,
        [(0, i % 7, value) for i, value in enumerate(values)],
        "all int, part int, v double",
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.build_sketches(df, ["all", "part"], "v"), ["all"]
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["all"], probabilities
    ).first()
    assert list(estimates) == pytest.approx(
        [0, len(values), *exact], rel=quantile_sketch.RELATIVE_ERROR
    )
