"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import numpy as np
import xxhash

from bandfunnel.llm import cotraining, queries
from bandfunnel.llm.corpus import SCHEMAS, read_table
from bandfunnel.llm.cotraining import CoTrainingConfig, score_quality
from bandfunnel.sources.tables import create_literal_df
from tests.llm import corpora
from tests.support import assert_same_rows


def _make_document(number):
    """Build a synthetic row, corrupted for even IDs. The source encodes quality; IDs from 300 use unseen sources."""
    is_good = number % 2
    text = corpora.prose(number, 40)
    source = f"{'labelled' if number < 300 else 'unseen'}-{is_good}"
    return number, text if is_good else text.replace("a", "$"), "en", source, len(text)


def test_every_row_gets_a_probability(result_of, corpus):
    scores = result_of(queries.quality_scores, corpus)
    assert_same_rows(
        [row[:1] for row in scores],
        corpora.fetch_sql_rows(corpus, "SELECT doc_id FROM documents"),
    )
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scores)


def test_predicts_held_out_labels_with_calibrated_scores(spark, large_sample_dir):
    docs_df, labels_df = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    scores_df = score_quality(
        docs_df, labels_df.where("doc_id % 2 = 0"), CoTrainingConfig(max_labelled=1000)
    )
    held_out_pdf = scores_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    keep_rate = held_out_pdf.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1
    assert abs(held_out_pdf.score.mean() - held_out_pdf.quality.mean()) < 0.02


def test_cotraining_improves_metadata_model_on_unlabelled_sources(spark):
    docs_df = create_literal_df(
        spark, map(_make_document, range(900)), SCHEMAS["documents"]
    )
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2, 0) for doc_id in range(300)], SCHEMAS["labels"]
    )

    def compute_metadata_mae(exchanges):
        scores_df = score_quality(
            corpora.with_conflicting_columns(docs_df),
            labels_df,
            CoTrainingConfig(exchanges=exchanges),
        )
        unseen_pdf = scores_df.where("doc_id >= 300").toPandas()
        return np.abs(unseen_pdf.metadata_score - unseen_pdf.doc_id % 2).mean()

    assert (
        compute_metadata_mae(exchanges=0) > 0.4
        and compute_metadata_mae(exchanges=2) < 0.2
    )


def test_duplicates_do_not_dominate_labels_or_pseudo_labels(spark):
    rows = list(map(_make_document, range(900)))
    first_sampled = min(
        rows[:300],
        key=lambda row: int.from_bytes(
            xxhash.xxh64_digest(row[1].encode(), 42), signed=True
        ),
    )
    labelled_duplicates = [(doc_id, *first_sampled[1:]) for doc_id in range(1000, 1400)]
    high_confidence_junk = [
        (doc_id, "$$$ " * 40, "en", "junk", 160) for doc_id in range(2000, 2400)
    ]
    labels = [(doc_id, doc_id % 2, 0) for doc_id in range(300)]
    labels += [(row[0], first_sampled[0] % 2, 0) for row in labelled_duplicates]
    scores_df = score_quality(
        create_literal_df(
            spark,
            rows + labelled_duplicates + high_confidence_junk,
            SCHEMAS["documents"],
        ),
        create_literal_df(spark, labels, SCHEMAS["labels"]),
        CoTrainingConfig(max_labelled=300, exchanges=2),
    )
    unseen_pdf = scores_df.where("doc_id BETWEEN 300 AND 899").toPandas()
    assert (
        scores_df.count() == 1700 and (unseen_pdf.kept == unseen_pdf.doc_id % 2).all()
    )
    assert unseen_pdf.metadata_score[unseen_pdf.doc_id % 2 == 0].mean() < 0.2


def test_pseudo_labels_scale_with_label_count_and_cover_lower_confidence_sources(
    spark, monkeypatch
):
    def fit_view_spy(
        view, labelled, pseudo_labelled, original_fit=cotraining._fit_view
    ):
        training_sizes[view] = len(labelled), len(pseudo_labelled)
        return original_fit(view, labelled, pseudo_labelled)

    training_sizes = {}
    monkeypatch.setattr(cotraining, "_fit_view", fit_view_spy)
    labelled = [
        (*row[:3], f"labelled-{row[0] % 2}", row[4])
        for row in map(_make_document, range(5000))
    ]
    unseen = list(map(_make_document, [*range(5000, 5400, 2), *range(8001, 8801, 2)]))
    # Corrupt these synthetic texts further so the text model is more confident about this source than any other.
    junk = [
        (row[0], row[1].replace("o", "$"), "en", "junk", row[4])
        for row in map(_make_document, range(6000, 8000, 2))
    ]
    scores_df = score_quality(
        create_literal_df(spark, labelled + unseen + junk, SCHEMAS["documents"]),
        create_literal_df(
            spark,
            [(doc_id, doc_id % 2, 0) for doc_id in range(5000)],
            SCHEMAS["labels"],
        ),
        CoTrainingConfig(exchanges=1),
    )
    assert (
        scores_df.where("doc_id BETWEEN 5000 AND 5399").toPandas().metadata_score.mean()
        < 0.2
    )
    n_labelled, n_pseudo_labelled = training_sizes["metadata"]
    assert n_pseudo_labelled == n_labelled // 10 > 300


def test_keeps_all_documents_when_labels_are_empty(spark):
    scores_df = score_quality(
        corpora.create_documents_df(spark, ["a", ""]),
        create_literal_df(spark, [], SCHEMAS["labels"]),
    )
    assert_same_rows(
        scores_df.select("doc_id", "score", "kept"), [(0, 0.5, True), (1, 0.5, True)]
    )
