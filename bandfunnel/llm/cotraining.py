"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One logistic regression model uses only text features and another only page metadata. In each round, both score
all unlabelled documents, and each model's most confident predictions, selected round-robin across sources and
languages, become pseudo-labels for the other. A holdout set then calibrates each model and fits the ensemble weights.

Feature extraction, scoring and ranking run in Spark. Only model fitting runs on the driver, on at most
``max_labelled`` labelled rows plus a tenth as many pseudo-labelled rows per model and round.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    lit,
    row_number,
    struct,
    xxhash64,
)

from bandfunnel.llm import arrays
from bandfunnel.llm.corpus import KEY_TYPE, row_key, text_or_empty
from bandfunnel.llm.document_views import (
    TEXT_WIDTH,
    metadata_slots,
    metadata_view,
    text_view,
)
from bandfunnel.settings import default_settings
from bandfunnel.sources.scratch import materialize, temporary_folder

_BATCH_BYTES = 1 << 20
_OTHER_VIEW = {"text": "metadata", "metadata": "text"}
_RIDGE = {"text": 0.02, "metadata": 3.0}
_PSEUDO_LABEL_WEIGHT = 0.25
_NEWTON_STEPS = 50


class CoTrainingConfig(NamedTuple):
    """Co-training hyperparameters.

    Attributes:
        max_labelled: Maximum number of labelled documents to fit on, sampled and deduplicated by text hash.
        exchanges: Number of rounds in which the models exchange pseudo-labels.
        picks: Number of additional documents each model pseudo-labels per round. Defaults to, and is capped at,
            a tenth of the labelled training set.
        confidence: Minimum predicted probability required to use a prediction as a pseudo-label.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    picks: int | None = None
    confidence: float = 0.9


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    training: CoTrainingConfig = CoTrainingConfig(),
    categories: Sequence[str] = ("source", "lang"),
    sizes: Sequence[str] = ("n_chars",),
) -> DataFrame:
    """Predict the probability that each document is of good quality.

    Null text is treated as empty, long text is not truncated, and null metadata is a regular feature value.
    Null, unmatched and conflicting labels are ignored, and duplicate labels count once.
    Training examples are deduplicated by text, keeping the lowest id, so that duplicates cannot dominate training.
    With no labels, every document scores 0.5 and is kept. Duplicate rows are preserved; empty input yields no rows.

    Args:
        documents: ``doc_id``, ``text``, and the metadata columns named in ``categories`` and ``sizes``.
        labels: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad.

    Returns:
        One row per input row with ``doc_id``, the ensemble ``score``, ``kept`` (``score >= 0.5``), and the
        calibrated ``text_score`` and ``metadata_score``.
    """
    features = _extract_views(documents, categories, sizes)
    doc_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_labels = doc_labels.where(col("label").isin(0, 1))
    features = materialize(
        features.join(doc_labels, col("key.id") == col("doc_id"), "left").drop("doc_id")
    )

    labelled = _sample_labelled(features, training.max_labelled)
    # Split by text hash so that duplicates cannot leak between the training and holdout sets.
    is_holdout = pc.struct_field(labelled["key"], "digest").to_numpy() % 4 == 0
    models = _co_train(
        labelled.filter(~is_holdout), features.where(col("label").isNull()), training
    )
    models, ensemble = _calibrate(models, labelled.filter(is_holdout))

    logit = lit(ensemble[-1]) + sum(
        col(view) * weight for view, weight in zip(models, ensemble, strict=False)
    )
    return features.select(
        "key", *[_log_odds(view, model).alias(view) for view, model in models.items()]
    ).select(
        col("key.id").alias("doc_id"),
        _sigmoid(logit).alias("score"),
        (logit >= 0).alias("kept"),
        *[_sigmoid(col(view)).alias(f"{view}_score") for view in models],
    )


def _extract_views(
    documents: DataFrame, categories: Sequence[str], sizes: Sequence[str]
) -> DataFrame:
    """Return each document's ``key`` and feature views: ``text`` as packed float16 and ``metadata`` as indices.

    Documents with the same values in all ``categories`` columns share a ``group``.
    """

    def extract_text_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            features = text_view(batch["text"]).astype("<f2")
            yield batch.set_column(
                1,
                "text",
                arrays.as_binary(features, TEXT_WIDTH * np.arange(len(batch) + 1)),
            )

    indices = metadata_slots(text_or_empty(), categories, sizes)
    group = xxhash64(lit(0), *[text_or_empty(name) for name in categories])
    df = documents.select(
        row_key(),
        text_or_empty().alias("text"),
        indices.alias("metadata"),
        group.alias("group"),
    )
    return df.mapInArrow(
        extract_text_features,
        f"key {KEY_TYPE}, text binary, metadata array<int>, group bigint",
    )


def _sample_labelled(features: DataFrame, limit: int) -> pa.Table:
    """Collect the labelled texts with the lowest hashes. Compute the cutoff first to shuffle only sampled features."""
    labelled = features.where(col("label").isNotNull())
    cutoff = (
        labelled.select("key.digest")
        .distinct()
        .orderBy("digest")
        .limit(limit)
        .agg(F.max("digest"))
        .first()[0]
    )
    sampled = _deduplicate_by_text(labelled.where(col("key.digest") <= lit(cutoff)))
    return sampled.orderBy("key.digest").limit(limit).toArrow()


def _deduplicate_by_text(df: DataFrame) -> DataFrame:
    """Keep the row with the lowest id for each text hash. ``key`` must be the first column."""
    return (
        df.groupBy("key.digest")
        .agg(F.min(struct(*df.columns)).alias("first"))
        .select("first.*")
    )


def _co_train(
    labelled: pa.Table, unlabelled: DataFrame, training: CoTrainingConfig
) -> dict[str, np.ndarray]:
    """Train one model per view. Pseudo-labels are recomputed each round so that early errors can be corrected."""
    models = {view: _fit_view(view, labelled, labelled[:0]) for view in _OTHER_VIEW}
    per_round = (
        len(labelled) // 10
        if training.picks is None
        else min(training.picks, len(labelled) // 10)
    )
    for round_no in range(1, training.exchanges + 1 if per_round else 0):
        n_pos = round(round_no * per_round * pc.mean(labelled["label"]).as_py())
        selected = _select_pseudo_labels(
            unlabelled, models, n_pos, round_no * per_round - n_pos, training.confidence
        )
        by_teacher = {
            view: selected.filter(pc.field("teacher") == view) for view in models
        }
        models = {
            view: _fit_view(view, labelled, by_teacher[teacher])
            for view, teacher in _OTHER_VIEW.items()
        }
    return models


def _select_pseudo_labels(
    df: DataFrame,
    models: Mapping[str, np.ndarray],
    n_pos: int,
    n_neg: int,
    confidence: float,
) -> pa.Table:
    """Select the most confident positive and negative predictions of each ``teacher`` view.

    Selection is round-robin per label: every group's top candidate is taken before any group's second.
    """
    # Enable window group limit pushdown up to this rank, so a large group is pruned before it is shuffled to one task.
    limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(max(n_pos, n_neg) + 1)
    }
    scores = df.select(
        "key",
        "group",
        *[_log_odds(view, model).alias(view) for view, model in models.items()],
    )
    with temporary_folder(df.sparkSession, "exchange") as temp_dir, default_settings(
        df.sparkSession, limit_conf
    ):
        scores = materialize(_deduplicate_by_text(scores), temp_dir / "scores")

        def select_top_keys(teacher: str, label: float, count: int) -> DataFrame:
            logit = col(teacher) if label else -col(teacher)
            group_rank = row_number().over(
                Window.partitionBy("group").orderBy(logit.desc(), "key")
            )
            confident = scores.where(_sigmoid(logit) >= confidence).withColumn(
                "turn", group_rank
            )
            top_rows = (
                confident.where(col("turn") <= count)
                .orderBy("turn", logit.desc(), "key")
                .limit(count)
            )
            return top_rows.select(
                "key", lit(teacher).alias("teacher"), lit(label).alias("label")
            )

        key_dfs = [
            select_top_keys(view, label, n)
            for view in models
            for label, n in ((1.0, n_pos), (0.0, n_neg))
        ]
        pseudo_labelled = df.drop("label").join(
            broadcast(reduce(DataFrame.union, key_dfs).distinct()), "key"
        )
        return pseudo_labelled.dropDuplicates(["teacher", "key"]).toArrow()


def _calibrate(
    models: Mapping[str, np.ndarray], holdout: pa.Table
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the Platt-scaled models and the ensemble weights and intercept that combine their log odds.

    With little holdout evidence, the priors leave the models unchanged and the ensemble relies on the text model.
    """
    targets = holdout["label"].to_numpy()
    weights = np.ones(len(holdout))
    calibrated, logits = {}, []
    for view, model in models.items():
        raw_logits = _to_feature_matrix(view, holdout[view]) @ model[:-1] + model[-1]
        scale, shift = _fit_logistic_regression(
            raw_logits[:, None], targets, weights, 1.0, np.array([1.0, 0.0])
        )
        calibrated[view] = np.append(scale * model[:-1], scale * model[-1] + shift)
        logits.append(scale * raw_logits + shift)
    return calibrated, _fit_logistic_regression(
        np.column_stack(logits), targets, weights, 1.0, np.array([1.0, 0.0, 0.0])
    )


def _fit_view(view: str, labelled: pa.Table, taught: pa.Table) -> np.ndarray:
    features = np.vstack(
        [_to_feature_matrix(view, table[view]) for table in (labelled, taught)]
    )
    targets = np.concatenate(
        [table["label"].to_numpy() for table in (labelled, taught)]
    )
    weights = np.repeat([1.0, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(taught)])
    return _fit_logistic_regression(
        features, targets, weights, _RIDGE[view], np.zeros(features.shape[1] + 1)
    )


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    l2: float,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit coefficients (intercept last) by Newton's method with step halving and an L2 penalty towards ``prior``."""
    features = np.column_stack([features, np.ones(len(features))])

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * targets) * (features @ coefs))
            + l2 * np.sum((coefs - prior) ** 2) / 2
        )

    coefs = prior
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - targets)) + l2 * (coefs - prior)
        scaled = features * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + l2 * np.eye(len(coefs)), gradient)
        if step @ gradient < 1e-8:
            return coefs
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
    raise ArithmeticError("the logistic model did not settle")


def _to_feature_matrix(view: str, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = pa.chunked_array(column).combine_chunks()
    if view == "metadata":
        return metadata_view(column)
    return (
        arrays.byte_view(column)[0]
        .view("<f2")
        .reshape(-1, TEXT_WIDTH)
        .astype(np.float64)
    )


def _log_odds(view: str, model: np.ndarray) -> Column:
    @arrow_udf("double")
    def log_odds(column: pa.Array) -> pa.Array:
        return pa.array(
            (_to_feature_matrix(view, column) * model[:-1]).sum(axis=1) + model[-1]
        )

    return log_odds(view)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
