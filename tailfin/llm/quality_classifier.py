"""Positive-unlabelled (PU) quality classifier trained on trusted texts and unlabelled web text.

If a fraction ``prior`` of the web text is positive (high quality), the loss on its negatives is the loss on all of it
minus ``prior`` times the loss on positives. This unbiased estimate goes negative when a model overfits, so it is
clipped at zero (Kiryo et al., 2017)::

    risk = prior * loss(trusted as positive) + max(0, loss(web as negative) - prior * loss(trusted as negative))

The class prior is estimated first (Garg et al., 2021): a model is trained to separate trusted from web text. Above a
threshold high enough to exclude almost all negatives, the fraction of web text is ``prior`` times the fraction of
trusted text.

Features are extracted once, and every epoch uses the full corpus: each task runs SGD on its own random partition, and
the resulting weights are averaged.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.batches import from_blobs, map_text_batches, to_blobs
from tailfin.llm.corpus import read_corpus_table
from tailfin.llm.labels import (
    sample_labelled_texts,
    build_score_report,
    sigmoid,
    training_labels,
)
from tailfin.llm.text_features import (
    FEATURE_DTYPE,
    N_FEATURES,
    N_INPUTS,
    extract_features,
    expand_features,
)
from tailfin.session import checkpoint

QUALITY_THRESHOLD = 0.3
MAX_TRUSTED = 10_000

_ROWS_PER_TASK = 50_000
_EPOCHS, _MIN_STEPS, _BATCH = 3, 200, 512
_LEARNING_RATE = 0.3
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-3
# Learning rate multiplier for gradient ascent, used while the estimated loss on negatives is below zero.
_ASCENT_RATE = 0.1
# With 90% confidence, the error in the two fractions used to estimate the prior is below this / sqrt(sample size).
_CONFIDENCE = 2.7

# Computes the gradients of a risk with respect to the logits of a trusted batch and a web batch.
LossGradients = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Linear model with ``weights`` (bias last) over inputs centred on ``centre``, and the estimated class ``prior``."""

    centre: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                expand_features(features) - self.centre,
                np.ones(len(features), np.float32),
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((self.inputs(features) * self.weights).sum(axis=1))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for each row from :func:`extract_document_features`."""

        @F.arrow_udf("double")
        def score_udf(features: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(features)))

        return features_df.select("doc_id", score_udf("features").alias("score"))


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the packed ``features`` of each full text. Null text is treated as empty."""
    return map_text_batches(
        documents,
        lambda texts: to_blobs(extract_features(texts), np.ones(len(texts), int)),
        "features",
        "binary",
    )


def fit_quality(
    trusted: DataFrame, web: DataFrame, max_trusted: int = MAX_TRUSTED
) -> QualityModel:
    """Train a model on at most ``max_trusted`` rows of ``trusted`` and all rows of ``web``.

    Both inputs come from :func:`extract_document_features`. If ``web`` is empty, or there are too few trusted texts to
    populate both folds, the model is untrained and scores every document 0.5.
    """
    fold = F.crc32("features") % 2
    sample = (
        trusted.orderBy(F.xxhash64("doc_id", "features"))
        .limit(max_trusted)
        .withColumn("fold", fold)
        .toArrow()
    )
    positives = _to_feature_matrix(sample["features"])
    n_web = web.count()
    positive_folds = [
        positives[sample["fold"].to_numpy() == fold_id] for fold_id in (0, 1)
    ]
    if not (n_web and all(map(len, positive_folds))):
        return QualityModel(np.zeros(N_INPUTS), np.zeros(N_INPUTS + 1))
    train_df = checkpoint(
        web.select("features").repartition(math.ceil(n_web / _ROWS_PER_TASK))
    )
    initial_model = QualityModel(
        expand_features(positives).mean(axis=0), np.zeros(N_INPUTS + 1)
    )
    # Score out of fold: a model trained on the same texts would overestimate the separation between the classes.
    model_0, model_1 = (
        _train_epoch(
            initial_model,
            positive_folds[fold_id],
            train_df.filter(fold == fold_id),
            _log_loss_gradients,
        )
        for fold_id in (0, 1)
    )
    prior = _estimate_prior(
        np.append(
            model_1.probabilities(positive_folds[0]),
            model_0.probabilities(positive_folds[1]),
        ),
        model_1.score(web.filter(fold == 0)).union(
            model_0.score(web.filter(fold == 1))
        ),
    )
    model = replace(
        initial_model, weights=(model_0.weights + model_1.weights) / 2, prior=prior
    )
    for seed in range(_EPOCHS):
        model = _train_epoch(
            model, positives, train_df, partial(non_negative_risk_slopes, prior), seed
        )
    return model


def score_quality(
    documents: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED
) -> DataFrame:
    """Train on ``documents`` and ``trusted``, then return ``doc_id`` and ``score`` for every document.

    A score depends only on the full text, so identical texts get the same score. Null text is treated as empty.
    Duplicate rows and rows with null ids are all scored. Empty input produces empty output.
    """
    features_df = checkpoint(extract_document_features(documents))
    return fit_quality(
        extract_document_features(trusted), features_df, max_trusted
    ).score(features_df)


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every document's quality score, using positive labels outside the 20% holdout as the trusted set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    positive_labels = training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    ).filter(F.col("label") == 1)
    return build_score_report(
        score_quality(
            documents, sample_labelled_texts(documents, positive_labels, MAX_TRUSTED)
        ),
        QUALITY_THRESHOLD,
    )


def non_negative_risk_slopes(
    prior: float, trusted: np.ndarray, web: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the :data:`LossGradients` of the non-negative risk under the sigmoid loss."""
    trusted, web = sigmoid(trusted), sigmoid(web)
    trusted_grad = prior * trusted * (1 - trusted) / len(trusted)
    web_grad = web * (1 - web) / len(web)
    if web.mean() < prior * trusted.mean():
        return _ASCENT_RATE * trusted_grad, -_ASCENT_RATE * web_grad
    return -2 * trusted_grad, web_grad


def _log_loss_gradients(
    trusted: np.ndarray, web: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the :data:`LossGradients` of the log loss for classifying trusted versus web text."""
    return (sigmoid(trusted) - 1) / len(trusted), sigmoid(web) / len(web)


def _estimate_prior(trusted: np.ndarray, web: DataFrame) -> float:
    """Return the ratio of web to trusted tail fractions at the score threshold that minimises its upper bound."""
    thresholds = np.quantile(trusted, np.linspace(0, 0.9, 31), method="lower")
    fractions_df = web.agg(
        *[
            F.avg((F.col("score") >= float(threshold)).cast("int"))
            for threshold in thresholds
        ]
    )
    web_fractions = np.array(fractions_df.first())
    trusted_fractions = (trusted >= thresholds[:, None]).mean(axis=1)
    best_index = (
        (web_fractions + _CONFIDENCE / math.sqrt(len(trusted))) / trusted_fractions
    ).argmin()
    return min(float(web_fractions[best_index] / trusted_fractions[best_index]), 1.0)


def _train_epoch(
    model: QualityModel,
    positives: np.ndarray,
    train_df: DataFrame,
    gradient_fn: LossGradients,
    seed: int = 0,
) -> QualityModel:
    """Run SGD on each partition and average the resulting models. ``positives`` is the bounded trusted sample."""
    broadcast_positives = train_df.sparkSession.sparkContext.broadcast(positives)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        web = _to_feature_matrix(
            pa.chunked_array(
                [batch["features"] for batch in batches], pa.binary()
            ).sort()
        )
        if len(web):
            weights = _run_local_sgd(
                model,
                broadcast_positives.value,
                web,
                gradient_fn,
                np.random.default_rng(seed),
            )
            yield pa.record_batch(
                {
                    "input": np.arange(len(weights)),
                    "weight": weights,
                    "n": [len(web)] * len(weights),
                }
            )

    partition_weights = train_df.mapInArrow(
        train_partition, "input long, weight double, n long"
    )
    avg_weights = (
        partition_weights.groupBy("input")
        .agg(F.sum(F.col("weight") * F.col("n")) / F.sum("n"))
        .collect()
    )
    return replace(
        model, weights=np.array([weight for _, weight in sorted(avg_weights)])
    )


def _run_local_sgd(
    model: QualityModel,
    positives: np.ndarray,
    web: np.ndarray,
    gradient_fn: LossGradients,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run stochastic gradient descent with momentum, visiting every row of ``web`` at least once."""
    n_steps = max(math.ceil(len(web) / _BATCH), _MIN_STEPS)
    weights = model.weights.astype(np.float32)
    velocity = 0
    for batch_indices in np.resize(rng.permutation(len(web)), (n_steps, _BATCH)):
        trusted = model.inputs(rng.choice(positives, _BATCH))
        unlabelled = model.inputs(web[batch_indices])
        trusted_grad, web_grad = gradient_fn(trusted @ weights, unlabelled @ weights)
        velocity = (
            _MOMENTUM * velocity
            + trusted_grad @ trusted
            + web_grad @ unlabelled
            + _WEIGHT_DECAY * weights
        )
        weights = weights - _LEARNING_RATE * velocity
    return weights.astype(np.float64)


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_blobs(features, FEATURE_DTYPE).reshape(-1, N_FEATURES)
