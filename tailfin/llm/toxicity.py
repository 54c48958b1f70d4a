"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Lexicon and regex voters (labelling functions) flag documents. Labelled examples, if available, are mined for
   additional lexicons that cover the corpus's own languages and slang.
2. Votes are counted over *all* documents, and a generative label model uses the counts to estimate the voters'
   accuracies and correlations. This gives every document a posterior label.
3. A linear classifier over words and stems is trained on those posteriors. It generalises to terms that no voter
   covers, and it alone produces the final score, using only the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.batches import map_text_batches
from tailfin.llm.corpus import read_corpus_table
from tailfin.llm.label_model import LabelModel
from tailfin.llm.labels import (
    sample_labelled_texts,
    build_score_report,
    sigmoid,
    training_labels,
)
from tailfin.llm.terms import TermIncidence, find_terms, select_predictive_terms
from tailfin.llm.voters import LEXICONS, PATTERNS, Voters, mine_lexicons
from tailfin.session import checkpoint

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 15_000
MAX_TERMS = 2_000

_L1_PENALTY, _LEAST_WEIGHT = 0.5, 1.0
_SWEEPS, _NEWTON_STEPS = 8, 20


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier's ``bias`` and term ``weights``, with the ``voters`` and ``label_model`` used to train it."""

    bias: float
    weights: dict[str, float]
    voters: Voters
    label_model: LabelModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for every row, including duplicates and rows with a null id.

        Each term counts once regardless of position, so long texts do not dilute abuse. Identical texts get identical
        scores, and null or empty texts get the minimum score. Empty input returns an empty DataFrame.
        """
        bias = self.bias
        terms = list(self.weights)
        weights = np.fromiter(self.weights.values(), float)

        def score_batch(texts: pa.Array) -> np.ndarray:
            rows, term_ids = find_terms(texts, terms)
            return sigmoid(bias + np.bincount(rows, weights[term_ids], len(texts)))

        return map_text_batches(documents, score_batch, "score", "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(LEXICONS, PATTERNS),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on all ``documents`` and on ``labels`` (``doc_id`` and a 0/1 ``label``; may be empty).

    Lexicon mining uses at most ``max_examples`` labelled documents, and classifier training at most that many
    posterior labels. Each uses at most ``max_terms`` terms. Null labels and ids are ignored, and an id with
    conflicting labels is treated as toxic. Without any training signal, every text gets the same low score.
    """
    gold_labels = (
        labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").cast("double").alias("label"))
    )
    labelled_texts = sample_labelled_texts(documents, gold_labels, max_examples)
    examples = select_predictive_terms(
        labelled_texts, max_terms, min_precision=0.9, min_positives=3
    )
    mined_lexicons = mine_lexicons(
        examples, min_gain=max(2, examples.labels.sum() / 200)
    )
    voters = Voters({**voters.lexicons, **mined_lexicons}, voters.patterns)

    doc_ballots = (
        map_text_batches(documents, voters.ballots, "ballot", "long")
        .groupBy("doc_id", "ballot")
        .count()
    )
    ballots = checkpoint(doc_ballots.join(gold_labels, "doc_id", "left"))
    ballot_counts = (
        ballots.groupBy("ballot", "label").agg(F.sum("count").alias("count")).toArrow()
    )
    ballot_counts = ballot_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    vote_masks, observed_labels, counts = (
        column.to_numpy() for column in ballot_counts.columns
    )
    label_model = LabelModel.fit(voters.votes(vote_masks), counts, observed_labels)

    @F.arrow_udf("double")
    def posterior(ballot: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(voters.votes(ballot.to_numpy())))

    weak_labels = ballots.select(
        "doc_id", F.coalesce("label", posterior("ballot")).alias("label")
    )
    training_texts = sample_labelled_texts(documents, weak_labels, max_examples)
    bias, weights = _fit_linear(
        select_predictive_terms(
            training_texts, max_terms, min_precision=0.5, min_positives=2.5
        )
    )
    return ToxicityModel(bias, weights, voters, label_model)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents,
        training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic"),
    )
    return build_score_report(model.score(documents), TOXICITY_THRESHOLD)


def _fit_linear(examples: TermIncidence) -> tuple[float, dict[str, float]]:
    """Select terms with a lasso, refit them with feature dropout, and return the bias and term weights.

    Abusive terms tend to co-occur, so the first fit may leave each too weak to flag a text on its own. The second fit
    therefore augments the data with copies of every example that have all but one term dropped.
    """
    _, weights = _fit_lasso(examples)
    labels, rows_by_term = [examples.labels], {}
    for term in weights:
        rows = examples.rows_with[term]
        n_examples = sum(map(len, labels))
        rows_by_term[term] = np.append(rows, n_examples + np.arange(len(rows)))
        labels.append(examples.labels[rows])
    return _fit_lasso(TermIncidence(np.concatenate(labels), rows_by_term))


def _fit_lasso(examples: TermIncidence) -> tuple[float, dict[str, float]]:
    """Fit an L1-regularised logistic regression to probabilistic labels by coordinate descent.

    Weights are constrained to be non-negative so that padding a text with benign words cannot hide abuse.
    """
    labels = examples.labels
    weights = dict.fromkeys(examples.rows_with, 0.0)
    bias, logits = 0.0, np.zeros(len(labels))
    for _ in range(_SWEEPS):
        # A pseudo-example with no terms and a near-zero label keeps the bias finite.
        bias = _minimise_coordinate(bias, np.append(logits, 0), np.append(labels, 0.05))
        for term, rows in examples.rows_with.items():
            logits[rows] -= weights[term]
            weights[term] = _minimise_coordinate(
                weights[term], logits[rows] + bias, labels[rows], _L1_PENALTY, least=0.0
            )
            logits[rows] += weights[term]
    return bias, {
        term: weight for term, weight in weights.items() if weight >= _LEAST_WEIGHT
    }


def _minimise_coordinate(
    value: float,
    offset: np.ndarray,
    labels: np.ndarray,
    penalty: float = 0,
    least: float = -np.inf,
) -> float:
    """Optimise one coefficient, given the fixed logits ``offset``, using Newton steps clipped to [-1, 1]."""
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(offset + value)
        step = (predicted.sum() - labels.sum() + penalty) / (
            predicted @ (1 - predicted) + 1e-12
        )
        previous = value
        value = max(value - max(-1.0, min(float(step), 1.0)), least)
        if abs(value - previous) < 1e-3:
            break
    return value
