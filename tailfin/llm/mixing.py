"""Resample a corpus to target domain weights when domain membership is probabilistic.

A classifier assigns posteriors ``p[i, d]`` to document ``i``, which has ``t[i]`` tokens. With sampling rates ``r[i]``,
the expected token count of domain ``d`` is ``sum(r[i] * t[i] * p[i, d])``. The rates are fitted by projected gradient
descent on the squared error against the targets: each step moves every rate against its gradient and clips it to
``0..max_rate``.

A document's gradient is the dot product of its posteriors and a small vector shared by all documents. Each step is
therefore a single aggregation over the posteriors, and the rates are recomputed from those vectors rather than stored.
Only built-in expressions are used, and no text is shuffled. Tokens are words split on ASCII whitespace.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.corpus import (
    array_sum,
    fill_empty_string,
    read_corpus_table,
    pack_row_struct,
    split_words,
)
from tailfin.llm.domains import DomainClassifier
from tailfin.llm.labels import sample_labelled_texts
from tailfin.operators.columns import nested_literal, evaluate_once, with_defaults
from tailfin.session import checkpoint

log = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class Mixture:
    """Target domain ``weights`` for a sample of ``budget`` times the corpus's token count.

    Weights are relative. The weight of a domain unknown to the classifier is redistributed among the others, and a
    known domain without a weight has a target of zero. Rates are unbounded unless ``max_rate`` is set. Fitting stops
    when the expected totals are within ``tolerance`` times the sample size of their targets, when they stop changing,
    or after ``max_steps``.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        if min(self.budget, self.max_rate, *self.weights.values()) < 0:
            raise ValueError(
                "Weights, the budget and the highest rate must not be negative"
            )


LANGUAGE_MIXTURE = Mixture({"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15})


def mixing_rates(
    documents: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, most likely ``domain``, ``posteriors``, ``rate`` and ``copies``.

    ``copies`` is the rate after unbiased stochastic rounding, using a hash of the id, text and seed. Texts are not
    truncated; a null or empty text has no tokens, and its posteriors equal the priors. Ties between domains go to the
    first by name. Duplicate rows are each counted and get the same result. If the classifier knows none of the weighted
    domains, every rate equals the budget. Infeasible targets are approximated as closely as possible and logged.
    Empty input yields empty output.
    """
    with_rates = _with_sampling_rates(documents, F.col("doc_id"), classifier, mixture)
    domain_names = nested_literal(classifier.domains, "array<string>")
    predicted_domain = F.get(
        domain_names,
        (F.array_position("shares", F.array_max("shares")) - 1).cast("int"),
    )
    posteriors = F.map_from_arrays(domain_names, "shares")
    with_domains = with_rates.withColumns(
        {"domain": predicted_domain, "posteriors": posteriors}
    )
    return with_domains.select(
        "doc_id", "n_tokens", "domain", "posteriors", "rate", "copies"
    )


def mix(
    documents: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Return the resampled corpus: each row, with all its columns, repeated ``copies`` times (see :func:`mixing_rates`)."""
    with_rates = _with_sampling_rates(documents, pack_row_struct(), classifier, mixture)
    return with_rates.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def language_classifier(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainClassifier:
    """Fit a classifier for the :data:`LANGUAGE_MIXTURE` domains on up to ``max_examples`` documents with a ``lang``."""
    with_lang = with_defaults(documents, {"lang": F.lit(None)})
    labels = with_lang.select("doc_id", F.col("lang").cast("string").alias("label"))
    examples = sample_labelled_texts(documents, labels, max_examples).withColumnRenamed(
        "label", "domain"
    )
    return DomainClassifier.fit(examples, list(LANGUAGE_MIXTURE.weights))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, with the sampling rate and copy count that meet the target weights."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mixing_rates(documents, language_classifier(documents), LANGUAGE_MIXTURE)


def _with_sampling_rates(
    documents: DataFrame,
    passthrough_col: Column,
    classifier: DomainClassifier,
    mixture: Mixture,
) -> DataFrame:
    """Return ``passthrough_col`` with ``n_tokens``, ``shares`` (the posteriors as an array), ``rate`` and ``copies``."""
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text", F.lit(mixture.seed)), 11
    ) / float(1 << 53)
    texts = documents.select(
        passthrough_col,
        uniform_draw.alias("lot"),
        fill_empty_string("text").alias("text"),
    )
    scored = evaluate_once(texts, "words", split_words(F.col("text"))).withColumns(
        {
            "n_tokens": F.size("words").cast("long"),
            "shares": classifier.posteriors(F.col("words")),
        }
    )
    doc_stats = checkpoint(scored.drop("text", "words"))
    steps = _run_gradient_descent(
        checkpoint(doc_stats.select("n_tokens", "shares")), classifier.domains, mixture
    )
    with_rates = evaluate_once(doc_stats, "rate", _sampling_rate(steps, mixture))
    return with_rates.withColumn(
        "copies", F.floor(F.col("rate") + F.col("lot")).cast("int")
    )


def _sampling_rate(steps: list[list[float]], mixture: Mixture) -> Column:
    """Return a document's sampling rate after the given gradient steps, clipping to the allowed range after each."""

    def apply_step(rate: Column, step: Column) -> Column:
        updated_rate = rate - array_sum(
            F.zip_with("shares", step, lambda posterior, delta: posterior * delta)
        )
        return F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(mixture.max_rate))
        )

    initial_rate = F.lit(float(min(mixture.budget, mixture.max_rate)))
    return F.aggregate(
        nested_literal(steps, "array<array<double>>"), initial_rate, apply_step
    )


def _run_gradient_descent(
    doc_stats: DataFrame, domains: list[str], mixture: Mixture
) -> list[list[float]]:
    """Run projected gradient descent and return the shared update vector of each step.

    The loss is the sum of ``residuals[d] ** 2 / available_tokens[d]``, where ``available_tokens`` is each domain's token
    count at rate 1, and each rate is weighted by its document's token count. Because posteriors sum to 1, the gradient
    has a Lipschitz constant of exactly 1, so the full step ``residuals / available_tokens`` is safe without a line search.
    """
    weights = [mixture.weights.get(domain, 0) for domain in domains]
    if not any(weights):
        return []

    def compute_expected_tokens(rate: Column) -> list[float]:
        sampled = evaluate_once(doc_stats, "sampled", rate * F.col("n_tokens"))
        domain_totals = sampled.agg(
            *[
                F.sum(F.col("sampled") * F.col("shares")[index])
                for index in range(len(domains))
            ]
        )
        return [total or 0.0 for total in domain_totals.first()]

    available_tokens = compute_expected_tokens(F.lit(1.0))
    sample_size = mixture.budget * sum(available_tokens)
    targets = [sample_size * weight / sum(weights) for weight in weights]
    expected, steps = [
        min(mixture.budget, mixture.max_rate) * tokens for tokens in available_tokens
    ], []
    last_change = math.inf
    while math.dist(expected, targets) > mixture.tolerance * sample_size:
        if (
            len(steps) == mixture.max_steps
            or last_change <= mixture.tolerance * sample_size / mixture.max_steps
        ):
            log.warning(
                "Mixing %s: %s tokens are expected, %s were wanted",
                domains,
                expected,
                targets,
            )
            break
        residuals = [total - target for total, target in zip(expected, targets)]
        steps.append(
            [
                residual / tokens if tokens else 0.0
                for residual, tokens in zip(residuals, available_tokens)
            ]
        )
        previous, expected = expected, compute_expected_tokens(
            _sampling_rate(steps, mixture)
        )
        last_change = math.dist(previous, expected)
    return steps
