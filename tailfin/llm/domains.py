"""A naive Bayes domain classifier for text, trained and applied using only built-in expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailfin.llm.corpus import array_sum, let, fill_empty_string, split_words
from tailfin.operators.columns import nested_literal

OTHER_DOMAIN = "(other)"

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model holding each domain's log prior and its log likelihood for every word hash bucket."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]

    @classmethod
    def fit(
        cls, examples: DataFrame, domains: Sequence[str], n_buckets: int = 8192
    ) -> "DomainClassifier":
        """Fit the model on hashed word counts from ``examples``, which has ``text`` and ``domain`` columns.

        Unlisted domains are grouped as :data:`OTHER_DOMAIN`, so ``domains`` and ``n_buckets`` bound the model size.
        Examples with no domain or no words are ignored, and domains with no examples are omitted.
        """
        domain = F.when(F.col("domain").isin(list(domains)), F.col("domain")).otherwise(
            OTHER_DOMAIN
        )
        words = examples.dropna(subset="domain").select(
            domain.alias("domain"),
            F.posexplode(
                _hash_words_to_buckets(
                    split_words(fill_empty_string("text")), n_buckets
                )
            ).alias("place", "bucket"),
        )
        bucket_counts = words.groupBy("domain", "bucket").agg(
            F.count("*"), F.count_if(F.col("place") == 0)
        )
        word_counts, doc_counts = {}, {}
        for label, bucket, n_words, n_first_words in bucket_counts.collect():
            word_counts.setdefault(label, [_SMOOTHING] * n_buckets)[bucket] += n_words
            doc_counts[label] = doc_counts.get(label, 0) + n_first_words
        labels = sorted(word_counts)
        return cls(
            labels,
            _log_probabilities([doc_counts[label] for label in labels]),
            [_log_probabilities(word_counts[label]) for label in labels],
        )

    def posteriors(self, words: Column) -> Column:
        """Return the probability of each of :attr:`domains` given an array of words, or the priors if it is empty.

        Words are far from independent, so the log likelihood is divided by the square root of the word count.
        Otherwise even a text split evenly between two domains would be assigned entirely to one of them.
        """
        if not self.domains:
            return nested_literal([], "array<double>")

        def compute_logits(buckets: Column) -> Column:
            def score_domain(log_prior: Column, log_probs: Column) -> Column:
                log_likelihood = F.aggregate(
                    buckets, F.lit(0.0), lambda acc, bucket: acc + log_probs[bucket]
                )
                return log_prior + log_likelihood / F.sqrt(
                    F.greatest(F.size(buckets), F.lit(1))
                )

            log_probs_by_domain = nested_literal(
                self.log_likelihoods, "array<array<double>>"
            )
            return F.zip_with(
                nested_literal(self.log_priors, "array<double>"),
                log_probs_by_domain,
                score_domain,
            )

        return let(
            let(
                _hash_words_to_buckets(words, len(self.log_likelihoods[0])),
                compute_logits,
            ),
            _softmax,
        )


def _hash_words_to_buckets(words: Column, n_buckets: int) -> Column:
    """Hash each word to a bucket, keeping duplicates: a long text hits every bucket, so only counts are informative."""
    return F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(n_buckets)))


def _log_probabilities(counts: list[float]) -> list[float]:
    total = sum(counts)
    return [round(math.log(count / total), 3) for count in counts]


def _softmax(logits: Column) -> Column:
    exp_logits = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    return let(
        array_sum(exp_logits),
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )
