"""Test domain posteriors and sampling rates against target weights and a NumPy projected gradient descent."""

from collections import Counter
from itertools import cycle, islice

import numpy as np
import pytest

from tailfin.llm import mixing
from tailfin.llm.domains import OTHER_DOMAIN, DomainClassifier
from tailfin.llm.mixing import Mixture
from tests.llm.corpora import make_df, make_edge_case_rows, make_prose

MONOLINGUAL_ROWS = [
    (n, make_prose(n, 200, lang), lang)
    for n in range(80)
    for lang in ["en" if n % 4 else "de"]
]
BILINGUAL_ROWS = [
    (100 + n, f"{make_prose(n, 3)} {make_prose(n, 3, 'de')}", None) for n in range(40)
]


@pytest.fixture(scope="module")
def classifier(spark):
    return DomainClassifier.fit(
        make_df(spark, MONOLINGUAL_ROWS[:40]).withColumnRenamed("lang", "domain"),
        ["en", "de", "fr"],
    )


def compute_token_shares(rows) -> dict[str, float]:
    total_tokens = sum(row.n_tokens for row in rows)
    domains = rows[0].posteriors
    return {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        / total_tokens
        for domain in domains
    }


def test_classifies_unseen_texts_and_meets_target_shares(spark, classifier):
    mixture = Mixture({"en": 1, "de": 3, "fr": 9}, budget=0.5)
    rows = sorted(
        mixing.mixing_rates(
            make_df(spark, MONOLINGUAL_ROWS[40:] + BILINGUAL_ROWS), classifier, mixture
        ).collect()
    )
    assert [row.domain for row in rows[:40]] == [
        lang for _, _, lang in MONOLINGUAL_ROWS[40:]
    ]
    assert sum(0.1 < row.posteriors["en"] < 0.9 for row in rows[40:]) > 20
    assert compute_token_shares(rows) == pytest.approx(
        {"en": 0.125, "de": 0.375}, abs=1e-4
    )


@pytest.mark.parametrize("weights", [{"de": 1}, {"en": 1, "de": 4}])
def test_infeasible_targets_yield_constrained_least_squares_fit(
    spark, classifier, weights
):
    mixture = Mixture(weights, max_rate=2, max_steps=6)
    rows = mixing.mixing_rates(
        make_df(spark, MONOLINGUAL_ROWS + BILINGUAL_ROWS), classifier, mixture
    ).collect()
    n_tokens = np.array([row.n_tokens for row in rows])
    posteriors = np.array([[*row.posteriors.values()] for row in rows])
    targets = (
        np.array([weights.get(domain, 0) for domain in rows[0].posteriors])
        / sum(weights.values())
        * n_tokens.sum()
    )
    rates = np.ones(len(rows))
    for _ in range(6):
        rates = (
            rates
            - posteriors
            @ (((rates * n_tokens) @ posteriors - targets) / (n_tokens @ posteriors))
        ).clip(0, 2)
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-3)


def test_upsamples_rare_language_to_target_weight(spark, classifier):
    documents_df = make_df(
        spark,
        [row for row in MONOLINGUAL_ROWS if row[2] == "en"] + MONOLINGUAL_ROWS[:1],
    )
    rows = mixing.mixing_rates(
        documents_df, classifier, mixing.LANGUAGE_MIXTURE
    ).collect()
    assert compute_token_shares(rows) == pytest.approx(
        {"en": 0.45 / 0.65, "de": 0.2 / 0.65}, abs=1e-4
    )


def test_replicates_edge_case_rows_by_sampling_rate(spark, classifier):
    documents_df = make_df(spark, MONOLINGUAL_ROWS + make_edge_case_rows())
    mixture = Mixture({"en": 9, "de": 1})
    rate_rows = mixing.mixing_rates(documents_df, classifier, mixture).collect()
    assert len(rate_rows) == len(MONOLINGUAL_ROWS + make_edge_case_rows()) and all(
        abs(row.copies - row.rate) < 1 for row in rate_rows
    )
    assert [
        row.posteriors["en"] for row in rate_rows if row.doc_id == 9001
    ] == pytest.approx([0.75], abs=1e-3)
    mixed_df = mixing.mix(documents_df.repartition(5), classifier, mixture)
    assert mixed_df.dtypes == documents_df.dtypes
    expected = Counter(row.doc_id for row in rate_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


@pytest.mark.parametrize(
    ("examples", "domains"), [([], []), ([(1, "some words", "xx")], [OTHER_DOMAIN])]
)
def test_keeps_each_document_once_without_known_domains(spark, examples, domains):
    classifier = DomainClassifier.fit(
        make_df(spark, examples).withColumnRenamed("lang", "domain"), ["en"]
    )
    rates_df = mixing.mixing_rates(
        make_df(spark, MONOLINGUAL_ROWS[:3]), classifier, Mixture({"en": 1})
    )
    assert classifier.domains == domains
    assert rates_df.select("rate", "copies").collect() == [(1.0, 1)] * 3


def test_report_matches_language_weights(spark, sample_dir):
    rows = mixing.mixing_report(spark, sample_dir).collect()
    assert compute_token_shares(rows) == pytest.approx(
        mixing.LANGUAGE_MIXTURE.weights, abs=1e-4
    )
    language_by_id = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    assert np.mean([row.domain == language_by_id[row.doc_id] for row in rows]) > 0.93


def test_classifies_very_long_texts_correctly(spark, data_root):
    documents_df = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    texts = documents_df.select("lang", "text").dropna().collect()
    languages = list(mixing.LANGUAGE_MIXTURE.weights)
    rows = []
    for language in languages:
        words = (
            word for lang, text in texts if lang == language for word in text.split()
        )
        rows.append((len(rows), " ".join(islice(cycle(words), 200_000)), language))
    rates_df = mixing.mixing_rates(
        make_df(spark, rows), mixing.language_classifier(documents_df), Mixture({})
    )
    true_label_posteriors = [
        row.posteriors[languages[row.doc_id]] for row in sorted(rates_df.collect())
    ]
    assert true_label_posteriors == pytest.approx([1] * len(languages), abs=0.01)


def test_empty_input(no_documents, classifier):
    assert (
        mixing.mixing_rates(no_documents, classifier, Mixture({"en": 1})).collect()
        == []
    )
