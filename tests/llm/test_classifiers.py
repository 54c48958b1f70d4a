"""Tests for the toxicity and quality classifiers: parameter estimation and accuracy on held-out labels."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tailfin.llm import quality_classifier, toxicity
from tailfin.llm.label_model import LabelModel
from tailfin.llm.labels import sample_labelled_texts, sigmoid, training_labels
from tailfin.llm.terms import find_terms
from tailfin.llm.voters import LEXICONS
from tests.llm.corpora import (
    make_df,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
)


def compute_holdout_accuracy(
    report_df, labels: dict, label_col: str, threshold: float
) -> float:
    rows = report_df.collect()
    assert report_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    return np.mean(
        [
            row.predicted == labels[row.doc_id][label_col]
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )


def test_training_sample_is_capped_and_excludes_holdout(spark):
    labels_df = spark.createDataFrame(
        [*((n, n % 2) for n in range(100)), (None, 1), (1, None)],
        "doc_id long, toxic int",
    )
    documents_df = make_df(spark, [(n % 100, make_prose(n, 5)) for n in range(200)])
    ids = [
        row.doc_id
        for row in sample_labelled_texts(
            documents_df, training_labels(labels_df, "toxic"), 30
        ).collect()
    ]
    assert len(ids) == len(set(ids)) == 30
    assert all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


def test_find_terms_ignores_case_and_punctuation():
    texts = ["skipped", "“Idiots”, IDIOT!", "", "idiom—clown's", "ÉTÉ id"]
    terms = ["idiot", "idi*", "clown", "été*", "id"]
    matches = set(zip(*find_terms(pa.array(texts)[1:], terms)))
    assert matches == {
        (row_index, term_index)
        for row_index, text in enumerate(texts[1:])
        for term_index, term in enumerate(terms)
        if re.search(rf"\b{term.replace('*', '.*')}\b", text.lower())
    }


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    sensitivity = np.array([0.9, 0.7, 0.6, 0.8, 0.5, 0.7])
    false_positive_rate = np.array([0.02, 0.05, 0.01, 0.1, 0.03, 0.15])
    votes = rng.random((len(y_true), 6)) < np.where(
        y_true[:, None], sensitivity, false_positive_rate
    )
    votes = np.column_stack(
        [votes, votes[:, 5] ^ (rng.random(len(y_true)) < 0.02)]
    ).astype(np.int8)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert model.prior[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        (votes == y_true[:, None]).mean(axis=0), abs=0.01
    )
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 0, 1, 1]])) < 0.05


@pytest.mark.parametrize("with_labels", [False, True])
def test_toxicity_model_learns_out_of_lexicon_slurs(spark, with_labels):
    # The slurs are synthetic. Without labels, they can only be learnt from co-occurrence with known insults.
    rng = random.Random(0)
    slurs = ["zorblat", "kwyjib", "vexnog"]
    lexicons = (
        [[""]]
        if with_labels
        else [LEXICONS[name] for name in ("insults", "belittling", "contempt")]
    )
    train_rows = [
        (
            n,
            " ".join(
                [
                    make_prose(n),
                    *map(rng.choice, [slurs, *lexicons] if n % 6 == 0 else []),
                ]
            ),
        )
        for n in range(240)
    ]
    labels = (
        [(n, int(n % 6 == 0)) for n in range(150)] + [(None, 1), (9005, None)]
        if with_labels
        else []
    )
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    model = toxicity.fit_toxicity(
        make_df(spark, train_rows + make_edge_case_rows()), labels
    )
    test_rows = [
        (1, f"{make_prose(500)} Kwyjib!"),
        (2, f"{make_prose(501, 30_000)} zorblat"),
        (3, make_prose(502)),
        (4, make_low_quality_text(0)),
    ]
    test_rows += make_edge_case_rows()
    scores = model.score(make_df(spark, test_rows)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in test_rows)
    assert {row.doc_id for row in scores if row.score >= 0.5} == {1, 2}


def test_toxicity_holdout_accuracy(spark, sample_dir, sample_labels):
    assert (
        compute_holdout_accuracy(
            toxicity.toxicity_report(spark, sample_dir), sample_labels, "toxic", 0.5
        )
        > 0.96
    )


def test_non_negative_risk_gradients():
    def negative_class_risk(trusted, web):
        return sigmoid(web).mean() - 0.6 * sigmoid(trusted).mean()

    def risk(trusted, web):
        return 0.6 * sigmoid(-trusted).mean() + negative_class_risk(trusted, web)

    trusted = np.array([0.3, -1.0])
    web = np.array([0.5, 2.0])
    delta = np.array([1e-6, 0])
    trusted_grad, web_grad = quality_classifier.non_negative_risk_slopes(
        0.6, trusted, web
    )
    assert trusted_grad[0] == pytest.approx(
        (risk(trusted + delta, web) - risk(trusted, web)) / 1e-6, rel=1e-4
    )
    assert web_grad[0] == pytest.approx(
        (risk(trusted, web + delta) - risk(trusted, web)) / 1e-6, rel=1e-4
    )
    trusted_grad, web_grad = quality_classifier.non_negative_risk_slopes(
        0.6, trusted, web - 5
    )
    assert (
        0
        > negative_class_risk(trusted - trusted_grad, web - 5 - web_grad)
        > negative_class_risk(trusted, web - 5)
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_quality_model_learns_without_negative_examples(spark, prior):
    rows = [
        (n, make_prose(n) if n < 600 * prior else make_low_quality_text(n))
        for n in range(600)
    ]
    web_df = quality_classifier.extract_document_features(
        make_df(spark, rows)
    ).checkpoint()
    trusted_df = quality_classifier.extract_document_features(
        make_df(spark, [(n, make_prose(-n)) for n in range(1, 400)])
    )
    model = quality_classifier.fit_quality(trusted_df, web_df)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        np.mean(
            [
                (row.score >= 0.3) == (row.doc_id < 600 * prior)
                for row in model.score(web_df).collect()
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize("n_trusted", [0, 20])
def test_every_edge_case_row_gets_a_quality_score(spark, n_trusted):
    trusted_df = make_df(spark, [(n, make_prose(n)) for n in range(n_trusted)])
    scores = quality_classifier.score_quality(
        make_df(spark, make_edge_case_rows()), trusted_df
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 if n_trusted else row.score == 0.5 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (9001, 9002)}) == 1


def test_quality_holdout_accuracy(spark, sample_dir, sample_labels):
    report_df = quality_classifier.quality_score_report(spark, sample_dir)
    assert compute_holdout_accuracy(report_df, sample_labels, "quality", 0.3) > 0.97


def test_empty_input(spark, no_documents):
    model = toxicity.fit_toxicity(
        no_documents, spark.createDataFrame([], "doc_id long, label int")
    )
    assert model.score(no_documents).collect() == []
    assert model.score(make_df(spark, [(1, "text")])).first().score < 0.1
    assert quality_classifier.score_quality(no_documents, no_documents).collect() == []
