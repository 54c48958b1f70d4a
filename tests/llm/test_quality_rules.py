"""Test the base quality metrics against reference SQL, and the divergence rules on clean and low-quality text."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tailfin.llm import quality_rules
from tests.llm.corpora import (
    make_df,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    make_arrow_table,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_base_metrics_match_sql_on_edge_case_rows(spark, sql_rows):
    rng = random.Random(0)
    fragments = ["a", "b", "b", "#", "<é>", " ", " ", " ", "\n", "\r\n", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(60)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(40)]
    # Boundary cases: a repeated-word ratio of exactly 20%, then just above it.
    texts += [
        " ".join(["a b c d e", *map(str, range(size)), "a b c d e"])
        for size in (40, 39)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    quality_df = quality_rules.assess_quality(make_df(spark, rows))
    assert collect_sorted_rows(quality_df, *BASE_COLUMNS) == sql_rows(
        quality_rules.BASE_RULES_SQL, make_arrow_table(rows)
    )


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(probs):
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    p = np.array([3, 1, 0]) / 4
    q = np.array([1, 1, 2]) / 4
    pairs = [
        ([3, 1, 0], [1, 1, 2]),
        ([1, 2, 3], [2, 4, 6]),
        ([1, 0, 0], [0, 1, 1]),
        ([0, 0, 0], [1, 1, 1]),
    ]
    distances_df = spark.range(1).select(
        *[quality_rules.jensen_shannon_distance(*map(F.lit, pair)) for pair in pairs]
    )
    expected = np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)
    assert list(distances_df.first()) == pytest.approx([expected, 0, 1, None])


def test_keeps_clean_texts_and_drops_divergent_texts(spark):
    clean_rows = [
        (n, make_prose(n, 10 + 7 * n, lang), lang)
        for n in range(60)
        for lang in [("en", "de")[n % 2]]
    ]
    clean_rows += [
        (60, make_prose(60, 300, "de"), None),
        (61, make_prose(61, 300), "rare"),
        (None, make_prose(62), "en"),
        clean_rows[0],
    ]
    low_quality_rows = [(100 + n, make_low_quality_text(n), "en") for n in range(8)] + [
        (108, make_low_quality_text(0), None),
        (109, None, "en"),
    ]
    mislabelled_rows = [(110, make_prose(110, 300, "de"), "en")]
    # Duplicates of one low-quality text dominate their language but must not become its reference distribution.
    duplicate_rows = [(200 + n, make_low_quality_text(1), "de") for n in range(100)]
    documents_df = make_df(
        spark, [*clean_rows, *low_quality_rows, *mislabelled_rows, *duplicate_rows]
    )
    filtered_df = quality_rules.drop_low_quality(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_df(spark, clean_rows)
    )


def test_report_matches_sql_and_labels(spark, sample_dir, sample_labels, sql_rows):
    report_df = quality_rules.quality_rule_report(spark, sample_dir)
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(report_df, *BASE_COLUMNS) == sql_rows(
        quality_rules.BASE_RULES_SQL, documents
    )
    rows = report_df.collect()
    assert not any(row.kept and row.base_failed for row in rows)
    eval_rows = [
        row for row in rows if row.doc_id in sample_labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == sample_labels[row.doc_id]["quality"] for row in eval_rows])
        > 0.99
    )


def test_empty_input(no_documents):
    assert quality_rules.assess_quality(no_documents.drop("lang")).collect() == []
