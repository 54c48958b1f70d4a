"""Labelled training examples for the classifiers, and the 20% holdout split of the corpus."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailfin.llm.corpus import fill_empty_string
from tailfin.session import checkpoint

FOLDS = 5


def is_held_out() -> Column:
    """Flag rows where the CRC-32 of ``doc_id``, cast to string, is divisible by five. Null ids are not held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label_col``, aliased to ``label``, for the rows that are not held out."""
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a sample of at most ``max_rows`` labelled documents.

    Ids are sampled by hash, so the sample is deterministic. Its size is bounded, so it is broadcast and only the
    sampled texts are shuffled. Rows with a null id or label are dropped. Duplicate ids produce one example, with the
    highest label.
    """
    valid_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    matched = documents.select("doc_id", fill_empty_string("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return checkpoint(
        matched.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to the probability of label 1, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def build_score_report(scores: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1 when ``score >= threshold``."""
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
