"""Standalone jobs for each segmentation and classification step over the airline profiles."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.analytics.features import score_airlines
from tailfin.ml.classifier import (
    CLUSTER_MODEL,
    LABEL_MODEL,
    NEIGHBOURS,
    SegmentClassifier,
    confusion_matrix,
    evaluate,
    hold_out,
)
from tailfin.ml.kmeans import fit_kmeans
from tailfin.ml.neighbours import nearest_peers
from tailfin.ml.pca import Projection
from tailfin.ml.points import FEATURES, coordinates, fit_moments
from tailfin.ml.segmentation import ELBOW_RANGE, SEGMENTS, save_elbow
from tailfin.ml.split import split_by_label
from tailfin.operators.columns import select_existing_columns
from tailfin.session import run_concurrently
from tailfin.settings import SEED
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace


def filter_labelled(scored_df: DataFrame) -> DataFrame:
    """Return airlines with an existing segment label; negative labels mark excluded airlines."""
    return scored_df.filter(F.col("cluster_label") >= 0)


def filter_unassigned(profiles_df: DataFrame) -> DataFrame:
    """Return airlines without a segment label, regardless of fleet size."""
    return profiles_df.filter(F.col("cluster_label").isNull())


def train_classifier(profiles_df: DataFrame) -> SegmentClassifier:
    """Fit a scaler and a classifier on all scored, labelled profiles."""
    labelled_df = filter_labelled(score_airlines(profiles_df))
    return SegmentClassifier.fit(
        labelled_df, fit_moments(labelled_df).scaler, "profile_id", "cluster_label"
    )


def _read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_airlines(read_table(spark, data_dir, "airline_profiles"))


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_df = _read_scored(spark, data_dir)
    return fit_moments(scored_df).scaler.transform(scored_df)


def feature_standardise(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise the four features of the scored airlines and save the fitted scaler."""
    scored_df = _read_scored(spark, data_dir)
    scaler = fit_moments(scored_df).scaler
    scaler.save(Workspace(spark, out_dir))
    z_score_cols = [
        value.alias(f"z_{name}") for value, name in zip(coordinates(), FEATURES)
    ]
    return scaler.transform(scored_df).select("profile_id", *z_score_cols)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the scored airlines onto their first two principal components."""
    scored_df = _read_scored(spark, data_dir)
    moments = fit_moments(scored_df)
    return (
        Projection.fit(moments)
        .transform(moments.scaler.transform(scored_df))
        .select("profile_id", "pca_1", "pca_2")
    )


def kmeans_segments(
    spark: SparkSession, data_dir: str, segments: int = SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Cluster the scored airlines with k-means, keeping the best of ten initialisations."""
    points_df = _read_points(spark, data_dir)
    clustering = fit_kmeans(points_df, [segments], seed=seed)[segments]
    return clustering.transform(points_df).select(
        "profile_id", "cluster", "centre_distance"
    )


def kmeans_elbow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Compute and save the elbow curve (inertia for k = 1 to 9) used to choose the number of segments."""
    curve = save_elbow(
        fit_kmeans(_read_points(spark, data_dir), ELBOW_RANGE, seed=seed),
        Workspace(spark, out_dir),
    )
    return spark.createDataFrame(
        pa.table(curve, schema=pa.schema({"k": pa.int32(), "inertia": pa.float64()}))
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the labelled airlines 80/20 into training and test sets, stratified by segment."""
    labelled_df = filter_labelled(_read_scored(spark, data_dir)).select(
        "profile_id", "cluster_label"
    )
    return split_by_label(labelled_df, "profile_id", "cluster_label", seed)


def nearest_airlines(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Find each scored airline's nearest neighbours by size, diversity and modernity."""
    return nearest_peers(_read_points(spark, data_dir), "profile_id", k)


def approx_nearest_airlines(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Find each scored airline's approximate nearest neighbours in a single pass, with high recall."""
    return nearest_peers(_read_points(spark, data_dir), "profile_id", k, exact=False)


def knn_holdout_predictions(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Train the classifier on 80% of the labelled airlines and predict the held-out 20%."""
    scored_df = _read_scored(spark, data_dir)
    labelled_df = select_existing_columns(
        filter_labelled(scored_df), ["profile_id", "cluster_label", *FEATURES]
    )
    moments, split_df = run_concurrently(
        spark,
        lambda: fit_moments(scored_df),
        lambda: split_by_label(labelled_df, "profile_id", "cluster_label", seed),
    )
    _, predictions_df = hold_out(
        split_df, moments.scaler, "profile_id", "cluster_label"
    )
    return predictions_df.select("profile_id", "cluster_label", "split", "predicted")


def knn_confusion_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Evaluate the classifier on the held-out airlines, and save its accuracy and confusion matrix."""
    predictions_df = knn_holdout_predictions(spark, data_dir, seed)
    return confusion_matrix(
        evaluate(predictions_df, "cluster_label", Workspace(spark, out_dir))
    )


def segment_new_airlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, train: bool = True
) -> DataFrame:
    """Predict a segment for every unassigned airline using the saved scaler and classifier.

    If ``train`` is true, both are first fitted on the labelled airlines and saved. Otherwise they
    must already exist in ``out_dir``.
    """
    profiles_df = read_table(spark, data_dir, "airline_profiles")
    workspace = Workspace(spark, out_dir)
    if train:
        train_classifier(profiles_df).save(workspace, LABEL_MODEL)
    return SegmentClassifier.load(workspace, LABEL_MODEL).predict(
        filter_unassigned(profiles_df), "profile_id"
    )


def predict_segment(
    spark: SparkSession,
    out_dir: str,
    fleet_size: float,
    diversity_score: float,
    modernity_index: float,
    new_gen_share: float,
    model: str | None = None,
) -> DataFrame:
    """Predict a single airline's segment from its features using a model saved in ``out_dir``.

    Defaults to the classifier trained on k-means clusters, falling back to the one trained on assigned labels.
    """
    workspace = Workspace(spark, out_dir)
    model = model or (
        CLUSTER_MODEL if workspace.model(CLUSTER_MODEL).exists() else LABEL_MODEL
    )
    feature_values = (fleet_size, diversity_score, modernity_index, new_gen_share)
    airline_df = spark.createDataFrame([tuple(map(float, feature_values))], FEATURES)
    return SegmentClassifier.load(workspace, model).predict(airline_df, *FEATURES)
