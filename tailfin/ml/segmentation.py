"""End-to-end segmentation: cluster scored airlines, apply PCA, and train, evaluate and save a classifier."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tailfin.analytics.features import score_airlines
from tailfin.ml.classifier import CLUSTER_MODEL, evaluate, hold_out
from tailfin.ml.kmeans import Clustering, fit_kmeans
from tailfin.ml.pca import Projection
from tailfin.ml.points import POINT_COLUMN, fit_moments, with_all_features
from tailfin.ml.split import split_by_label
from tailfin.session import checkpoint, run_concurrently
from tailfin.settings import SEED
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace

SEGMENTS = 4
# Values of k evaluated for the elbow curve.
ELBOW_RANGE = range(1, 10)

CLUSTERS_TABLE = "airline_clusters"


def save_elbow(
    clusterings: Mapping[int, Clustering], workspace: Workspace
) -> dict[str, list]:
    """Save the elbow curve (inertia for each k) as a report and return it."""
    curve = {
        "k": list(ELBOW_RANGE),
        "inertia": [clusterings[k].inertia for k in ELBOW_RANGE],
    }
    workspace.report("elbow", curve)
    return curve


def segment_airlines(
    airlines_df: DataFrame,
    key: str,
    workspace: Workspace,
    num_segments: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Return the scored airlines with ``cluster``, ``pca_1``, ``pca_2``, ``split`` and, for test rows, ``predicted``.

    Writes the clustered airlines (as a table and as CSV), the scaler, the classifier, the elbow
    curve, and the classifier's accuracy and confusion matrix to the workspace.
    """
    scored_df = with_all_features(score_airlines(airlines_df))
    moments = fit_moments(scored_df)
    points_df = moments.scaler.transform(scored_df)
    clusterings = fit_kmeans(points_df, {num_segments, *ELBOW_RANGE}, seed=seed)
    save_elbow(clusterings, workspace)
    projected_df = Projection.fit(moments).transform(
        clusterings[num_segments].transform(points_df)
    )
    clusters_df = workspace.table(CLUSTERS_TABLE).replace(
        projected_df.drop(POINT_COLUMN, "centre_distance")
    )

    model, predictions_df = hold_out(
        split_by_label(clusters_df, key, "cluster", seed),
        moments.scaler,
        key,
        "cluster",
    )
    predictions_df, *_ = run_concurrently(
        workspace.spark,
        lambda: checkpoint(predictions_df),
        lambda: model.save(workspace, CLUSTER_MODEL),
        lambda: workspace.export_csv(CLUSTERS_TABLE, clusters_df),
    )
    evaluate(predictions_df, "cluster", workspace)
    return predictions_df


def airline_segmentation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Segment the airline profiles, project them to 2D with PCA, and train, evaluate and save a classifier."""
    profiles_df = read_table(spark, data_dir, "airline_profiles").drop("cluster_label")
    segmented_df = segment_airlines(
        profiles_df, "profile_id", Workspace(spark, out_dir), seed=seed
    )
    return segmented_df.select(
        "profile_id", "airline_name", "cluster", "pca_1", "pca_2", "split", "predicted"
    )
