"""Streaming segment prediction for incoming airline profiles."""

from pyspark.sql import DataFrame, SparkSession

from tailfin.ml.classifier import LABEL_MODEL, SegmentClassifier
from tailfin.ml.points import FEATURES
from tailfin.ml.profiles import train_classifier, filter_unassigned
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace
from tailfin.streaming.feeds import Feed

_PINNED_MODEL = "live_segments_classifier"


def stream_segment_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a predicted segment for each incoming unlabelled profile.

    On the first run, the stream snapshots the workspace's classifier trained on assigned labels or, if there is none,
    trains one on the existing profiles. That model stays pinned across restarts, even if other jobs save newer ones.
    """
    workspace = Workspace(spark, out_dir)
    if not workspace.model(_PINNED_MODEL).exists():
        if workspace.model(LABEL_MODEL).exists():
            initial_classifier = SegmentClassifier.load(workspace, LABEL_MODEL)
        else:
            initial_classifier = train_classifier(
                read_table(spark, data_dir, "airline_profiles")
            )
        initial_classifier.save(workspace, _PINNED_MODEL)
    classifier = SegmentClassifier.load(workspace, _PINNED_MODEL)
    feed = Feed(workspace, "live_segments")
    profiles_df = feed.arrivals(
        data_dir, "airline_profiles", ["profile_id", *FEATURES, "cluster_label"]
    )
    return feed.store_changes(
        filter_unassigned(profiles_df),
        per_batch=lambda batch_df: classifier.predict(batch_df, "profile_id"),
    )
