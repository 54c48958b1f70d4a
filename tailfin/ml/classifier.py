"""A k-nearest-neighbour classifier for airline segments, with holdout evaluation."""

import json
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tailfin.errors import MissingInputError
from tailfin.functions.numbers import fill_zero, sum_if
from tailfin.ml.neighbours import NeighbourIndex
from tailfin.ml.points import POINT_COLUMN, Scaler, feature_values
from tailfin.operators.ranking import with_global_row_number
from tailfin.session import checkpoint
from tailfin.sources.workspace import Workspace

NEIGHBOURS = 5

# Saved model names for the classifiers trained on k-means clusters and on previously assigned labels.
CLUSTER_MODEL = "cluster_classifier"
LABEL_MODEL = "label_classifier"


class SegmentClassifier:
    """Predicts the most frequent segment among an airline's nearest neighbours; ties go to the smallest label.

    The model consists of the scaler and the training examples, which remain distributed.
    """

    def __init__(self, scaler: Scaler, examples: DataFrame, k: int = NEIGHBOURS):
        self.scaler = scaler
        self.examples = examples
        self.k = k

    @classmethod
    def fit(
        cls, airlines: DataFrame, scaler: Scaler, key: str, label: str
    ) -> "SegmentClassifier":
        """Fit on labelled airlines; ``key`` breaks ties between equidistant examples."""
        features = feature_values(airlines)
        return cls(
            scaler,
            airlines.select(
                F.col(key).alias("example_id"), F.col(label).alias("segment"), *features
            ),
        )

    def save(self, workspace: Workspace, name: str) -> None:
        """Save a new version of the model ``name``.

        The scaler is stored in the examples' column metadata, so an interrupted write cannot save only one of the two.
        """
        metadata = {"scaler": json.dumps(asdict(self.scaler))}
        workspace.model(name).replace(
            self.examples.withMetadata("example_id", metadata)
        )

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "SegmentClassifier":
        """Load the latest complete version of the model ``name``. Raise ``MissingInputError`` if there is none."""
        if not workspace.model(name).exists():
            raise MissingInputError(
                f"No scaler and classifier have been saved as {name} in {workspace.root}"
            )
        examples = workspace.model(name).read()
        return cls(
            Scaler(**json.loads(examples.schema["example_id"].metadata["scaler"])),
            examples,
        )

    def predict(self, airlines: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns``, which must include a unique key, plus the ``predicted`` segment and its ``votes``."""
        with_neighbours = self._index.search(
            self.scaler.transform(airlines).select(*columns, POINT_COLUMN)
        )
        segments = F.col("neighbours.segment")

        def sort_key(segment: Column) -> Column:
            return F.struct(
                F.array_size(F.array_remove(segments, segment)).alias("against"),
                segment.alias("segment"),
            )

        return with_neighbours.withColumn(
            "winner", F.array_min(F.transform(segments, sort_key))
        ).select(
            *columns,
            F.col("winner.segment").alias("predicted"),
            fill_zero(F.array_size(segments) - F.col("winner.against")).alias("votes"),
        )

    @cached_property
    def _index(self) -> NeighbourIndex:
        train_points = self.scaler.transform(self.examples).select(
            "example_id", "segment", POINT_COLUMN
        )
        return NeighbourIndex(train_points, "example_id", self.k)


def hold_out(
    split_df: DataFrame, scaler: Scaler, key: str, label: str
) -> tuple[SegmentClassifier, DataFrame]:
    """Fit on the training split; return the classifier and all rows, with ``predicted`` set on the test rows."""
    is_test = F.col("split") == "test"
    classifier = SegmentClassifier.fit(split_df.filter(~is_test), scaler, key, label)
    predictions = classifier.predict(split_df.filter(is_test), *split_df.columns).drop(
        "votes"
    )
    return classifier, predictions.unionByName(
        split_df.filter(~is_test), allowMissingColumns=True
    )


def evaluate(predictions: DataFrame, label: str, workspace: Workspace) -> DataFrame:
    """Count the test rows from :func:`hold_out` as ``n_airlines`` per observed (``actual``, ``predicted``) pair.

    Every row includes the overall ``accuracy``, which is null if there are no test rows. Also report the accuracy and
    export the non-empty confusion matrix cells as JSON.
    """
    totals = Observation()
    is_correct = F.col("actual") == F.col("predicted")
    counts = predictions.groupBy(F.col(label).alias("actual"), "predicted").agg(
        F.count_if(F.col("split") == "test").alias("n_airlines")
    )
    metrics = sum_if(is_correct, "n_airlines").alias("right"), F.sum(
        "n_airlines"
    ).alias("all")
    counts = checkpoint(counts.observe(totals, *metrics))
    accuracy = totals.get["right"] / totals.get["all"] if totals.get["all"] else None
    workspace.report(
        "classifier_metrics", {"accuracy": accuracy, "tested": totals.get["all"] or 0}
    )
    workspace.export_json("confusion_matrix", counts.dropna(subset="predicted"))
    return counts.withColumn("accuracy", F.lit(accuracy).cast("double"))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Expand the counts from :func:`evaluate` to one row per label pair, adding each label's ``actual_total``."""
    totals = counts.groupBy("actual", "accuracy").agg(
        F.sum("n_airlines").alias("actual_total")
    )
    labels = with_global_row_number(totals, ["actual"], "label_no")
    label_pairs = labels.withColumn(
        "label_no", F.explode(F.sequence(F.lit(1), F.lit(labels.count())))
    )
    label_pairs = label_pairs.join(
        labels.select("label_no", F.col("actual").alias("predicted")), "label_no"
    )
    return label_pairs.join(
        counts.drop("accuracy"), ["actual", "predicted"], "left"
    ).select(
        "actual",
        "predicted",
        fill_zero("n_airlines").alias("n_airlines"),
        "actual_total",
        "accuracy",
    )
