"""Test the generic DataFrame operators for partitioning independence and skew handling."""

import pytest
from pyspark.sql import functions as F

from tailfin.errors import MissingColumnsError
from tailfin.operators.columns import (
    evaluate_once,
    require_columns,
    select_existing_columns,
    with_defaults,
)
from tailfin.operators.dedupe import keep_first, keep_last
from tailfin.operators.joins import anti_join_aggregated, lookup_join
from tailfin.operators.ranking import with_global_row_number, top_rows
from tailfin.operators.sizes import get_broadcast_threshold
from tailfin.session import session_conf
from tests.support import (
    LARGE_CLUSTER_CONF,
    assert_same_rows,
    plan_of,
    to_sorted_tuples,
)


@pytest.mark.parametrize("partitions", [1, 17])
def test_keep_first_and_last_preserve_whole_rows(spark, partitions):
    rows = [
        ("a", 2, "late"),
        ("a", 1, None),
        (None, 4, None),
        (None, 3, "early"),
        ("b", 5, "only"),
    ]
    df = spark.createDataFrame(
        rows, "key string, position int, value string"
    ).repartition(partitions)
    assert to_sorted_tuples(keep_first(df, ["key"], ["position"])) == [
        ("a", 1, None),
        ("b", 5, "only"),
        (None, 3, "early"),
    ]
    assert to_sorted_tuples(keep_last(df, ["key"], ["position"])) == [
        ("a", 2, "late"),
        ("b", 5, "only"),
        (None, 4, None),
    ]


def test_global_row_number_across_many_partitions(spark):
    df = spark.range(5000).withColumn("value", F.least(F.col("id") % 7, F.lit(3)))
    with session_conf(spark, LARGE_CLUSTER_CONF):
        numbered_df = with_global_row_number(df, [F.desc("value"), "id"], "place")
    expected = sorted(range(5000), key=lambda key: (-min(key % 7, 3), key))
    assert numbered_df.rdd.getNumPartitions() > 8
    assert to_sorted_tuples(numbered_df.select("place", "id")) == list(
        enumerate(expected, start=1)
    )


def test_top_rows_respects_limit_with_ties(spark):
    df = spark.range(10).withColumn("score", F.lit(1))
    assert to_sorted_tuples(top_rows(df, ["score", F.desc("id")], 2)) == [
        (1, 9, 1),
        (2, 8, 1),
    ]


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_balances_hot_key_and_matches_left_join(spark, hot_key):
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5000)
    )
    lookup_df = spark.range(6000).select(
        (F.col("id") % 3000).alias("key"), F.col("id").alias("value")
    )
    with session_conf(spark, LARGE_CLUSTER_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, "key")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert max(partition_sizes) < 3 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("300b", 300), ("2k", 2048), ("10MB", 10 << 20)]
)
def test_get_broadcast_threshold_parses_size_units(spark, setting, limit):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


@pytest.mark.parametrize(
    ("n_entries", "is_broadcast"), [(0, True), (100, True), (50_000, False)]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, n_entries, is_broadcast
):
    lookup_df = (
        spark.range(100_000)
        .filter(F.col("id") < n_entries)
        .groupBy("id")
        .agg(F.count("*").alias("value"))
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        joined_df = lookup_join(spark.range(100_000), lookup_df, "id")
        assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast
        assert to_sorted_tuples(joined_df.agg(F.count("*"), F.count("value"))) == [
            (100_000, n_entries)
        ]


def test_anti_join_runs_after_aggregation(spark):
    counts_df = spark.range(100).groupBy((F.col("id") % 4).alias("key")).count()
    with session_conf(spark, LARGE_CLUSTER_CONF):
        unmatched_df = anti_join_aggregated(
            counts_df, spark.range(100).select((F.col("id") % 2).alias("key")), ["key"]
        )
        assert plan_of(unmatched_df).index("Join") < plan_of(unmatched_df).index(
            "Aggregate"
        )
        assert to_sorted_tuples(unmatched_df) == [(2, 25), (3, 25)]


def test_evaluate_once_prevents_inlining_into_filters(spark):
    df = evaluate_once(
        spark.range(3),
        "digest",
        F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))),
    )
    assert df.count() == 3
    assert plan_of(df.filter("digest > '0' AND digest < 'z'")).count("md5") == 1


def test_column_helpers(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    with pytest.raises(
        MissingColumnsError,
        match=r"Input lacks the columns \['c'\]; it has \['a', 'b'\]",
    ):
        require_columns(df, ["a", "c"], "Input")
    assert select_existing_columns(df, ["b", "c", "a"]).columns == ["b", "a"]
    assert to_sorted_tuples(with_defaults(df, {"b": F.lit(0), "c": F.col("a")})) == [
        (1, 2, 1)
    ]
