"""Skew-tolerant helpers for deduplication: group statistics, connected components and survivor selection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailfin.llm.corpus import pack_row_struct
from tailfin.operators.joins import lookup_join, salted_join
from tailfin.session import checkpoint


def with_group_stats(
    df: DataFrame, key: str, salt_by: str, **least: Column
) -> DataFrame:
    """Add ``group_size`` and the group minimum of each column in ``least`` to every row, grouping by ``key``.

    A window over the input would send a whole group to one task, so groups are salted by ``salt_by`` and only the
    partial aggregates per salt are combined. The key must not be null, and ``df`` is read twice.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("lane", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    partial_stats = salted.groupBy(key, "lane").agg(
        F.count("*").alias("group_size"),
        *[F.min(value).alias(name) for name, value in least.items()]
    )
    window = Window.partitionBy(key)
    stats = {"group_size": F.sum("group_size").over(window)} | {
        name: F.min(name).over(window) for name in least
    }
    return salted.join(partial_stats.withColumns(stats), [key, "lane"]).drop("lane")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node connected to it. Root nodes are omitted.

    ``pairs`` is an edge list with two integer columns. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, which takes a logarithmic number of iterations. Both steps salt high-degree nodes.
    """
    edges = checkpoint(_orient_edges(pairs))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def with_unique_tags(df: DataFrame) -> DataFrame:
    """Add a unique row id, ``tag``, and checkpoint the result so that task retries cannot change it."""
    return checkpoint(df.withColumn("tag", F.monotonically_increasing_id()))


def dedup_order() -> Column:
    """Return the sort key within a duplicate group: ``doc_id`` with nulls last, then ``tag``."""
    return F.struct(F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "tag")


def select_kept_documents(
    documents: DataFrame, decisions: DataFrame, digest: Column
) -> DataFrame:
    """Return the rows of ``documents`` kept by deduplication, with all their columns.

    ``decisions`` has ``doc_id``, ``digest``, ``group_size`` and ``kept`` for each row, and ``digest`` computes the
    same digest from a document. At most one row is kept for each combination of id and digest.
    """

    def build_join_key(text_digest: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.hex(text_digest)))).alias(
            "identity"
        )

    grouped = decisions.filter(F.col("group_size") > 1).groupBy(
        build_join_key(F.col("digest"))
    )
    keep_flags = grouped.agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    removals = checkpoint(keep_flags.filter(~F.col("all_stay")).drop("all_stay"))
    keyed = documents.select(pack_row_struct(), build_join_key(digest))
    flagged = lookup_join(
        keyed, removals, "identity", decisions.select(build_join_key(F.col("digest")))
    )
    kept = flagged.filter(F.col("one_stays").isNull())
    if removals.filter("one_stays").count():
        kept = kept.unionByName(
            flagged.filter("one_stays").dropDuplicates(["identity"])
        )
    return kept.select("row.*")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``parent``, dropping self-loops and duplicates."""
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("parent"),
    )
    return edges.filter(F.col("node") != F.col("parent")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    return _orient_edges(
        salted_join(edges, min_parents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_parent = with_group_stats(edges, "node", "parent", least=F.col("parent"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _orient_edges(with_min_parent.select(child.alias("child"), "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "end")
    )
    roles = endpoints.groupBy("end").agg(
        (F.count_if(F.col("is_parent") == 0) + F.max("is_parent")).alias("roles")
    )
    return roles.filter(F.col("roles") > 1).count() == 0
