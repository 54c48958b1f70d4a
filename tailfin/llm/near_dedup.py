"""Cluster near-duplicate documents using weighted MinHash over TF-IDF word shingles.

Identical texts are counted once. Each text gets a signature from consistent weighted sampling, and texts that match on
a whole band share an LSH *bucket*. Two texts in a bucket are linked by an edge if their exact weighted Jaccard
similarity meets the threshold, and each connected component is a cluster.

Buckets are neither expanded into all pairs nor capped. Members are first compared with the bucket's most central text
(its *hub*), which resolves nearly all buckets. Where members remain in different clusters, prefix filtering with exact
bounds on their rarest shingles prunes the pairs that cannot be similar, and the remaining candidates are verified.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.batches import limit_arrow_batch_size
from tailfin.llm.corpus import fill_empty_string, read_corpus_table
from tailfin.llm.groups import (
    connected_components,
    dedup_order,
    select_kept_documents,
    with_group_stats,
    with_unique_tags,
)
from tailfin.llm.shingles import ShingleWeigher
from tailfin.llm.weighted_minhash import (
    WeightedSet,
    band_keys,
    minhash_signature,
    weighted_jaccard,
)
from tailfin.operators.joins import salted_join
from tailfin.session import checkpoint

# Weights are single-precision floats, so a similarity within this tolerance of the threshold counts as meeting it.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    With 24 bands of 5 samples, the probability that a pair shares no bucket is 0.00007 at similarity 0.8 and 5e-10 at
    0.9. ``idf_floor`` (above 0) is the weight of the most common shingle relative to the rarest. Without a floor, the
    larger a cluster of near duplicates, the less its shared text would weigh against each member's few edits. With 0.5,
    texts that share eight ninths of their shingles reach 0.8 regardless of cluster size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    idf_floor: float = 0.5

    @property
    def least(self) -> float:
        return self.threshold - _TOLERANCE


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id``, ``group_size``, ``kept`` flag and binary text ``digest``.

    The full text is split on ASCII whitespace and compared in lowercase. A text shorter than a shingle is treated as a
    single shingle, so all null, empty and blank texts form one cluster. ``class_id`` is the cluster's smallest id, with
    nulls last. Exactly one row with that id is kept per cluster, even if the row is duplicated.
    Empty input yields empty output.
    """
    texts = documents.select(
        "doc_id",
        _text_digest().alias("digest"),
        fill_empty_string("text").alias("text"),
    )
    doc_metadata = with_unique_tags(
        texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
    )
    n_texts, n_bytes = (
        doc_metadata.select("digest", "size")
        .distinct()
        .agg(F.count("*"), F.sum("size"))
        .first()
    )
    # Similarity is bounded above by the fraction of a text's weight in shingles shared with other texts.
    weigher = ShingleWeigher(
        n_texts, n_bytes or 0, config.shingle_words, config.idf_floor, config.least
    )
    with limit_arrow_batch_size(documents.sparkSession):
        vectors = checkpoint(weigher.vectors(texts))
        components = _with_components(
            vectors.select("node", "digest"), _cluster_similar_vectors(vectors, config)
        )
    members = salted_join(doc_metadata, components, "digest", "left").withColumn(
        "class_key", F.coalesce(F.unhex(F.hex("component")), "digest")
    )
    return with_group_stats(
        checkpoint(members), "class_key", "tag", keeper=dedup_order()
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "group_size",
        (F.col("tag") == F.col("keeper.tag")).alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that :func:`find_near_duplicates` keeps for each cluster, with all its columns."""
    return select_kept_documents(
        documents, find_near_duplicates(documents, config), _text_digest()
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, the cluster size, and whether the document is kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(fill_empty_string("text"), 256))


def _cluster_similar_vectors(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the connected components of similar vectors that share an LSH bucket."""
    members = _bucket_members(vectors, config)
    hub_pairs = members.select(F.col("hub").alias("node"), F.col("node").alias("other"))
    components = connected_components(_verify_pairs(hub_pairs, vectors, config))
    assignments = checkpoint(
        _with_components(
            members.filter(F.col("group_size") > 2).select("bucket", "node"), components
        )
    )
    component_ranges = with_group_stats(
        assignments,
        "bucket",
        "node",
        lowest=F.col("component"),
        negated_highest=-F.col("component"),
    )
    unresolved = (
        component_ranges.filter(F.col("lowest") != -F.col("negated_highest"))
        .select("node", "component")
        .distinct()
    )
    extra_edges = _verify_pairs(
        _find_candidate_pairs(checkpoint(unresolved), vectors, config), vectors, config
    )
    return connected_components(extra_edges.union(components))


def _bucket_members(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``node``, ``hub`` and ``group_size`` for every bucket member except the hub.

    The hub is the member with the smallest fraction of unshared text.
    """
    n_samples = config.bands * config.samples_per_band

    @F.arrow_udf("array<long>")
    def compute_buckets(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        keys = [
            band_keys(minhash_signature(vector, n_samples), config.bands)
            for vector in _unpack_weighted_sets(shingles, weights)
        ]
        return pa.array(keys, pa.list_(pa.int64()))

    hub_order = F.struct((F.col("own") / F.col("total")).alias("own_share"), "node")
    with_buckets = checkpoint(
        vectors.select(
            "node",
            "own",
            "total",
            compute_buckets("shingles", "weights").alias("buckets"),
        )
    )
    entries = with_buckets.select(
        "node", "own", "total", F.explode("buckets").alias("bucket")
    )
    members = with_group_stats(entries, "bucket", "node", centre=hub_order)
    members = members.select(
        "bucket", "node", F.col("centre.node").alias("hub"), "group_size"
    )
    return checkpoint(members.filter(F.col("node") != F.col("hub")))


def _find_candidate_pairs(
    unresolved: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs of nodes from different components, using prefix filtering with no false negatives.

    From the rarest shared shingle onwards, each vector of a similar pair must have enough weight remaining to meet the
    threshold given the other's total weight. In a large cluster of near duplicates, this prunes outliers without
    comparing them. For each shingle, members of the largest component are never paired with each other.
    """
    with_sizes = with_group_stats(unresolved, "component", "node").withColumnRenamed(
        "group_size", "component_size"
    )
    prefixes = with_sizes.join(vectors, "node").mapInArrow(
        lambda batches: _prefix_entries(batches, config.least),
        "node long, component long, component_size long, total double, shingle long, reach double",
    )
    largest_first = F.struct(-F.col("component_size"), "component")
    with_stats = with_group_stats(
        checkpoint(prefixes),
        "shingle",
        "node",
        lightest=F.col("total"),
        largest=largest_first,
    )
    entries = checkpoint(
        with_stats.filter(
            (F.col("group_size") > 1) & (F.col("reach") >= F.col("lightest"))
        )
    )
    minority_entries = entries.filter(F.col("component") != F.col("largest.component"))
    minority_entries = minority_entries.select(
        "shingle", F.struct("node", "component", "total", "reach").alias("stray")
    )
    pairs = salted_join(entries, minority_entries, "shingle").filter(
        (F.col("component") != F.col("stray.component"))
        & (F.col("total") <= F.col("stray.reach"))
        & (F.col("stray.total") <= F.col("reach"))
    )
    return pairs.select(
        F.least("node", "stray.node").alias("node"),
        F.greatest("node", "stray.node").alias("other"),
    )


def _prefix_entries(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Emit a row for each shingle that could be the rarest one shared with a similar vector.

    ``reach`` is the upper bound on that similar vector's total weight.
    """
    for batch in batches:
        prefixes, weight_bounds = [], []
        for vector, total in zip(
            _unpack_weighted_sets(batch["shingles"], batch["weights"]),
            batch["total"].to_numpy(),
        ):
            suffix_sums = np.cumsum(vector.weights[::-1], dtype=np.float64)[::-1]
            suffix_sums = suffix_sums[suffix_sums >= threshold * total]
            prefixes.append(vector.features[: len(suffix_sums)].view(np.int64))
            weight_bounds.append(suffix_sums * (1 + threshold) / threshold - total)
        row_indices = np.repeat(
            np.arange(len(batch)), [len(prefix) for prefix in prefixes]
        )
        entries = batch.select(["node", "component", "component_size", "total"]).take(
            row_indices
        )
        entries = entries.append_column("shingle", pa.array(np.concatenate(prefixes)))
        yield entries.append_column("reach", pa.array(np.concatenate(weight_bounds)))


def _verify_pairs(
    pairs: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``(node, other)`` pairs whose exact similarity meets the threshold."""

    @F.arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                weighted_jaccard,
                _unpack_weighted_sets(*left.flatten()),
                _unpack_weighted_sets(*right.flatten()),
            ),
            pa.float64(),
        )

    pairs = joined = checkpoint(pairs.distinct())
    for join_key in pairs.columns:
        keyed_vectors = vectors.select(
            F.col("node").alias(join_key),
            F.struct("shingles", "weights").alias(f"{join_key}_vector"),
        )
        joined = salted_join(joined, keyed_vectors, join_key, key_profile=pairs)
    return joined.filter(
        compute_similarity("node_vector", "other_vector") >= config.least
    ).select("node", "other")


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _unpack_weighted_sets(
    shingles: pa.Array, weights: pa.Array
) -> Iterator[WeightedSet]:
    return (
        WeightedSet.unpack(hashes.as_buffer(), values.as_buffer())
        for hashes, values in zip(shingles, weights)
    )
