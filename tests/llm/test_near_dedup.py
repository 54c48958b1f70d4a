"""Test weighted MinHash, connected components and near-duplicate classes against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tailfin.llm import near_dedup
from tailfin.llm.groups import connected_components
from tailfin.llm.weighted_minhash import (
    WeightedSet,
    minhash_signature,
    weighted_jaccard,
)
from tailfin.session import session_conf
from tests.llm.corpora import (
    make_df,
    sort_rows,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
)


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_expected_classes(rows: list[tuple]) -> list[tuple]:
    """Compute ``(doc_id, class_id, group_size, kept)`` rows from exact pairwise weighted Jaccard similarity."""
    counts = {}
    for text in {row[1] or "" for row in rows}:
        words = text.lower().encode().split()
        counts[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    texts_by_shingle = defaultdict(list)
    for text, shingles in counts.items():
        for shingle in shingles:
            texts_by_shingle[shingle].append(text)
    idf = {
        shingle: 1 - 0.5 * math.log(len(texts), len(counts))
        for shingle, texts in texts_by_shingle.items()
    }
    weights = {
        text: Counter({s: (1 + math.log(n)) * idf[s] for s, n in counts[text].items()})
        for text in counts
    }
    pairs = {
        pair for texts in texts_by_shingle.values() for pair in combinations(texts, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if (weights[a] & weights[b]).total() >= 0.8 * (weights[a] | weights[b]).total()
    ]
    labels = find_connected_components(counts, edges)
    classes = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        classes[labels[text or ""]].append(doc_id)
    return sort_rows(
        (member_id, ids[0], len(ids), rank == 0)
        for ids in classes.values()
        for rank, member_id in enumerate(ids)
    )


def apply_random_edits(text: str, n_edits: int, seed: int, choices: int = 10**9) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(choices)}"
    return " ".join(words)


def make_adversarial_rows() -> list[tuple]:
    """Build many near-threshold variants with recurring edits, a transitive chain, and texts sharing only a passage."""
    variants = [
        apply_random_edits(make_prose(1, 80), seed % 4, seed, choices=2)
        for seed in range(150)
    ]
    words = make_prose(2, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 150]) for start in range(0, 250, 12)
    ]
    partial_overlaps = [
        f"{make_prose(3, 60)} {make_prose(10 + seed, 40)}" for seed in range(30)
    ]
    texts = [
        *variants,
        *sliding_windows,
        *partial_overlaps,
        make_prose(1, 80).upper(),
        apply_random_edits(make_prose(9008, 60_000), 9, 0),
    ]
    return [
        *enumerate(random.Random(0).sample(texts, len(texts))),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("factor", [1.0, 1.5, 6.0])
def test_minhash_match_rate_approximates_weighted_jaccard(factor):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**63, 700).astype(np.uint64)
    weights = rng.uniform(0.2, 3, 700).astype(np.float32)
    left = WeightedSet(features[:650], weights[:650])
    right = WeightedSet(features[50:], weights[50:] * factor)
    match_rate = np.mean(
        minhash_signature(left, 4000) == minhash_signature(right, 4000)
    )
    assert match_rate == pytest.approx(weighted_jaccard(left, right), abs=0.025)


def test_connected_components_on_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 900)),
        (950, 950),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(components_df.collect()) == {
        node: min_node for node, min_node in expected.items() if node != min_node
    }


def test_classes_match_brute_force_without_broadcast_joins(spark):
    rows = make_adversarial_rows()
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            near_dedup.find_near_duplicates(make_df(spark, rows)).drop("digest")
        ) == compute_expected_classes(rows)


def test_finds_all_duplicates_when_unrelated_texts_share_lsh_bucket(spark, monkeypatch):
    rows = make_adversarial_rows()
    monkeypatch.setattr(
        near_dedup, "band_keys", lambda signature, bands: np.zeros(1, np.int64)
    )
    assert collect_sorted_rows(
        near_dedup.find_near_duplicates(make_df(spark, rows)).drop("digest")
    ) == compute_expected_classes(rows)


def test_report_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = compute_expected_classes(list(zip(*table.to_pydict().values())))
    assert (
        collect_sorted_rows(near_dedup.near_duplicate_report(spark, sample_dir))
        == expected
    )


def test_empty_input(no_documents):
    assert near_dedup.find_near_duplicates(no_documents).collect() == []
