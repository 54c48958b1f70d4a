"""Weighted Jaccard similarity, and weighted MinHash signatures whose collision probability equals it."""

from typing import NamedTuple

import numpy as np

# Number of features sampled at a time, chosen so that the working arrays fit in the CPU cache.
_TILE = 256


class WeightedSet(NamedTuple):
    """Distinct 64-bit features with positive weights."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def unpack(cls, features: bytes, weights: bytes) -> "WeightedSet":
        return cls(
            np.frombuffer(features, np.uint64), np.frombuffer(weights, np.float32)
        )


def weighted_jaccard(one: WeightedSet, other: WeightedSet) -> float:
    """Return the sum of per-feature minimum weights divided by the sum of per-feature maximum weights."""
    _, one_indices, other_indices = np.intersect1d(
        one.features, other.features, assume_unique=True, return_indices=True
    )
    intersection = np.minimum(
        one.weights[one_indices], other.weights[other_indices]
    ).sum(dtype=np.float64)
    return intersection / (
        one.weights.sum(dtype=np.float64)
        + other.weights.sum(dtype=np.float64)
        - intersection
    )


def minhash_signature(weighted_set: WeightedSet, n_samples: int) -> np.ndarray:
    """Return one (feature, level) hash per sample, using improved consistent weighted sampling (Ioffe, 2010)."""
    samples = np.arange(n_samples)
    seeds = _splitmix64_mix(samples.astype(np.uint64) + 1)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(weighted_set.features), _TILE):
        features, weights = (values[start : start + _TILE] for values in weighted_set)
        r, c, beta = _variates(seeds[:, None] ^ features)
        level = np.floor(np.log(weights) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_indices = log_a.argmin(axis=1)
        hashes = features[min_indices] ^ _splitmix64_mix(
            level[samples, min_indices].astype(np.int64).view(np.uint64)
        )
        signature = np.where(log_a[samples, min_indices] < min_log_a, hashes, signature)
        min_log_a = np.minimum(log_a[samples, min_indices], min_log_a)
    return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of a signature to a 64-bit key, seeded by band index to avoid collisions across bands."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for column in signature.reshape(n_bands, -1).T:
        keys = _splitmix64_mix(keys) + column
    return keys.view(np.int64)


def _variates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive three independent variates deterministically from each key: two Gamma(2, 1) and one uniform.

    A key's hash yields four exponential variates. The sum of two is Gamma-distributed, and the ratio of either one to
    that sum is uniform and independent of the sum.
    """
    hash_parts = np.moveaxis(
        _splitmix64_mix(keys).view(np.uint16).reshape(*keys.shape, 4), -1, 0
    )
    e1, e2, e3, e4 = -np.log(
        (hash_parts.astype(np.float32, order="C") + 0.5) / (1 << 16)
    )
    r = e1 + e2
    return r, e3 + e4, e1 / r


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
