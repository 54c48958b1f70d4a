"""Suffix arrays for finding long substrings shared by multiple token streams."""

from collections.abc import Sequence
from functools import reduce

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling on suffixes that are still tied."""
    size = len(tokens)
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied_indices = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(tied_indices):
        key_order = np.argsort(keys)
        order[tied_indices] = suffixes = order[tied_indices[key_order]]
        keys = keys[key_order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(is_first, tied_indices, 0)) + 1
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def repeat_support(streams: Sequence[np.ndarray], min_length: int) -> list[np.ndarray]:
    """Return, per token, the maximum number of streams sharing a covering substring of at least ``min_length`` tokens.

    Tokens must be non-negative. The streams are concatenated, each terminated by a unique sentinel. Suffixes with the
    same first ``min_length`` tokens then form an interval of the suffix array, whose distinct streams are counted.
    """
    _, lengths, order, is_start = _find_suffix_intervals(streams, min_length)
    repeat_indices = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
    interval = np.cumsum(is_start[repeat_indices])
    starts = order[repeat_indices]
    stream_ids = np.searchsorted(np.cumsum(lengths), starts, side="right")
    n_streams = np.bincount(
        np.unique(interval * len(streams) + stream_ids) // len(streams)
    )[interval]
    return _max_support_per_token(lengths, starts, min_length, n_streams)


def count_runs(
    streams: Sequence[np.ndarray], length: int, is_counted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the non-negative hash, stream count and anchor of each distinct run of ``length`` tokens.

    Only streams flagged in ``is_counted`` contribute to the count. Every run is returned, however rare, so that counts
    from several sets of streams can be summed.
    """
    tokens, lengths, order, is_start = _find_suffix_intervals(streams, length)
    stream_ids = np.repeat(np.arange(len(streams)), lengths)[order]
    pairs = np.sort((np.cumsum(is_start) - 1) * len(streams) + stream_ids)
    interval, stream = np.divmod(
        pairs[np.append(True, pairs[1:] != pairs[:-1])], len(streams)
    )
    starts = order[is_start]
    counts = np.bincount(interval[is_counted[stream]], minlength=len(starts))
    is_within_stream = starts + length < np.cumsum(lengths)[stream_ids[is_start]]
    starts = starts[is_within_stream]
    return (
        _run_hashes(tokens, length)[starts],
        counts[is_within_stream],
        run_anchors(tokens, length)[starts],
    )


def run_anchors(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return the anchor (minimizer) of the run of ``length`` tokens at each position.

    The anchor is the minimum hash over the run's subwindows of just over half its length. Identical runs have the same
    anchor regardless of position, and overlapping runs often do.
    """
    n_runs = max(len(tokens) - length + 1, 0)
    n_subwindows = (length + 1) // 2
    subwindow_hashes = _run_hashes(tokens, length - n_subwindows + 1)
    return reduce(
        np.minimum,
        (subwindow_hashes[offset : offset + n_runs] for offset in range(n_subwindows)),
    )


def repeat_support_from_counts(
    streams: Sequence[np.ndarray],
    length: int,
    repeated_hashes: np.ndarray,
    counts: np.ndarray,
) -> list[np.ndarray]:
    """Compute :func:`repeat_support` from the sorted ``repeated_hashes`` of recurring runs and their ``counts``."""
    tokens, lengths = _concatenate_streams(streams)
    hashes = _run_hashes(tokens, length)
    indices = np.searchsorted(repeated_hashes, hashes)
    starts = np.flatnonzero(np.append(repeated_hashes, -1)[indices] == hashes)
    return _max_support_per_token(lengths, starts, length, counts[indices[starts]])


def _max_support_per_token(
    lengths: np.ndarray, starts: np.ndarray, length: int, n_streams: np.ndarray
) -> list[np.ndarray]:
    """Return, per token, the maximum ``n_streams`` among the runs at ``starts`` that cover it, defaulting to 1."""
    support = np.ones(lengths.sum(), np.int64)
    for offset in range(length):
        support[starts + offset] = np.maximum(support[starts + offset], n_streams)
    return [
        stream_support[:-1]
        for stream_support in np.split(support, np.cumsum(lengths)[:-1])
    ]


def _concatenate_streams(
    streams: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the streams with a unique sentinel after each, and return their lengths including the sentinel."""
    tokens = np.concatenate(
        [np.append(stream, -number) for number, stream in enumerate(streams, start=1)]
    )
    return tokens, np.array([len(stream) + 1 for stream in streams])


def _find_suffix_intervals(
    streams: Sequence[np.ndarray], length: int
) -> tuple[np.ndarray, ...]:
    """Return the concatenated tokens, stream lengths with sentinels, suffix array, and a mask of interval starts."""
    tokens, lengths = _concatenate_streams(streams)
    order = suffix_array(tokens)
    matching_indices = np.arange(1, len(tokens))
    for offset in range(length):
        matching_indices = matching_indices[
            tokens[order[matching_indices] + offset]
            == tokens[order[matching_indices - 1] + offset]
        ]
    is_start = np.ones(len(tokens), bool)
    is_start[matching_indices] = False
    return tokens, lengths, order, is_start


def _run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return a 63-bit hash of the run of ``length`` tokens at each position."""
    hashes = np.zeros(max(len(tokens) - length + 1, 0), np.uint64)
    unsigned_tokens = tokens.astype(np.uint64)
    for offset in range(length):
        hashes += unsigned_tokens[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64) & (2**63 - 1)
