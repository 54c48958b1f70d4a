"""Compact document-level feature vectors for classifiers that make many passes over the corpus."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

FEATURE_DTYPE = np.dtype("<f2")
WORD_BUCKETS = 128

_BYTE_CLASSES = (
    string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "#*$%&",
    "|<>=_~^\\/@+",
    "()[]{}\"'-",
)
_CLASS_OF_BYTE = np.array(
    [[chr(code) in chars for chars in _BYTE_CLASSES] for code in range(256)], np.float32
)
_N_STATISTICS = len(_BYTE_CLASSES) + 8
_RAMPS = 8

N_FEATURES = _N_STATISTICS + WORD_BUCKETS
N_INPUTS = _N_STATISTICS * _RAMPS + WORD_BUCKETS


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return :data:`N_FEATURES` values per text: statistics in [0, 1], then signed feature hashes of distinct words.

    The statistics cover the fractions of each byte class, short words, consecutively repeated words, duplicate words,
    duplicate bigrams, the most frequent word and duplicate lines, followed by the log word count and the log mean
    word length.
    """
    n_texts = len(texts)
    text_bytes = texts.cast(pa.binary()).to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ],
        np.float32,
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = pc.dictionary_encode(tokens.values)
    rows = pc.list_parent_indices(tokens).to_numpy()
    word_ids = encoded.indices.to_numpy()
    n_words = np.maximum(np.bincount(rows, minlength=n_texts), 1)
    vocabulary = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.int64
    )[word_ids]
    is_short = pc.binary_length(vocabulary).to_numpy()[word_ids] <= 3

    word_keys, word_counts = np.unique(rows << 32 | hashes, return_counts=True)
    n_distinct = np.bincount(word_keys >> 32, minlength=n_texts)
    top_word_count = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_count, word_keys >> 32, word_counts)
    next_hashes = np.where(np.diff(rows, append=-1) == 0, np.roll(hashes, -1), 0)
    bigram_keys, _ = np.unique(
        rows << 32 | (hashes * 0x3C6EF35F + next_hashes) & 0xFFFFFFFF,
        return_counts=True,
    )
    fractions = [
        *(byte_counts @ _CLASS_OF_BYTE).T / n_bytes,
        np.bincount(rows, is_short, n_texts) / n_words,
        np.bincount(rows, hashes == next_hashes, n_texts) / n_words,
        1 - n_distinct / n_words,
        1 - np.bincount(bigram_keys >> 32, minlength=n_texts) / n_words,
        (top_word_count - 1) / n_words,
        [_duplicate_line_fraction(text.splitlines()) for text in text_bytes],
    ]
    statistics = np.column_stack(
        [
            *np.sqrt(np.maximum(fractions, 0)),
            np.log(n_words) / 12,
            np.log(n_bytes / n_words) / 4,
        ]
    )
    buckets = (word_keys >> 32) * WORD_BUCKETS + (word_keys >> 1) % WORD_BUCKETS
    hashed = np.bincount(
        buckets, (word_keys & 1) * 2 - 1, n_texts * WORD_BUCKETS
    ).reshape(n_texts, WORD_BUCKETS)
    return np.hstack(
        [statistics.clip(0, 1), hashed / np.sqrt(np.maximum(n_distinct, 1))[:, None]]
    ).astype(FEATURE_DTYPE)


def expand_features(features: np.ndarray) -> np.ndarray:
    """Return :data:`N_INPUTS` per row, piecewise-linear encoding each statistic so a linear model can fit nonlinearity."""
    features = features.astype(np.float32)
    ramps = (
        features[:, :_N_STATISTICS, None] * _RAMPS - np.arange(_RAMPS, dtype=np.float32)
    ).clip(0, 1)
    return np.hstack(
        [
            ramps.reshape(len(features), _N_STATISTICS * _RAMPS),
            features[:, _N_STATISTICS:],
        ]
    )


def _duplicate_line_fraction(lines: list[bytes]) -> float:
    non_empty = [line for line in lines if line]
    return 1 - len(set(non_empty)) / len(non_empty) if non_empty else 0.0
