"""Term extraction and selection. Terms are lowercase words without punctuation and their prefix stems (``stem*``)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailfin.llm.batches import rebatch_by_text_size

STEM_LENGTHS = (3, 4, 5, 6, 7)

_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


class TermIncidence(NamedTuple):
    """Example labels and an inverted index from each term to the examples that contain it."""

    labels: np.ndarray
    rows_with: dict[str, np.ndarray]


def stem_length(term: str) -> int | None:
    """Return the length of a stem excluding the ``*``, or None for a whole word."""
    return len(term) - 1 if term.endswith("*") else None


def find_terms(texts: pa.Array, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) pairs for all matches of ``terms``, sorted by text index."""
    rows, word_ids, vocabulary = _tokenise(texts)
    search_terms = pa.array(terms, vocabulary.type)
    term_lookup = np.array(
        [
            pc.index_in(form, search_terms).fill_null(-1).to_numpy()
            for form in _words_and_stems(vocabulary)
        ]
    )
    matched = np.flatnonzero((term_lookup >= 0).any(axis=0)[word_ids])
    term_ids = term_lookup[:, word_ids[matched]]
    return _distinct_pairs(
        np.broadcast_to(rows[matched], term_ids.shape)[term_ids >= 0],
        term_ids[term_ids >= 0],
    )


def select_predictive_terms(
    examples: DataFrame, max_terms: int, min_precision: float, min_positives: float
) -> TermIncidence:
    """Select the terms that best predict ``label`` (0 to 1) in a bounded sample of ``text``, most predictive first.

    The texts containing a term must have a mean label of at least ``min_precision`` and a label sum of at least
    ``min_positives``. Terms are ranked by the z-score of that sum, with ties going to the more specific term.
    """
    examples = examples.select("text", F.col("label").cast("double"))
    counts = examples.mapInArrow(_count, "term string, n long, hits double")
    totals = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")
    )
    term_score = (
        F.col("hits") - F.col("n") * examples.agg(F.avg("label")).scalar()
    ) / F.sqrt("n")
    candidates = totals.filter(
        F.col("hits") >= F.greatest(min_precision * F.col("n"), F.lit(min_positives))
    )
    sort_order = [
        F.desc("surprise"),
        F.col("term").endswith("*"),
        F.length("term").desc(),
        "term",
    ]
    top_terms = (
        candidates.withColumn("surprise", F.round(term_score, 6))
        .orderBy(*sort_order)
        .limit(max_terms)
    )
    terms = [row.term for row in top_terms.collect()]

    def match_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            rows, term_ids = find_terms(batch["text"], terms)
            terms_per_text = pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(batch) + 1)), term_ids
            )
            yield pa.record_batch({"label": batch["label"], "found": terms_per_text})

    matches = examples.mapInArrow(match_terms, "label double, found array<long>")
    table = matches.toArrow().combine_chunks()
    rows = pc.list_parent_indices(table["found"]).to_numpy()
    term_ids = pc.list_flatten(table["found"]).to_numpy()
    postings = np.split(
        rows[np.argsort(term_ids, kind="stable")],
        np.cumsum(np.bincount(term_ids, minlength=len(terms))),
    )
    return TermIncidence(table["label"].to_numpy(), dict(zip(terms, postings)))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency and label sum, pre-aggregated per batch."""
    for batch in rebatch_by_text_size(batches):
        rows, word_ids, vocabulary = _tokenise(batch["text"])
        rows, word_ids = _distinct_pairs(rows, word_ids)
        for form in map(pc.dictionary_encode, _words_and_stems(vocabulary)):
            term_ids = form.indices.fill_null(-1).to_numpy()[word_ids]
            term_rows, term_ids = _distinct_pairs(
                rows[term_ids >= 0], term_ids[term_ids >= 0]
            )
            n_terms = len(form.dictionary)
            label_sums = np.bincount(
                term_ids, batch["label"].to_numpy()[term_rows], n_terms
            ).astype(float)
            yield pa.record_batch(
                {
                    "term": form.dictionary,
                    "n": np.bincount(term_ids, minlength=n_terms),
                    "hits": label_sums,
                }
            )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words and return each word's text index and vocabulary index, along with the vocabulary."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    # ASCII punctuation is frequent, and a translation table replaces it much faster than a regex.
    validity, offsets, data = lowered.buffers()
    cleaned = pa.py_buffer(bytes(data or b"").translate(_PUNCTUATION_TO_SPACE))
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(lowered.type, len(lowered), [validity, offsets, cleaned])
    )
    encoded = pc.dictionary_encode(tokens.values)
    return (
        pc.list_parent_indices(tokens).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then their stems for each stem length, with null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    yield pc.if_else(pc.greater(lengths, 0), vocabulary, None)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _distinct_pairs(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows.astype(np.int64) << 32 | items)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
