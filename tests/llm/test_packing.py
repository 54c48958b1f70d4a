"""Test sum-of-squares bin packing against its definition, and packed sequences against the reference tokenizer."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tailfin.llm import packing, tokens
from tests.llm.corpora import make_df, make_edge_case_rows, make_prose


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def compute_expected_pieces(rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces[
                doc_id, piece_index, start, len(piece_tokens), zlib.crc32(piece_tokens)
            ] += 1
    return pieces


def count_gapless_sequences(pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    def sum_of_squares(bin_loads: Counter) -> int:
        return sum(
            count**2 for load, count in Counter(bin_loads.values()).items() if load < 12
        )

    bin_loads = Counter()
    bin_ids, offsets = packing.pack_by_sum_of_squares(np.array(lengths), 12)
    for item_index, (length, bin_id, offset) in enumerate(
        zip(lengths, bin_ids, offsets)
    ):
        candidate_bins = [
            candidate
            for candidate in [*bin_loads, item_index]
            if bin_loads[candidate] + length <= 12
        ]
        min_cost = min(
            sum_of_squares(bin_loads + Counter({candidate: length}))
            for candidate in candidate_bins
        )
        assert bin_id in candidate_bins and offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
        assert sum_of_squares(bin_loads) == min_cost


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    encoder = packing.load_training_encoder()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    fragments = st.sampled_from(
        [" ", "\n", "\x1c", " ", "́", "Σ", "'s", "<|endoftext|>"]
    ) | st.text(max_size=4)

    @settings(database=None, derandomize=True, deadline=None, max_examples=300)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=3))
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]
        assert [
            token_ids.tolist()
            for token_ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ] == expected

    assert_encodings_match()


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = " two  words\n"
    [token_ids] = tokens.Encoder(path, end_id=50256).encode(pa.array([text]))
    assert token_ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50256]


def test_packs_edge_case_rows_losslessly_across_shards(spark):
    rows = [*make_edge_case_rows(), *((n, make_prose(n, n)) for n in range(200))]
    packed_df = packing.pack_documents(
        make_df(spark, rows),
        packing.load_training_encoder(),
        256,
        True,
        pieces_per_shard=70,
    )
    pieces = packed_df.collect()
    assert Counter(tuple(piece[:5]) for piece in pieces) == compute_expected_pieces(
        rows, 256
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(pieces, 256)
    assert all(
        sequences[piece.sequence_id][piece.offset :][: piece.length] == piece.ids
        for piece in pieces
    )


def test_plan_sequence_count_is_near_lower_bound(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pieces = packing.packing_plan(spark, sample_dir).collect()
    assert Counter(tuple(piece[:5]) for piece in pieces) == compute_expected_pieces(
        zip(*table.to_pydict().values()), 2048
    )
    assert count_gapless_sequences(pieces, 2048) <= 1.01 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_empty_input(no_documents):
    assert (
        packing.pack_documents(no_documents, packing.load_training_encoder()).collect()
        == []
    )
