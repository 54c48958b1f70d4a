"""Turning texts into token ids inside tasks, with a vocabulary file of the ``tokenizers`` library."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tailfin.llm.batches import to_blobs

TOKEN_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 800_000
_WORDS_PER_CALL = 500


class Encoder:
    """The tokenizer at a local ``path``, and the id that ends each document. It can be broadcast to the tasks.

    ``ignores_spacing`` promises that the tokenizer drops white space and that no token spans it. A word then has the
    same ids everywhere, so the encoder remembers a bounded number of words, which makes it several times faster.
    """

    def __init__(self, path: str, end_id: int, ignores_spacing: bool = False):
        self._by_word = ignores_spacing
        self._end = np.array(end_id, TOKEN_DTYPE).tobytes()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._definition = Path(path).read_bytes()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each whole text, followed by the end id."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            per_word = pa.ListArray.from_arrays(
                words.offsets, self._look_up(words.values)
            )
            packed = pc.binary_join(per_word, b"").to_pylist()
        else:
            packed = [self._ids(text).tobytes() for text in texts.to_pylist()]
        return [np.frombuffer(ids + self._end, TOKEN_DTYPE) for ids in packed]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_word:
            # No word holds a line break, so as a token of its own it can separate many words in one call.
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word. The words met first are remembered, as they include the frequent ones."""
        coded = pc.dictionary_encode(words)
        # The known words are looked up among these, not the other way around, which keeps the hash table small.
        places = pc.index_in(self._known["word"], coded.dictionary)
        old = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(coded.dictionary)), old)
        unknown = coded.dictionary.take(new)
        calls = [
            unknown.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new), _WORDS_PER_CALL)
        ]
        learnt = pa.chunked_array(
            map(self._encode_words, calls), pa.binary()
        ).combine_chunks()
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(places.is_valid()).chunks, learnt]
        )
        if len(new) and len(self._known) < _REMEMBERED_WORDS:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": unknown, "ids": learnt})]
            )
        return ids.take(np.argsort(np.append(old, new))).take(coded.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._ids("\n".join(words.to_numpy(zero_copy_only=False)) + "\n")
        is_break = ids == self._tokenizer.token_to_id("\n")
        return to_blobs(
            ids[~is_break], np.diff(np.flatnonzero(is_break), prepend=-1) - 1
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )
