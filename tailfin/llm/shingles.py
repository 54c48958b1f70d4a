"""TF-IDF vectors of word shingles, with document frequencies computed over all distinct texts in the corpus.

Exploding to one row per shingle and joining would shuffle many times the corpus size. Instead, texts are partitioned
into *blocks* of bounded size. Each block pre-aggregates its shingle counts and emits one packed row per *shard* of the
hash range. Each shard sums the counts from all blocks and returns the IDFs in the same order. A shingle costs one entry
per block regardless of its frequency.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailfin.llm.batches import from_blobs, rebatch_by_text_size, to_blobs

BLOCK_BYTES = 6 << 20

# The high bits of a shingle's hash select its shard, and the low bytes are its key within that shard. Shard size stays
# constant as the corpus grows, so about one shingle in a million collides with another.
_SHARD_BITS, _KEY_BYTES = 24, 5
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_VECTOR_SCHEMA = "node long, digest binary, total double, own double, shingles binary, weights binary"


def shingle_counts(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of ``width``-word shingles and their counts. Shorter texts give one shingle."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    hashes = np.zeros(max(len(word_hashes) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return np.unique(hashes, return_counts=True)


@dataclass(frozen=True)
class ShingleWeigher:
    """Computes TF-IDF shingle weights for a corpus of ``n_texts`` distinct texts totalling ``n_bytes``.

    Each weight is ``(1 + ln tf) * idf``. The IDF is ``ln(n_texts / df)``, rescaled to range from ``idf_floor`` for a
    shingle present in every text to 1 for a shingle unique to one text.
    """

    n_texts: int
    n_bytes: int
    width: int
    idf_floor: float
    min_shared: float

    def vectors(self, texts: DataFrame) -> DataFrame:
        """Vectorise each distinct ``digest`` and ``text`` with at least ``min_shared`` of its weight in shared shingles.

        Each vector has a unique ``node`` id, its ``total`` weight, and packed ``shingles`` (uint64) and ``weights``
        (float32), sorted rarest first in the same global order. Shingles unique to the text are merged into a single
        entry of weight ``own``, which preserves weighted Jaccard similarity.
        """
        n_partitions = max(
            math.ceil(self.n_bytes / BLOCK_BYTES),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        compressed_texts = texts.select("digest", "text").mapInArrow(
            _compress_distinct_texts, "digest binary, packed binary"
        )
        blocks = (
            compressed_texts.withColumn(
                "block", F.pmod(F.xxhash64("digest"), F.lit(n_partitions))
            )
            .repartition("block")
            .dropDuplicates(["block", "digest"])
            .groupBy("block")
        )
        counts = blocks.applyInArrow(
            lambda block: self._count(block, n_partitions),
            "block long, shard long, keys binary, counts binary",
        )
        shard_idfs = counts.groupBy("shard").applyInArrow(
            lambda shard: self._answer(shard), "block long, shard long, idfs binary"
        )
        return blocks.cogroup(shard_idfs.groupBy("block")).applyInArrow(
            lambda block, idfs: self._weigh(block, idfs), _VECTOR_SCHEMA
        )

    def _shingled(self, block: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        decompress = zstandard.ZstdDecompressor().decompress
        return [
            shingle_counts(decompress(packed), self.width)
            for packed in block["packed"].to_pylist()
        ]

    def _count(self, block: pa.Table, n_shards: int) -> pa.Table:
        """Return one row per shard with the block's sorted distinct shingles and their local document frequencies."""
        hashes, counts = np.unique(
            np.concatenate([text_hashes for text_hashes, _ in self._shingled(block)]),
            return_counts=True,
        )
        shards, sizes = np.unique(
            (hashes >> (64 - _SHARD_BITS)) * n_shards >> _SHARD_BITS, return_counts=True
        )
        keys = (
            hashes.astype("<u8", copy=False)
            .view(np.uint8)
            .reshape(-1, 8)[:, :_KEY_BYTES]
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shards)),
                "shard": shards.astype(np.int64),
                "keys": to_blobs(keys, sizes),
                "counts": to_blobs(counts.astype(np.uint32), sizes),
            }
        )

    def _answer(self, shard: pa.Table) -> pa.Table:
        """Sum the shard's document frequencies and return the IDFs of each block's shingles."""
        counts = from_blobs(shard["counts"], np.uint32)
        keys = np.zeros((len(counts), 8), np.uint8)
        keys[:, :_KEY_BYTES] = from_blobs(shard["keys"], np.uint8).reshape(
            -1, _KEY_BYTES
        )
        _, key_indices = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
        scaled_log_freq = np.log(np.bincount(key_indices, counts)) / math.log(
            max(self.n_texts, 2)
        )
        idfs = (1 - (1 - self.idf_floor) * np.minimum(scaled_log_freq, 1)).astype(
            np.float32
        )
        sizes = pc.binary_length(shard["keys"]).to_numpy() // _KEY_BYTES
        return shard.select(["block", "shard"]).append_column(
            "idfs", to_blobs(idfs[key_indices], sizes)
        )

    def _weigh(self, block: pa.Table, shard_idfs: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        shingles_per_text = self._shingled(block)
        _, shingle_indices = np.unique(
            np.concatenate([text_hashes for text_hashes, _ in shingles_per_text]),
            return_inverse=True,
        )
        all_idfs = from_blobs(shard_idfs.sort_by("shard")["idfs"], np.float32)[
            shingle_indices
        ]
        idfs_per_text = np.split(
            all_idfs,
            np.cumsum([len(text_hashes) for text_hashes, _ in shingles_per_text])[:-1],
        )
        first_node = block["block"][0].as_py() << 32
        vectors = []
        for index, (digest, (hashes, counts), idfs) in enumerate(
            zip(block["digest"].to_pylist(), shingles_per_text, idfs_per_text)
        ):
            weights = (1 + np.log(counts)) * idfs
            is_shared = idfs < 1
            if weights[is_shared].sum() < self.min_shared * weights.sum():
                continue
            unshared_weight = weights[~is_shared].sum()
            order = np.flatnonzero(is_shared)[
                np.argsort(-idfs[is_shared], kind="stable")
            ]
            hashes = hashes[order]
            weights = weights[order].astype(np.float32)
            if unshared_weight:
                hashes = np.insert(hashes, 0, np.frombuffer(digest, np.uint64, 1))
                weights = np.insert(weights, 0, unshared_weight)
            total_weight = weights.sum(dtype=np.float64)
            vectors.append(
                (
                    first_node + index,
                    digest,
                    total_weight,
                    unshared_weight,
                    hashes.tobytes(),
                    weights.tobytes(),
                )
            )
        column_names = [column.split()[0] for column in _VECTOR_SCHEMA.split(",")]
        return pa.table(dict(zip(column_names, map(pa.array, zip(*vectors)))))


def _compress_distinct_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate, lowercase and compress a partition's texts before the shuffle."""
    compress = zstandard.ZstdCompressor(level=1).compress
    seen = set()
    for chunk in rebatch_by_text_size(batches):
        texts = dict(
            zip(
                chunk["digest"].to_pylist(),
                pc.utf8_lower(chunk["text"]).cast(pa.binary()).to_pylist(),
            )
        )
        new_digests = [digest for digest in texts if digest not in seen]
        seen.update(new_digests)
        packed = [compress(texts[digest]) for digest in new_digests]
        yield pa.record_batch(
            {
                "digest": pa.array(new_digests, pa.binary()),
                "packed": pa.array(packed, pa.binary()),
            }
        )
