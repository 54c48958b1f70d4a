"""Pack tokenised documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Only documents longer than a sequence are split into multiple chunks. Each full-length chunk becomes its own sequence.
Shorter chunks are hash-partitioned evenly into shards of bounded size, and each shard is packed in a single task.
"""

import copy
import math
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.batches import (
    release_memory,
    limit_arrow_batch_size,
    rebatch_by_text_size,
)
from tailfin.llm.corpus import fill_empty_string, read_corpus_table
from tailfin.llm.groups import with_unique_tags
from tailfin.llm.tokens import Encoder

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 50_000

# Each task encodes a distinct word only once, so fewer, larger tasks do less work overall.
_PARTITIONS_PER_TASK = 6


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order and return each item's bin id (the index of the bin's first item) and offset in the bin.

    Let ``N[g]`` be the number of open bins with remaining capacity (gap) ``g``. Each item is placed to minimise the sum
    of ``N[g] ** 2``, ignoring full bins. This keeps bins of every gap size available, so later items can find an exact
    fit. Ties go to the tightest fit, with a new bin as the last choice.
    """
    bins_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a bin is removed from or added to a gap size. Empty and full bins are excluded.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity] = add_cost[0] = 0
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for item_index, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        bin_id = item_index if gap == capacity else bins_by_gap[gap].pop()
        bins_by_gap[new_gap].append(bin_id)
        bin_ids[item_index], offsets[item_index] = bin_id, capacity - gap
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                n_bins = len(bins_by_gap[changed_gap])
                remove_cost[changed_gap], add_cost[changed_gap] = (
                    1 - 2 * n_bins if n_bins else np.inf
                ), 1 + 2 * n_bins
    return bin_ids, offsets


def pack_with_refinement(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`pack_by_sum_of_squares`, then repack partially filled bins to reduce wasted capacity.

    Repacking uses the same algorithm and repeats until it no longer reduces the number of bins.
    """
    bin_ids, offsets = pack_by_sum_of_squares(lengths, capacity)
    while True:
        repack_indices = np.flatnonzero(
            np.bincount(bin_ids, lengths)[bin_ids] < capacity
        )
        new_bin_ids, new_offsets = pack_by_sum_of_squares(
            lengths[repack_indices], capacity
        )
        if np.count_nonzero(new_offsets == 0) >= np.count_nonzero(
            offsets[repack_indices] == 0
        ):
            return bin_ids, offsets
        bin_ids[repack_indices], offsets[repack_indices] = (
            repack_indices[new_bin_ids],
            new_offsets,
        )


def chunk_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if ``with_ids`` is set, token ``ids``.
    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    sc = documents.sparkSession.sparkContext
    # The broadcast is vocabulary-sized. Each task caches words in its own copy, so idle workers retain no cache.
    broadcast_encoder = sc.broadcast(encoder)

    def encode_and_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_encoder = copy.copy(broadcast_encoder.value)
        for batch in rebatch_by_text_size(batches):
            encoded = task_encoder.encode(batch["text"])
            chunk_positions = [
                (row, start)
                for row, ids in enumerate(encoded)
                for start in range(0, len(ids), capacity)
            ]
            chunks = [
                encoded[row][start : start + capacity] for row, start in chunk_positions
            ]
            row_indices, starts = np.array(chunk_positions).T
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": (starts // capacity).astype(np.int32),
                "start": starts,
                "length": [len(ids) for ids in chunks],
                "ids_crc32": [zlib.crc32(ids) for ids in chunks],
            }
            if with_ids:
                columns["ids"] = pa.array(
                    [ids.astype(np.int32) for ids in chunks], pa.list_(pa.int32())
                )
            yield pa.record_batch(columns)
        del task_encoder
        release_memory()

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), fill_empty_string("text").alias("text")
    )
    n_tasks = max(
        texts.rdd.getNumPartitions() // _PARTITIONS_PER_TASK, sc.defaultParallelism
    )
    return texts.coalesce(n_tasks).mapInArrow(encode_and_chunk, schema)


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Return the rows of :func:`chunk_documents` with each chunk's ``sequence_id`` and ``offset`` in that sequence.

    Chunks are contiguous within a sequence. Every row is tokenised in full and packed, including duplicates and rows
    with a null id. A null or empty text yields only the end-of-document token. Chunks of equal length are placed in
    input order. Empty input yields empty output.
    """
    with limit_arrow_batch_size(documents.sparkSession):
        chunks = with_unique_tags(
            chunk_documents(documents, encoder, capacity, with_ids)
        )
    is_full = F.col("length") == capacity
    full_chunks = chunks.filter(is_full).withColumns(
        {"sequence_id": F.col("tag"), "offset": F.lit(0)}
    )
    partial_chunks = chunks.filter(~is_full)
    n_shards = max(math.ceil(partial_chunks.count() / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("tag", "ascending")])
        bin_ids, offsets = pack_with_refinement(shard["length"].to_numpy(), capacity)
        return pa.table(
            {
                "tag": shard["tag"],
                "sequence_id": shard["tag"].take(bin_ids),
                "offset": offsets,
            }
        )

    shards = partial_chunks.select(
        "tag", "length", F.pmod(F.xxhash64("tag"), F.lit(n_shards)).alias("shard")
    ).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "tag long, sequence_id long, offset long"
    )
    return partial_chunks.join(assignments, "tag").unionByName(full_chunks).drop("tag")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return ``ids``, ``doc_ids`` and ``offsets`` per ``sequence_id``, from chunks packed with ``with_ids=True``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def load_training_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level BPE encoder used for packing from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Encoder(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        end_id=0,
        ignores_spacing=True,
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document chunk when packed into 2,048-token sequences."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        load_training_encoder(tokenizer_dir),
    )
