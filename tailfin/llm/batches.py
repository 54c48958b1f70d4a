"""Helpers for Arrow batches within tasks: limiting batch size and converting to and from NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.corpus import fill_empty_string
from tailfin.session import session_conf

CHUNK_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at :data:`CHUNK_BYTES`. The JVM and Python retain memory used by larger ones."""
    return session_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the same rows in batches of about :data:`CHUNK_BYTES` of ``text``, without splitting any text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // CHUNK_BYTES
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            yield batch.slice(start, size)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. A worker outlives its task, and the next stage may start other workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    documents: DataFrame,
    func: Callable[[pa.Array], object],
    output_col: str,
    data_type: str,
) -> DataFrame:
    """Return ``doc_id`` and ``output_col``. ``func`` maps a batch of null-filled texts to an array of output values."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], output_col: func(chunk["text"])}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), fill_empty_string("text").alias("text")
    )
    return texts.mapInArrow(process_batches, f"doc_id long, {output_col} {data_type}")


def to_blobs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column where row ``i`` holds the next ``counts[i]`` items."""
    item_bytes = values[:1].nbytes
    offsets = (np.concatenate([[0], np.cumsum(counts)]) * item_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack all rows of a binary column into one flat NumPy array."""
    return np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)
