"""Exact deduplication that shuffles a few bytes per document, and full texts only for duplicate candidates.

Implements the fingerprint exchange of Sanders, Schlag and Müller (2013):

1. Each input partition sorts short fingerprints of its texts, splits them by range and sends each range,
   Golomb-coded, to its *owner*. A fingerprint is sent at most twice, however many duplicates the partition holds.
2. The owner responds to each message with a bitmap of the fingerprints that it received more than once.
3. Each partition is scanned again and checked against its responses. Rows whose bit is unset are unique and need no
   further work. The rest are duplicate *candidates* and are grouped by their bytes.

Responses are written to the shared directory, partitioned by sender. Each input partition can therefore read its own
responses without being shuffled, even if it is recomputed on another executor.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm import golomb
from tailfin.llm.batches import limit_arrow_batch_size, rebatch_by_text_size
from tailfin.llm.corpus import fill_empty_string, read_corpus_table
from tailfin.llm.groups import dedup_order, select_kept_documents, with_unique_tags
from tailfin.llm.task_files import read_rows
from tailfin.operators.joins import salted_join
from tailfin.sources.workspace import Workspace

FINGERPRINTS_PER_OWNER = 2_000_000

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
    FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
          FROM documents)
    WINDOW copies AS (PARTITION BY text_sha256)
"""


@dataclass(frozen=True)
class FingerprintSpace:
    """Fingerprints made of the first ``bits`` bits of a digest, partitioned into equal ranges across ``owners``."""

    bits: int
    owners: int

    @property
    def span(self) -> int:
        return -(-(1 << self.bits) // self.owners)

    def fingerprints(self, digests: list[bytes]) -> np.ndarray:
        return (
            np.frombuffer(b"".join(digest[:8] for digest in digests), ">u8")
            >> (64 - self.bits)
        ).astype(np.int64)

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this partition's messages: its partition ID, an owner and the encoded fingerprints for that owner."""
        fingerprint_batches = [
            self.fingerprints(_normalise_and_hash(chunk["text"])[1])
            for chunk in rebatch_by_text_size(batches)
        ]
        if not fingerprint_batches:
            return
        distinct, counts = np.unique(
            np.concatenate(fingerprint_batches), return_counts=True
        )
        owners, offsets = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), self.span
        )
        target_owners, starts = np.unique(owners, return_index=True)
        payloads = [
            golomb.encode(owner_offsets)
            for owner_offsets in np.split(offsets, starts[1:])
        ]
        sender = np.full(len(payloads), TaskContext.get().partitionId())
        yield pa.record_batch(
            {"sender": sender, "owner": target_owners, "code": payloads}
        )

    def receive(self, responses_uri: str) -> set[int]:
        """Return this partition's fingerprints that occur exactly once in the corpus."""
        unique = set()
        for response in read_rows(
            f"{responses_uri}/sender={TaskContext.get().partitionId()}"
        ):
            fingerprints = (
                golomb.decode(response["code"]) + response["owner"] * self.span
            )
            is_duplicate = np.unpackbits(
                np.frombuffer(response["bitmap"], np.uint8), count=len(fingerprints)
            )
            unique.update(fingerprints[is_duplicate == 0].tolist())
        return unique

    def screen(
        self, batches: Iterable[pa.RecordBatch], responses_uri: str
    ) -> Iterator[pa.RecordBatch]:
        """Yield every row, keeping the text only for duplicate candidates."""
        unique = self.receive(responses_uri)
        for chunk in rebatch_by_text_size(batches):
            texts, digests = _normalise_and_hash(chunk["text"])
            is_unique = np.array(
                [
                    fingerprint in unique
                    for fingerprint in self.fingerprints(digests).tolist()
                ]
            )
            candidate_texts = pa.array(texts, pa.binary(), mask=is_unique)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": digests,
                    "suspect_text": candidate_texts,
                }
            )


def screen_duplicate_candidates(
    documents: DataFrame, precision_bits: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``digest`` and ``suspect_text`` (the normalized bytes, or null if proven unique).

    About one in ``2 ** precision_bits`` unique texts is a false positive, as is any that lands in a different
    partition on the second scan. False positives affect only performance, not correctness.
    """
    spark = documents.sparkSession
    schema = (
        f"doc_id {dict(documents.dtypes)['doc_id']}, digest binary, suspect_text binary"
    )
    n_rows = documents.count()
    if not n_rows:
        return spark.createDataFrame([], schema)
    n_owners = max(
        math.ceil(n_rows / FINGERPRINTS_PER_OWNER),
        spark.sparkContext.defaultParallelism,
    )
    space = FingerprintSpace(min(n_rows.bit_length() + precision_bits, 62), n_owners)
    texts = documents.select(
        "doc_id", fill_empty_string("text").cast("binary").alias("text")
    )
    messages = texts.mapInArrow(space.send, "sender long, owner long, code binary")
    responses = messages.groupBy("owner").applyInArrow(
        _answer, "sender long, owner long, code binary, bitmap binary"
    )
    responses_dir = Workspace(spark).root / "answers"
    responses.repartition("sender").write.partitionBy("sender").parquet(
        str(responses_dir)
    )
    responses_uri = responses_dir.uri()
    return texts.mapInArrow(
        lambda batches: space.screen(batches, responses_uri), schema
    )


def find_exact_duplicates(documents: DataFrame, precision_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary SHA-256 ``digest`` for each document.

    Texts are compared byte for byte after collapsing each run of ASCII whitespace to one space, without trimming or
    truncation. Null text is treated as empty. Exactly one row per group is kept, even if rows are identical: the one
    with the lowest ID, nulls last. Empty input returns an empty DataFrame.
    """
    with limit_arrow_batch_size(documents.sparkSession):
        screened = with_unique_tags(
            screen_duplicate_candidates(documents, precision_bits)
        )
    is_candidate = F.col("suspect_text").isNotNull()
    candidates = screened.filter(is_candidate)
    # Group by the full bytes, with map-side aggregation before the shuffle, then join the result back on the digest.
    groups = candidates.groupBy("digest", "suspect_text").agg(
        F.min(dedup_order()).alias("keeper"), F.count("*").alias("group_size")
    )
    verified = salted_join(
        candidates.drop("suspect_text"), groups.drop("suspect_text"), "digest"
    )
    unique_docs = screened.filter(~is_candidate).withColumns(
        {"keeper": dedup_order(), "group_size": F.lit(1)}
    )
    return verified.unionByName(unique_docs.drop("suspect_text")).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("tag") == F.col("keeper.tag")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return select_kept_documents(
        documents, find_exact_duplicates(documents), _text_digest()
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained document ID, duplicate group size and text SHA-256 for each document."""
    results = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def _normalise_and_hash(texts: pa.Array) -> tuple[list[bytes], list[bytes]]:
    """Return the normalized texts and their SHA-256 digests."""
    # The brackets prevent split() from trimming leading and trailing whitespace.
    normalized = [
        b" ".join((b"[" + text + b"]").split())[1:-1] for text in texts.to_pylist()
    ]
    return normalized, [hashlib.sha256(text).digest() for text in normalized]


def _text_digest() -> Column:
    """Compute the :func:`_normalise_and_hash` digest as a column. Single spaces need no change and are not matched."""
    return F.unhex(
        F.sha2(
            F.regexp_replace(fill_empty_string("text"), r"\s{2,}|[\x09-\x0D]", " "), 256
        )
    )


def _answer(messages: pa.Table) -> pa.Table:
    """Append a bitmap to each of an owner's messages, flagging fingerprints the owner received more than once."""
    received = [golomb.decode(payload) for payload in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(received), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(values) for values in received])[:-1]
    )
    return messages.append_column(
        "bitmap", pa.array([np.packbits(mask).tobytes() for mask in duplicate_masks])
    )
