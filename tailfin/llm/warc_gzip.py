"""Make monolithic WARC archives seekable, and read records through their offset index.

A single-stream gzip archive is not splittable: one task must read it from the start. The normaliser decompresses each
file in one streaming pass and writes every record as a separate gzip member, with a sidecar index of one JSON line per
record. Any task can then fetch any record, and filtering the index avoids reading the rest.

Tasks open files through PyArrow, so the files must be on a filesystem accessible to both PyArrow and Spark.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.task_files import resolve_uri
from tailfin.session import checkpoint
from tailfin.sources.files import SharedPath

INDEX_SUFFIX = ".idx"
END_OF_RECORD = "\r\n\r\n"

_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when the decompressed data is not a sequence of complete WARC records."""


def normalise_archives(
    spark: SparkSession, in_dir: str, out_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite every ``*.gz`` file under ``in_dir`` into ``out_dir``, and return one status row per file.

    Each row has the ``source``, the new ``archive``, ``n_records`` and an ``error``. Record bytes and order are
    preserved for both single- and multi-member gzip sources, and a task buffers one compressed record at a time. For a
    corrupt file, the records before the corruption are kept and the error is reported. An empty file produces an empty
    archive, and an empty directory produces no rows. Files are renamed into place only once complete, so failed or
    duplicate task attempts are safe.
    """
    out_path = SharedPath(spark, out_dir)
    out_uri = out_path.uri()
    schema = pa.schema(
        {
            "source": pa.string(),
            "archive": pa.string(),
            "n_records": pa.int64(),
            "error": pa.string(),
        }
    )

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _normalise_archive(source, out_uri, level)
                for source in batch["file_path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        in_dir, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    results = files.select("_metadata.file_path").mapInArrow(
        normalise_partition,
        "source string, archive string, n_records long, error string",
    )
    results = checkpoint(results)
    (out_path / "_SUCCESS").write_text("")
    return results


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``target_uri``."""
    schema = "offset long, length long, " + ", ".join(
        f"{name} string" for name in _INDEXED_FIELDS
    )
    index = spark.read.json(
        archive_dir, schema, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    archive = F.regexp_replace("_metadata.file_path", f"{re.escape(INDEX_SUFFIX)}$", "")
    return index.select(archive.alias("archive"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC ``header`` and ``payload`` (excluding HTTP headers) of each record listed in ``index``."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for archive, members in groupby(entries, key=lambda entry: entry[0]):
            fs, path = resolve_uri(archive)
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
                yield from _batch_records(
                    _read_member(file, offset, length) for _, offset, length in members
                )

    return index.select("archive", "offset", "length").mapInArrow(
        read_partition, "header string, payload binary"
    )


def _normalise_archive(source: str, out_uri: str, level: int) -> dict:
    # Hash the source path to avoid collisions between same-named files in different directories.
    stem = posixpath.basename(source).partition(".")[0]
    archive = f"{out_uri.rstrip('/')}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    result = {"source": source, "archive": archive, "n_records": 0, "error": None}
    fs, path = resolve_uri(source)
    with (
        fs.open_input_stream(path, None, _BUFFER_BYTES) as source_file,
        _atomic_write(archive + INDEX_SUFFIX) as index_file,
        _atomic_write(archive) as archive_file,
    ):
        try:
            for fields, member in _compress_records(
                gzip.GzipFile(fileobj=source_file, mode="rb"), level
            ):
                entry = {"offset": archive_file.tell(), "length": len(member)}
                entry |= {
                    name: fields.get(field) for name, field in _INDEXED_FIELDS.items()
                }
                archive_file.write(member)
                index_file.write(json.dumps(entry).encode() + b"\n")
                result["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            result["error"] = str(exc)
    return result


def _compress_records(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and gzip member. Content-Length alone determines where a record ends."""
    while header := _read_header(stream):
        fields = _fields(header.decode(errors="replace"))
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        remaining = int(fields["content-length"])
        parts = [compressor.compress(header)]
        while remaining:
            chunk = stream.read(min(remaining, _BUFFER_BYTES))
            if not chunk:
                raise CorruptArchiveError("The last record is cut off")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(END_OF_RECORD.encode()), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its terminating blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_BUFFER_BYTES):
        if header and line in (b"\r\n", b"\n"):
            return bytes(header + line)
        if header or line.startswith(b"WARC/"):
            header += line
        elif not line.isspace():
            raise CorruptArchiveError("A record does not begin with a WARC version")
    if header:
        raise CorruptArchiveError("The last header is cut off")
    return b""


def _fields(header: str) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.split("\n"))
    return {name.lower(): value.strip() for name, _, value in pairs}


def _read_member(file: BinaryIO, offset: int, length: int) -> tuple[str, bytes]:
    file.seek(offset)
    record = zlib.decompress(file.read(length), _GZIP_FORMAT)
    header_bytes, block = _BLANK_LINE.split(record[: -len(END_OF_RECORD)], maxsplit=1)
    header = header_bytes.decode(errors="replace")
    if _fields(header).get("content-type", "").startswith("application/http"):
        block = b"".join(_BLANK_LINE.split(block, maxsplit=1)[1:])
    return header, block


def _batch_records(records: Iterator[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
    for first in records:
        rows, n_bytes = [first], len(first[1])
        while n_bytes < _BATCH_BYTES and (record := next(records, None)):
            rows.append(record)
            n_bytes += sum(map(len, record))
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], ["header", "payload"]
        )


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, and rename it to ``uri`` only if the ``with`` block succeeds."""
    fs, path = resolve_uri(uri)
    fs.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, path)
