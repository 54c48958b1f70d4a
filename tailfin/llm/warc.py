"""Archive web pages as WARC 1.1 records with payload deduplication, and list the contents of archives."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.llm.corpus import let, fill_empty_string, read_corpus_table
from tailfin.llm.warc_gzip import (
    END_OF_RECORD,
    CorruptArchiveError,
    normalise_archives,
    read_index,
    read_records,
)
from tailfin.operators.joins import lookup_join
from tailfin.session import checkpoint
from tailfin.sources.workspace import Workspace

UNKNOWN_URL = "about:blank"

# The base-32 digits produced by Spark's conv(), and the RFC 4648 Base32 alphabet.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    out_dir: str,
    min_revisit_bytes: int = 0,
    records_per_file: int = 50_000,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory of single-stream gzip files.

    Spark's built-in writers can only gzip whole files; :func:`normalise_archives` makes them seekable. The payload is
    the full HTML in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the highest id is the ``response`` and the rest are ``revisit`` records. Null ids rank lowest, and
    rows tied for the highest id are all responses. A null URL is written as :data:`UNKNOWN_URL`. Empty input produces
    an archive with no records.
    """
    url = F.regexp_replace(F.coalesce("url", F.lit(UNKNOWN_URL)), r"[\x00-\x20]", "%20")
    payloads = pages.select(
        "page_id", url.alias("url"), fill_empty_string("html").alias("payload")
    )
    # Deduplicate on SHA-256, because the SHA-1 digest in WARC headers is vulnerable to collision attacks.
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_hash = payloads.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_hash.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_copies"),
    )
    records = lookup_join(
        payloads,
        originals.filter(F.col("n_copies") > 1).drop("n_copies"),
        "content",
        payloads,
    )
    # These files are decompressed only once, so favour speed over compression ratio.
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.select(_format_record(datetime.now(UTC))).write.options(**options).text(
        out_dir, "gzip", END_OF_RECORD
    )


def list_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the pages in normalised archives: id, payload size and digest, ``record_type``, ``refers_to`` and ``url``.

    Size and digest are computed from the bytes actually read. A revisit takes them from the response it refers to.
    """

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.regexp_extract("header", rf"(?i)\n{name}: *([^\r\n]*)", 1), F.lit("")
        )

    index = read_index(spark, archive_dir).filter(
        F.col("record_type").isin("response", "revisit")
    )
    records = read_records(index).select(
        extract_field("WARC-Page-ID").try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        extract_field("WARC-Type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"),
        extract_field("WARC-Target-URI").alias("url"),
        F.coalesce(
            extract_field("WARC-Refers-To"), extract_field("WARC-Record-ID")
        ).alias("response_id"),
    )
    records = checkpoint(records)
    responses = records.filter(F.col("record_type") == "response")
    payloads = responses.select(
        "response_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits = records.filter(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "url", "response_id"
    )
    resolved = lookup_join(revisits, payloads.distinct(), "response_id", revisits)
    return responses.unionByName(resolved).drop("response_id")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages to a new ``archives/*/indexed`` directory in ``out_dir``, then read them back and list them."""
    run_dir = Workspace(spark, out_dir).root / "archives" / uuid.uuid4().hex
    streams_dir = str(run_dir / "streams")
    indexed_dir = str(run_dir / "indexed")
    write_archives(read_corpus_table(spark, data_dir, "pages"), streams_dir)
    if (
        failure := normalise_archives(spark, streams_dir, indexed_dir)
        .dropna(subset="error")
        .first()
    ):
        raise CorruptArchiveError(f"{failure.source}: {failure.error}")
    return list_archived_pages(spark, indexed_dir)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, converting every ten hex digits to eight Base32 characters."""

    def to_base32(hex_digest: Column) -> Column:
        groups = [
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return F.translate(F.concat(*groups), _DIGITS, _BASE32)

    return let(F.sha1(payload), to_base32)


def _format_record(written_at: datetime) -> Column:
    """Format a page as a WARC record, without the trailing record separator."""
    is_revisit = F.col("original").isNotNull() & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("url")),
        "WARC-Date": F.lit(written_at.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), payload_digest(F.col("payload"))
        ),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(F.col("original.page_id"), F.col("original.url"))
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id and task retries write the same ids."""
    digest = F.md5(F.concat_ws(" ", page_id, url, F.hex("content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
