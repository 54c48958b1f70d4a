"""Test WARC round trips and reading normalised archives by gzip member. All records are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tailfin.llm import warc, warc_gzip
from tests.llm.corpora import PAGE_SCHEMA, make_df, sort_rows, collect_sorted_rows

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
ROWS = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (None, "http://a.example/0", "<p>same</p>"),
    (2, None, None),
    (3, "http://a.example/\r\nWARC-Type: revisit", ""),
    (-4, "", RECORD_LIKE_PAYLOAD),
    (None, None, "\nnameless"),
    (2**62, "http://b.example/航空", "long " * 700_000),
]


def compute_expected_listing(rows, min_bytes: int = 0) -> list[tuple]:
    listing = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        original_id = (
            max(matching_ids, default=None) if len(payload) >= min_bytes else page_id
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        listing.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *dedup_fields,
            )
        )
    return sort_rows(listing)


def make_warc_record(record_number: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r{record_number}>\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_members_by_index(archive_path: Path) -> list[bytes]:
    content = archive_path.read_bytes()
    members = []
    end_offset = 0
    for entry in map(json.loads, Path(f"{archive_path}.idx").read_text().splitlines()):
        decompressor = zlib.decompressobj(31)
        assert entry["offset"] == end_offset
        end_offset += entry["length"]
        members.append(decompressor.decompress(content[entry["offset"] : end_offset]))
        assert decompressor.eof and not decompressor.unused_data
    assert end_offset == len(content)
    return members


@pytest.mark.parametrize(
    ("rows", "min_bytes"),
    [(ROWS, 0), (ROWS, 11), ([], 0)],
    ids=["odd", "threshold", "empty"],
)
def test_pages_round_trip(spark, tmp_path, rows, min_bytes):
    raw_dir = str(tmp_path / "streams")
    indexed_dir = str(tmp_path / "with space")
    warc.write_archives(
        make_df(spark, rows, PAGE_SCHEMA), raw_dir, min_bytes, records_per_file=2
    )
    assert not any(
        result.error
        for result in warc_gzip.normalise_archives(
            spark, raw_dir, indexed_dir
        ).collect()
    )
    assert collect_sorted_rows(
        warc.list_archived_pages(spark, indexed_dir).drop("url")
    ) == compute_expected_listing(rows, min_bytes)


def test_writes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path, out_dir
):
    records = [
        make_warc_record(0, b""),
        make_warc_record(1, RECORD_LIKE_PAYLOAD.encode()),
        make_warc_record(2, bytes(range(256)) * 9000),
    ]
    warc_bytes = b"".join(records)
    files = {
        "monolithic": (gzip.compress(warc_bytes), 3, False),
        "chopped": (
            gzip.compress(warc_bytes[:70]) + gzip.compress(warc_bytes[70:]),
            3,
            False,
        ),
        "empty": (gzip.compress(b""), 0, False),
        "short": (gzip.compress(warc_bytes[:-100]), 2, True),
        "truncated": (gzip.compress(warc_bytes)[:-100], 2, True),
        "foreign": (gzip.compress(records[0] + b"not a record\n"), 1, True),
        "plain": (warc_bytes, 0, True),
    }
    (tmp_path / "in").mkdir()
    for name, (content, _, _) in files.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    for _ in range(2):
        results = warc_gzip.normalise_archives(
            spark, str(tmp_path / "in"), out_dir
        ).collect()
    assert len(results) == len(list(Path(out_dir).glob("*.gz"))) == len(files)
    for result in results:
        _, n_records, is_corrupt = files[Path(result.source).name.partition(".")[0]]
        assert (result.n_records, result.error is not None) == (n_records, is_corrupt)
        assert (
            read_members_by_index(Path(out_dir, Path(result.archive).name))
            == records[:n_records]
        )
    index_df = warc_gzip.read_index(spark, out_dir).filter("record_id = '<r1>'")
    assert [row.payload for row in warc_gzip.read_records(index_df).collect()] == [
        RECORD_LIKE_PAYLOAD.encode()
    ] * 4


def test_all_pages_are_archived(spark, sample_dir):
    rows = list(zip(*pq.read_table(f"{sample_dir}/pages.parquet").to_pydict().values()))
    assert collect_sorted_rows(
        warc.archive_pages(spark, sample_dir).drop("url")
    ) == compute_expected_listing(rows)
