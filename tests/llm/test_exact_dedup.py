"""Tests for exact deduplication: Golomb coding and the fingerprint exchange."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tailfin.llm import exact_dedup, golomb
from tailfin.session import session_conf, get_checkpoint_dir
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    make_arrow_table,
)

WHITESPACE_ROWS = [
    (1, "a b"),
    (2, "a \t\r\n b"),
    (3, " a b"),
    (4, "\n\na\x0bb"),
    (5, "a b"),
    (6, "A b"),
    (None, "a b"),
]
ROWS = [
    *WHITESPACE_ROWS,
    *make_edge_case_rows(),
    *((100 + n, make_prose(n if n % 3 else 0, 20)) for n in range(300)),
]


@settings(database=None, derandomize=True, deadline=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 9), min_size=1))
def test_golomb_code_round_trips(values):
    assert golomb.decode(golomb.encode(np.sort(values))).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_delta_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 1.7


@pytest.mark.parametrize("precision_bits", [10, -6])
def test_duplicate_groups_match_sql_despite_fingerprint_collisions(
    spark, sql_rows, precision_bits
):
    result_df = exact_dedup.find_exact_duplicates(make_df(spark, ROWS), precision_bits)
    expected = sql_rows(exact_dedup.EXACT_DUPLICATES_SQL, make_arrow_table(ROWS))
    assert Counter(
        (*row[:4], row.digest.hex()) for row in result_df.collect()
    ) == Counter(expected)


def test_only_duplicate_candidates_retain_text(spark):
    rows = exact_dedup.screen_duplicate_candidates(
        make_df(spark, ROWS), precision_bits=30
    ).collect()
    digest_counts = Counter(row.digest for row in rows)
    assert len(rows) == len(ROWS)
    assert all(
        (row.suspect_text is not None) == (digest_counts[row.digest] > 1)
        for row in rows
    )


def test_dedup_keeps_one_full_row_per_text(spark, sql_rows):
    documents_df = make_df(spark, ROWS)
    deduplicated_df = exact_dedup.drop_exact_duplicates(documents_df)
    expected = Counter(
        row[0]
        for row in sql_rows(exact_dedup.EXACT_DUPLICATES_SQL, make_arrow_table(ROWS))
        if row[3]
    )
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in rows) == expected
    assert set(rows) <= set(documents_df.collect())


def test_exchange_recovers_when_every_sender_task_fails_once(spark, sql_rows):
    @F.arrow_udf("string")
    def fail_on_first_attempt(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return texts

    result_df = exact_dedup.find_exact_duplicates(
        make_df(spark, ROWS).withColumn("text", fail_on_first_attempt("text"))
    )
    expected = sql_rows(exact_dedup.EXACT_DUPLICATES_SQL, make_arrow_table(ROWS))
    assert Counter(
        (*row[:4], row.digest.hex()) for row in result_df.collect()
    ) == Counter(expected)


def test_screening_tolerates_repartitioning_between_reads(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_conf(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "2"}):
        screened_df = exact_dedup.screen_duplicate_candidates(
            make_df(spark, ROWS).repartition("doc_id"), precision_bits=30
        )
    with session_conf(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "5"}):
        rows = screened_df.collect()
    digest_counts = Counter(row.digest for row in rows)
    assert len(rows) == len(ROWS)
    assert {digest_counts[row.digest] for row in rows if row.suspect_text is None} == {
        1
    }
    assert any(
        digest_counts[row.digest] == 1 for row in rows if row.suspect_text is not None
    )


def test_checkpoint_dir_supports_special_characters(spark, tmp_path):
    get_checkpoint_dir(spark)
    with session_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_conf(spark, {"spark.checkpoint.dir": str(tmp_path / "a b%20é")}):
            rows = exact_dedup.screen_duplicate_candidates(
                make_df(spark, [(1, "a"), (2, "b"), (3, "b")]), 30
            ).collect()
    assert {row.doc_id: row.suspect_text for row in rows} == {1: None, 2: b"b", 3: b"b"}


def test_report_matches_sql(spark, sample_dir, sql_rows):
    expected = sql_rows(
        exact_dedup.EXACT_DUPLICATES_SQL,
        pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert (
        collect_sorted_rows(exact_dedup.exact_duplicate_report(spark, sample_dir))
        == expected
    )


def test_empty_input(no_documents):
    assert exact_dedup.find_exact_duplicates(no_documents).collect() == []
