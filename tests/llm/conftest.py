"""Fixtures for the corpus tests."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_df, sort_rows


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_df(spark, [])


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture
def sql_rows():
    """Return a function that runs DuckDB SQL against a documents table and returns the sorted rows."""

    def run_query(sql: str, documents: pa.Table) -> list[tuple]:
        with duckdb.connect() as conn:
            conn.register("documents", documents)
            return sort_rows(conn.sql(sql).fetchall())

    return run_query
