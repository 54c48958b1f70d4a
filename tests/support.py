"""Helpers for building inputs and for comparing and reading results."""

import csv
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tailfin.schemas import SCHEMAS

# Force large-scale query plans on small inputs: no automatic broadcast joins, and many shuffle partitions.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's declared schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_input_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples in a canonical order, sorting by floating-point columns last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, tolerating floating-point error from summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))


def job_name(value) -> str:
    """Return the pytest ID for a ``(job, sql)`` parameter."""
    return getattr(value, "__name__", "sql")


def read_export(out_dir: str, name: str) -> tuple[list[str], list[list[str]]]:
    """Read the header and rows of a CSV export in file order, using a parser independent of Spark."""
    header, rows = None, []
    for part_file in sorted(Path(out_dir, "exports", f"{name}.csv").glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as stream:
            header, *part_rows = csv.reader(stream)
        rows += part_rows
    assert header is not None, f"no export {name}"
    return header, rows


def read_json_export(out_dir: str, name: str) -> list[dict]:
    part_files = Path(out_dir, "exports", f"{name}.json").glob("part-*.json")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def read_report(out_dir: str, name: str) -> dict:
    return json.loads(Path(out_dir, "reports", f"{name}.json").read_text())


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
