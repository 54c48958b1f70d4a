"""Tests for input readers, CSV exports and versioned tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tailfin.errors import MissingInputError
from tailfin.session import get_checkpoint_dir
from tailfin.sources.files import SharedPath
from tailfin.sources.html_tables import extract_html_tables
from tailfin.sources.stored import VersionedTable, make_upsert_merge
from tailfin.sources.tables import read_csv, read_optional_table, read_table
from tailfin.sources.workspace import Workspace
from tests.support import read_export, to_sorted_tuples


def test_missing_table(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match="type_patches.parquet nor type_patches.csv"
    ):
        read_table(spark, str(tmp_path), "type_patches")
    optional_df = read_optional_table(spark, str(tmp_path), "type_patches")
    assert (
        optional_df.columns == ["line_no", "aircraft_type", "model_name_manual"]
        and optional_df.isEmpty()
    )


def test_csv_input_applies_declared_types_and_parses_nulls(spark, tmp_path):
    csv_text = '\N{BOM}aircraft_type,entry_year,a.b\nB738,1997.0,"x,\n""y"""\nA320,soon,NA\nnan, 2001 ,\n'
    (tmp_path / "aircraft_models.csv").write_text(csv_text)
    models_df = read_table(spark, str(tmp_path), "aircraft_models")
    assert models_df.dtypes == [
        ("aircraft_type", "string"),
        ("entry_year", "int"),
        ("a.b", "string"),
    ]
    assert models_df.collect() == [
        ("B738", 1997, 'x,\n"y"'),
        ("A320", None, None),
        (None, 2001, None),
    ]


def test_csv_ids_keep_64_bit_precision(spark, tmp_path):
    (tmp_path / "type_patches.csv").write_text(
        f"line_no,aircraft_type\n{2**63 - 1},A\n{2**63},B\n7.0,C\n"
    )
    assert read_table(spark, str(tmp_path), "type_patches").collect() == [
        (2**63 - 1, "A"),
        (None, "B"),
        (7, "C"),
    ]


def test_rows_without_an_order_column_are_numbered_in_file_order(spark, tmp_path):
    input_dir = tmp_path / "type_patches.csv"
    input_dir.mkdir()
    codes_by_file = {
        "1.csv": ["Z", "A"],
        "2.csv": [f"T{number}" for number in range(500, 0, -1)],
        "3.csv": ["M"],
    }
    for name, lines in codes_by_file.items():
        (input_dir / name).write_text("\n".join(["aircraft_type", *lines]))
    patches_df = read_table(spark, str(tmp_path), "type_patches").select(
        "line_no", "aircraft_type"
    )
    assert to_sorted_tuples(patches_df) == list(
        enumerate(sum(codes_by_file.values(), []), start=1)
    )


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("country,region\nElan,North\n")
    (tmp_path / "2.csv").write_text("region,country\nSouth,Ost\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_raw_file_directory_is_read_as_one_row_per_file(spark, tmp_path):
    files = {
        "fleet_sheets/b.csv": b"airline\r\nA\xff",
        "fleet_sheets/a.csv": b"type",
        "fleet_sheets/notes.txt": b"no sheet",
        "type_name_files/names.json": b"[]",
        "type_name_files/planes.dat": b'"Jet","738","B738"',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    sheets_df = read_table(spark, str(tmp_path), "fleet_sheets")
    assert to_sorted_tuples(sheets_df.drop("path")) == [
        (1, "type"),
        (2, "airline\r\nA\N{REPLACEMENT CHARACTER}"),
    ]
    name_files_df = read_table(spark, str(tmp_path), "type_name_files")
    assert to_sorted_tuples(name_files_df.drop("path")) == [
        (1, "json", "[]"),
        (2, "lines", '"Jet","738","B738"'),
    ]


def test_extracts_tables_from_html_pages(spark):
    # Synthetic pages; the third is truncated.
    complex_html = """<script>"<table><tr><td>code</table>"</script><!-- <table><tr><td>note</table> -->
        <TABLE class="list"><caption>Types</caption><thead><tr><th>ICAO<br>code</th><th colspan="2">Model</th></tr>
        <tbody><tr><td> <a href="#">B738</a>
        </td><td>A&amp;B&#160;&lt;800&gt;<td></tr></TABLE>
        <table><tr><td>outer<table><tr><td>inner</td></tr></table></td></tr></table><table></table>"""
    large_html = "<table><tr><th>h" + "<tr><td><b>x</b>" * 50_000 + "</table>"
    pages_df = spark.createDataFrame(
        enumerate([complex_html, None, "<table><tr><td>a", large_html]),
        "page_id long, html string",
    )
    assert extract_html_tables(pages_df).collect() == [
        (1, 0, ["ICAO code", "Model", "Model"], [["B738", "A&B <800>", ""]]),
        (2, 0, ["outer"], []),
        (3, 0, ["inner"], []),
        (4, 0, None, []),
        (1, 2, None, []),
        (1, 3, ["h"], [["x"]] * 50_000),
    ]


def test_rowspan_stops_at_row_group_end_and_large_colspan_expands(spark):
    # Synthetic page.
    html = "<table><thead><th rowspan=9>h<tbody><tr><td>a<td rowspan=0>b<tr><tr><td>c<tfoot><td colspan=1000>d</table>"
    [table] = extract_html_tables(
        spark.createDataFrame([(1, html)], "page_id long, html string")
    ).collect()
    assert [table.headings, *table.cells] == [
        ["h"],
        ["a", "b"],
        [None, "b"],
        ["c", "b"],
        ["d"] * 1000,
    ]


def test_csv_export_round_trips_and_overwrites(spark, out_dir):
    workspace = Workspace(spark, out_dir)
    workspace.export_csv("names", spark.range(100, numPartitions=5))
    rows = [["1", ' padded, "quoted" '], ["2", "two\nlines"], ["3", "back\\slash 航空"]]
    workspace.export_csv(
        "names", spark.createDataFrame(rows[::-1], ["id", "name"]), ["id"]
    )
    assert read_export(out_dir, "names") == (["id", "name"], rows)
    assert to_sorted_tuples(
        read_csv(spark, workspace.export_path("names.csv"))
    ) == list(map(tuple, rows))


def test_default_workspace_is_under_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert str(Workspace(spark).root).startswith(get_checkpoint_dir(spark))


def test_failed_write_leaves_previous_version_readable(spark, out_dir):
    table = Workspace(spark, out_dir).table("numbers")
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).filter(F.assert_true(F.col("id") < 7, "disk full").isNull())
        )
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    assert (
        to_sorted_tuples(table.replace(spark.range(1)))
        == to_sorted_tuples(table.read())
        == [(0,)]
    )


def test_version_without_success_marker_is_ignored(spark, out_dir):
    table = Workspace(spark, out_dir).table("numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(5))
    Path(table.current_folders()[0], "_SUCCESS").unlink()
    assert to_sorted_tuples(table.read()) == [(0,)]


def test_upserts_merge_across_replays_and_compaction(spark, out_dir):
    table = VersionedTable(
        SharedPath(spark, out_dir), make_upsert_merge(["id"]), compact_after=2
    )
    for version in [0, 1, 1, 2, 2, 3]:
        table.add(
            spark.range(version, version + 2).withColumn("batch", F.lit(version)),
            version,
        )
        assert to_sorted_tuples(table.read()) == [
            (key, min(key, version)) for key in range(version + 2)
        ]
        assert len(table.current_folders()) <= 2
