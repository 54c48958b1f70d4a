"""Tests for CSV and workbook ingestion, using Python's csv module as the reference parser."""

import csv
import io
import re
import zipfile

import pytest

from tailfin.errors import MissingInputError
from tailfin.fleet import sheets
from tailfin.fleet.headings import (
    EXPECTED_COLUMNS,
    STANDARD_COLUMNS,
    COLUMN_ALIASES,
    resolve_columns,
)
from tests.support import (
    read_export,
    read_report,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def parse_expected_sheets(
    data_dir: str,
) -> list[tuple[int, list[str], list[list[str]]]]:
    parsed = []
    for sheet_id, text in to_sorted_tuples(run_sql("FROM fleet_sheets", data_dir)):
        stream = io.StringIO((text or "").removeprefix("\N{BOM}"), newline="")
        headers, *records = [record for record in csv.reader(stream) if record] or [[]]
        parsed.append((sheet_id, headers, records))
    return parsed


def normal(header: str) -> str:
    return re.sub("__", "_", re.sub("[ /-]", "_", header.strip().lower()))


def map_headers_to_columns(headers: list[str]) -> list[str | None]:
    targets = [
        next(
            (
                name
                for name in COLUMN_ALIASES
                if normal(h) in (name, *COLUMN_ALIASES[name])
            ),
            None,
        )
        for h in headers
    ]
    return [
        None if target in targets[:index] else target
        for index, target in enumerate(targets)
    ]


def clean_field(column: str, field: str) -> str | float | None:
    text = (
        ""
        if field in ("NA", "N/A", "n/a", "#N/A", "NULL", "null")
        else " ".join(field.split())
    )
    if column == "total_fleet_size":
        return (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            else None
        )
    return None if text in ("", "nan", "NaN", "None") else text


def test_column_mapping(spark, data_dir):
    assert to_sorted_tuples(sheets.sheet_column_mapping(spark, data_dir)) == [
        (sheet_id, position, header, normal(header), target)
        for sheet_id, headers, _ in parse_expected_sheets(data_dir)
        for position, (header, target) in enumerate(
            zip(headers, map_headers_to_columns(headers)), start=1
        )
    ]


def test_schema_check(spark, data_dir):
    expected = []
    for sheet_id, headers, records in parse_expected_sheets(data_dir):
        found = [target for target in map_headers_to_columns(headers) if target]
        missing = [column for column in EXPECTED_COLUMNS if column not in found]
        is_usable = "airline_name" in found and "aircraft_type" in found
        expected.append(
            (sheet_id, ",".join(missing), ",".join(found), is_usable, len(records))
        )
    assert to_sorted_tuples(sheets.sheet_schema_check(spark, data_dir)) == expected


def test_ingest(spark, data_dir, out_dir):
    expected_by_key = {}
    unrecognised_ids = []
    n_records = 0
    for sheet_id, headers, records in parse_expected_sheets(data_dir):
        n_records += len(records)
        if not any(map_headers_to_columns(headers)):
            unrecognised_ids.append(sheet_id)
        for record_no, record in enumerate(records, start=1):
            fields = dict(zip(map_headers_to_columns(headers), record))
            values = [
                clean_field(column, fields.get(column, ""))
                for column in STANDARD_COLUMNS
            ]
            airline, _, type_code, registration, _, _ = values
            if airline and type_code:
                expected_by_key.setdefault(
                    (airline, registration, None if registration else type_code),
                    (sheet_id, record_no, *values),
                )
    assert to_sorted_tuples(
        sheets.fleet_sheets_ingest(spark, data_dir, out_dir)
    ) == list(expected_by_key.values())
    assert (
        sorted(int(row[0]) for row in read_export(out_dir, "sheets_unrecognised")[1])
        == unrecognised_ids
    )
    assert len(read_export(out_dir, "fleet_clean")[1]) == len(expected_by_key)
    assert read_report(out_dir, "fleet_clean")["rows_read"] == n_records


def test_repartitioning_large_sheets_gives_same_result(spark, odd_dir, monkeypatch):
    expected = to_sorted_tuples(sheets.fleet_sheets_ingest(spark, odd_dir))
    monkeypatch.setattr(sheets, "GIANT_CSV_BYTES", 300)
    assert to_sorted_tuples(sheets.fleet_sheets_ingest(spark, odd_dir)) == expected


def test_header_overrides_take_precedence_over_aliases(spark, tmp_path):
    headers = ["Airline", "Type", "Owner", "Model", "Keeper"]
    overrides = {"Keeper": "airline_name", "Owner": "airline_name", "Type": "msn"}
    data_dir = write_tables(
        tmp_path, fleet_sheets=[{"sheet_id": 1, "csv_text": ",".join(headers)}]
    )
    mapping = {
        row[4]: row[2]
        for row in to_sorted_tuples(
            sheets.sheet_column_mapping(spark, data_dir, overrides)
        )
        if row[4]
    }
    assert mapping == resolve_columns(headers, overrides)
    assert mapping == {"airline_name": "Owner", "msn": "Type", "aircraft_type": "Model"}
    with pytest.raises(ValueError, match="colour"):
        resolve_columns(headers, {"Owner": "colour"})


def test_large_fields_and_unclosed_quotes_do_not_affect_other_sheets(spark, tmp_path):
    # Synthetic data: the first sheet has an unclosed quote.
    long_name = 'a"b,' * 200_000
    csv_texts = [
        'airline,type\n"Open,B738\nNext,A320\n',
        'airline,type\n"' + long_name.replace('"', '""') + '",E190\n',
    ]
    rows = [
        {"sheet_id": sheet_id, "csv_text": text}
        for sheet_id, text in enumerate(csv_texts)
    ]
    fleet_rows = to_sorted_tuples(
        sheets.fleet_sheets_ingest(spark, write_tables(tmp_path, fleet_sheets=rows))
    )
    assert [(row[2], row[4]) for row in fleet_rows] == [
        ('"Open', "B738"),
        ("Next", "A320"),
        (long_name, "E190"),
    ]


def write_workbook(path, shared_strings: list[str], first_sheet_xml: str) -> None:
    """Write a workbook in the standard XLSX layout, with its first sheet stored as sheet2.xml."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    parts = {
        "xl/workbook.xml": f'<workbook {main_ns} {rels_ns}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": f"<sst {main_ns}>{''.join(f'<si>{text}</si>' for text in shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_ns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{first_sheet_xml}</sheetData></worksheet>",
    }
    with zipfile.ZipFile(path, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)


def test_workbook_ingest(spark, tmp_path, out_dir):
    with pytest.raises(MissingInputError):
        sheets.fleet_workbook_ingest(spark, str(tmp_path))
    workbook_dir = tmp_path / "fleet_workbooks"
    workbook_dir.mkdir()
    shared_strings = [
        "<t>Operator</t>",
        "<t>Model</t>",
        "<t>Fleet</t>",
        "<r><t>Aéro_x000D_</t></r><r><t>&amp; Co</t></r>",
    ]
    header_row = '<row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="AB1" t="s"><v>2</v></c></row>'
    row_template = '<row><c t="s"><v>3</v></c><c s="1"/><c t="inlineStr"><is><t>{}</t></is></c><c r="AB3"><v>12</v></c></row>'
    write_workbook(
        workbook_dir / "a.xlsx",
        shared_strings,
        header_row + '<row><c r="A2"/></row>' + row_template.format("B738"),
    )
    write_workbook(
        workbook_dir / "c.xlsx",
        shared_strings,
        header_row + "".join(map(row_template.format, ["B738", "#N/A", "A320"])),
    )
    # Synthetic data: a file that is not a valid workbook.
    (workbook_dir / "b.xlsx").write_bytes(b"not a zip archive")

    assert to_sorted_tuples(
        sheets.fleet_workbook_ingest(spark, str(tmp_path), out_dir)
    ) == [
        (1, 1, "Aéro & Co", None, "B738", None, 12.0, None),
        (3, 3, "Aéro & Co", None, "A320", None, 12.0, None),
    ]
    [(sheet_id, path)] = read_export(out_dir, "sheets_unrecognised")[1]
    assert sheet_id == "2" and path.endswith("b.xlsx")
    assert [
        row[0]
        for row in read_export(out_dir, "workbooks_damaged")[1]
        if "zip" in row[2]
    ] == ["2"]


def test_corrupt_workbook_keeps_valid_rows_and_is_reported(spark, tmp_path, out_dir):
    # Synthetic data: one workbook references a missing shared string, and the other has truncated XML.
    workbook_dir = tmp_path / "fleet_workbooks"
    shared_strings = [f"<t>{text}</t>" for text in ("Operator", "Model", "Air", "Sky")]
    make_row = '<row><c t="s"><v>{}</v></c><c r="B9" t="s"><v>{}</v></c></row>'.format
    workbook_dir.mkdir()
    write_workbook(
        workbook_dir / "a.xlsx",
        shared_strings,
        make_row(0, 1) + make_row(2, 1) + make_row(2, 99) + make_row(2, 3),
    )
    write_workbook(
        workbook_dir / "b.xlsx",
        shared_strings,
        make_row(0, 1) + make_row(3, 1) + "<row><c",
    )
    fleet_df = sheets.fleet_workbook_ingest(spark, str(tmp_path), out_dir)
    assert to_sorted_tuples(fleet_df.select("sheet_id", "record_no")) == [
        (1, 1),
        (1, 3),
        (2, 1),
    ]
    lookup_error, parse_error = (
        reason for _, _, reason in sorted(read_export(out_dir, "workbooks_damaged")[1])
    )
    assert "B9" in lookup_error and "99" in lookup_error and "ParseError" in parse_error
