"""Parse the first worksheet of each Excel workbook (.xlsx) in parallel."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_WORKSHEET_TYPE = pa.struct(
    {"rows": pa.list_(pa.list_(pa.string())), "damage": pa.string()}
)
# OOXML escape sequence for characters that XML cannot store literally, such as a carriage return.
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
# A cell reference, such as AB12, starts with at most three column letters.
_COLUMN_LETTERS = re.compile("[A-Z]{0,3}")
# Exceptions raised when reading a corrupt, truncated or encrypted workbook.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
)


def parse_first_worksheet(content: Column | str) -> Column:
    """Parse workbook bytes into a struct of the first worksheet's non-empty ``rows`` (string arrays) and ``damage``.

    ``damage`` is the first error message, or null if there is none. An invalid cell is left empty without affecting
    other cells, and a truncated file returns the rows parsed before the error.
    """

    @F.arrow_udf("struct<rows: array<array<string>>, damage: string>")
    def parse_batch(workbooks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(
                    [_read_first_worksheet(workbook.as_py() or b"")], _WORKSHEET_TYPE
                )
                for workbook in workbooks
            ]
        )

    return parse_batch(content)


def _read_first_worksheet(content: bytes) -> tuple[list[list[str | None]], str | None]:
    rows, errors = [], []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            relationships = _iter_elements(
                archive, "xl/_rels/workbook.xml.rels", "Relationship"
            )
            part_paths = {
                rel.get("Id"): posixpath.join("/xl", rel.attrib["Target"])[1:]
                for rel in relationships
            }
            sheet_rel_ids = [
                _get_relationship_id(sheet)
                for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
            ]
            shared_strings = []
            if "xl/sharedStrings.xml" in archive.namelist():
                shared_strings = [
                    _parse_rich_text(item)
                    for item in _iter_elements(archive, "xl/sharedStrings.xml", "si")
                ]
            for row in _iter_elements(archive, part_paths[sheet_rel_ids[0]], "row"):
                if cells := _cells(row, shared_strings, errors):
                    rows.append(cells)
    except _CORRUPT_WORKBOOK_ERRORS as error:
        errors.append(f"{type(error).__name__}: {error}")
    return rows, next(iter(errors), None)


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}" + tag):
                yield element
                element.clear()


def _get_relationship_id(sheet: ElementTree.Element) -> str | None:
    return next((value for name, value in sheet.items() if name.endswith("}id")), None)


def _parse_rich_text(item: ElementTree.Element) -> str:
    text = "".join(
        run.text or "" for run in item.findall("{*}t") or item.findall("{*}r/{*}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _cells(
    row: ElementTree.Element, shared_strings: list[str], errors: list[str]
) -> list[str | None]:
    """Return the row's values in column order. XLSX omits empty cells, so positions come from cell references."""
    values, col_idx = {}, 0
    for cell in row.iterfind("{*}c"):
        letters = _COLUMN_LETTERS.match(cell.get("r", ""))[0]
        col_idx = (
            reduce(lambda acc, letter: 26 * acc + ord(letter) - ord("@"), letters, 0)
            or col_idx + 1
        )
        if (inline_string := cell.find("{*}is")) is not None:
            values[col_idx] = _parse_rich_text(inline_string)
        elif (value := cell.findtext("{*}v")) and cell.get("t") != "s":
            values[col_idx] = value
        elif value and value.strip().isdecimal() and int(value) < len(shared_strings):
            values[col_idx] = shared_strings[int(value)]
        elif value:
            errors.append(
                f"Cell {cell.get('r', 'without a name')} refers to the missing shared text {value}"
            )
    return [values.get(col_idx + 1) for col_idx in range(max(values, default=0))]
