"""Extract HTML tables from fetched pages as text grids, laid out as a browser would render them."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The HTML standard clamps colspan and rowspan to these maximums.
_WIDEST_SPAN, _TALLEST_SPAN = 1000, 65534


def extract_html_tables(pages: DataFrame) -> DataFrame:
    """Return one row per table in each page's ``html``, with its first row as ``headings`` and the rest as ``cells``.

    ``page_id`` is preserved, and ``table_id`` numbers each page's tables from 1 in document order. A cell's value is
    repeated in every row and column it spans. Nested tables are extracted separately and excluded from the parent
    cell's text. If a table is truncated, its unclosed last row is dropped because it may be incomplete.
    """

    @F.arrow_udf("array<array<array<string>>>")
    def parse_tables(html_docs: pa.Array) -> pa.Array:
        tables_per_page = [_TableParser.read(html.as_py() or "") for html in html_docs]
        return pa.array(tables_per_page, pa.list_(pa.list_(pa.list_(pa.string()))))

    return pages.select(
        "page_id", F.posexplode(parse_tables("html")).alias("index", "rows")
    ).select(
        (F.col("index") + 1).cast("long").alias("table_id"),
        "page_id",
        F.get("rows", 0).alias("headings"),
        F.slice("rows", 2, F.array_size("rows")).alias("cells"),
    )


@dataclass
class _Cell:
    width: int
    height: int
    pieces: list[str] = field(default_factory=list)


@dataclass
class _Table:
    """A table's rows, organized into row groups such as ``thead`` and ``tbody``. Cells cannot span groups."""

    groups: list[list[list[_Cell]]] = field(default_factory=lambda: [[]])
    row: list[_Cell] | None = None
    cell: _Cell | None = None

    def grid(self) -> Iterator[list[str | None]]:
        for rows in self.groups:
            slots = {}
            for row_idx, row in enumerate(rows):
                slots, col_idx = {
                    i: (text, end_row)
                    for i, (text, end_row) in slots.items()
                    if end_row > row_idx
                }, 0
                for cell in row:
                    while col_idx in slots:
                        col_idx += 1
                    text = " ".join("".join(cell.pieces).split())
                    slots |= dict.fromkeys(
                        range(col_idx, col_idx + cell.width),
                        (text, row_idx + cell.height),
                    )
                yield [
                    slots[i][0] if i in slots else None
                    for i in range(max(slots, default=-1) + 1)
                ]


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._tables, self._open = [], []

    @classmethod
    def read(cls, html: str) -> list[list[list[str | None]]]:
        parser = cls()
        parser.feed(html)
        for table in parser._open:
            if table.row is not None:
                table.groups[-1].pop()
        return [list(table.grid()) for table in parser._tables]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            self._open.append(_Table())
            self._tables.append(self._open[-1])
        elif tag in ("br", "p", "div", "li"):
            self.handle_data(" ")
        elif self._open:
            table = self._open[-1]
            self.handle_endtag(tag)
            if tag in ("tr", "td", "th") and table.row is None:
                table.row = []
                table.groups[-1].append(table.row)
            if tag in ("td", "th"):
                colspan = _parse_span(attrs, "colspan", _WIDEST_SPAN)
                rowspan = _parse_span(attrs, "rowspan", _TALLEST_SPAN)
                table.cell = _Cell(colspan or 1, rowspan or _TALLEST_SPAN)
                table.row.append(table.cell)

    def handle_endtag(self, tag: str) -> None:
        if not self._open:
            return
        table = self._open[-1]
        if tag == "table":
            self._open.pop()
        elif tag in ("td", "th"):
            table.cell = None
        elif tag in ("tr", "thead", "tbody", "tfoot"):
            table.row = table.cell = None
            if tag != "tr":
                table.groups.append([])

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1].cell and not self.cdata_elem:
            self._open[-1].cell.pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment, as browsers do; the base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)


def _parse_span(attrs: list[tuple[str, str | None]], name: str, max_span: int) -> int:
    match = re.match(r"\s*([0-9]+)", dict(attrs).get(name) or "")
    return int(min(float(match[1]), max_span)) if match else 1
