"""Parse a single XLSX file (ECMA-376) into text cells. Runs on executors."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

# Worksheet size limits.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Cell values that are treated as null.
NULL_TEXTS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ]
    + ["<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
)

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

# Chunk size for incremental XML parsing.
_XML_BYTES = 64 << 10


def read_pages(content: bytes, page_rows: int, held_rows: int) -> Iterator[dict]:
    """Yield the first sheet, from row 2 to the last non-empty row, as pages of consecutive ``rows``.

    Each row is a list of strings or ``None`` values; a blank row is an empty list. Every page has
    a ``first_row``. Once more than ``held_rows`` rows are buffered, pages are yielded while parsing
    continues. Only pages yielded after parsing ends, which always include the first page, also
    have the ``headers`` and the number of ``data_rows``.

    Apart from the buffered rows, only the file content and its shared strings stay in memory.
    """
    row_buffer, last_row = {}, 1
    second_page_start = next_page_start = 2 + page_rows

    def pop_page(first_row: int) -> dict:
        row_numbers = range(first_row, min(first_row + page_rows, last_row + 1))
        return {
            "first_row": first_row,
            "rows": [row_buffer.pop(row_no, []) for row_no in row_numbers],
        }

    for row_no, cells in _iter_non_empty_rows(content):
        if row_no > MAX_ROWS:
            raise ValueError(f"row {row_no} lies outside a worksheet")
        if second_page_start <= row_no < next_page_start:
            raise ValueError(f"row {row_no} comes long after the rows below it")
        row_buffer[row_no], last_row = cells, max(last_row, row_no)
        while len(row_buffer) > held_rows and next_page_start + page_rows <= last_row:
            yield pop_page(next_page_start)
            next_page_start += page_rows
    metadata = {"headers": row_buffer.pop(1, []), "data_rows": last_row - 1}
    for first_row in (2, *range(next_page_start, last_row + 1, page_rows)):
        yield metadata | pop_page(first_row)


def _iter_non_empty_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        sheet = workbook.find("{*}sheets/{*}sheet")
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        formatter, row_no = _CellFormatter(archive, workbook, parts), 0
        for row in _iter_child_elements(
            archive, parts[rel_id], f"*/{formatter.ns}sheetData", f"{formatter.ns}row"
        ):
            row_no = int(row.get("r", row_no + 1))
            if cells := formatter.row(row, NULL_TEXTS if row_no > 1 else ("",)):
                yield row_no, cells


def _iter_child_elements(
    archive: ZipFile, part: str, parent_path: str, tag: str
) -> Iterator[Element]:
    """Stream the ``tag`` children of ``parent_path``, discarding yielded ones to bound memory."""
    builder = TreeBuilder()
    # Wrap the document in a synthetic root to access the partial tree during parsing.
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_XML_BYTES):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                yield from (child for child in parent[:-1] if child.tag == tag)
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/{tag}")


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.get("Target"))
        ).lstrip("/")
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that use a date or time number format."""
    is_date_format = {str(format_id): True for format_id in DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode")
        )
        is_date_format[custom_format.get("numFmtId")] = re.search(
            "(?i)[dmyhs]", without_literals
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"cell {address} lies outside a worksheet")
    return number


class _CellFormatter:
    """Formats cells as text using a workbook's shared strings, styles and date system."""

    def __init__(self, archive: ZipFile, workbook: Element, parts: dict[str, str]):
        self.ns = workbook.tag.removesuffix("workbook")
        strings_part = parts.get("sharedStrings")
        styles_part = parts.get("styles")
        string_items = (
            _iter_child_elements(archive, strings_part, "*", f"{self.ns}si")
            if strings_part
            else ()
        )
        self.strings = [self._text(item) for item in string_items]
        self.date_styles = (
            _find_date_styles(fromstring(archive.read(styles_part)))
            if styles_part
            else set()
        )
        properties = workbook.find("{*}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def row(self, row: Element, null_values) -> list[str | None]:
        text_by_column, col_no = {}, 0
        for cell in row:
            col_no = (
                _parse_column_number(address)
                if (address := cell.get("r"))
                else col_no + 1
            )
            if (text := self._cell(cell)) not in null_values:
                text_by_column[col_no] = text
        return [
            text_by_column.get(col_no)
            for col_no in range(1, max(text_by_column, default=0) + 1)
        ]

    def _cell(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self.ns + "is")))
        value = cell.findtext(self.ns + "v")
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self.date_styles
            return self._date(float(value)) if is_date else _format_number(value)
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return datetime.fromisoformat(value.rstrip("Z")).isoformat(" ", "seconds")
        return _unescape_text(value)

    def _text(self, item: Element) -> str:
        """Return a string item's plain text or its concatenated rich-text runs."""
        elements = [item, *item.findall(self.ns + "r")]
        return _unescape_text(
            "".join([element.findtext(self.ns + "t", "") for element in elements])
        )

    def _date(self, days: float) -> str:
        # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self.from_1904
            else datetime(1899, 12, 30 + (days < 60))
        )
        try:
            return (epoch + timedelta(seconds=(days * 86400 + 0.5) // 1)).isoformat(" ")
        except OverflowError:
            return ""


def _format_number(value: str) -> str:
    if value.lstrip("-").isdigit():
        return str(int(value))
    number = float(value)
    return (
        str(int(number)) if number.is_integer() else format(Decimal(repr(number)), "f")
    )


def _unescape_text(text: str) -> str:
    """Decode escapes such as ``_x001F_``, which represent characters that are invalid in XML."""
    if "_x" not in text:
        return text
    return re.sub(
        "_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text
    )
