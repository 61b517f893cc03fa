"""Serialize rows of text to a single XLSX file (ECMA-376). Runs on executors."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Sequence
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, ZipFile

# Maximum cell length that spreadsheet applications display.
MAX_CELL_CHARS = 32_767

_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_SHEETS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_MEDIA = "application/vnd.openxmlformats"

# Static package parts of a single-sheet workbook.
_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE}/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml"'
        f' ContentType="{_MEDIA}-officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml"'
        f' ContentType="{_MEDIA}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1"'
        f' Type="{_LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SHEETS}" xmlns:r="{_LINKS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1"'
        f' Type="{_LINKS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}

# Characters that need escaping in XML, and underscores that would be read as an _xHHHH_ escape.
_SPECIAL = re.compile(r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def write_sheet(
    stream: BinaryIO, headers: Sequence[str], rows: Iterable[Sequence[str | None]]
) -> dict[str, int]:
    """Stream a workbook of text cells, writing nulls and empty strings as blank cells.

    Returns the counts of ``data_rows``, ``filled_cells`` and ``overlong_cells``, and the total
    ``text_length`` of the data cells. Overlong cells are not truncated.
    """
    column_letters = [_column_letters(col_no) for col_no in range(1, len(headers) + 1)]
    stats = dict.fromkeys(
        ["data_rows", "filled_cells", "text_length", "overlong_cells"], 0
    )
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name, content in _PARTS.items():
            archive.writestr(name, _DECLARATION + content)
        sheet_part = archive.open("xl/worksheets/sheet1.xml", "w")
        with io.TextIOWrapper(sheet_part, "utf-8", newline="") as sheet:
            sheet.write(f'{_DECLARATION}<worksheet xmlns="{_SHEETS}"><sheetData>')
            sheet.write(_row(1, column_letters, headers))
            for row_no, row in enumerate(rows, 2):
                sheet.write(_row(row_no, column_letters, row))
                lengths = [len(text) for text in row if text]
                stats["data_rows"] += 1
                stats["filled_cells"] += len(lengths)
                stats["text_length"] += sum(lengths)
                stats["overlong_cells"] += sum(
                    length > MAX_CELL_CHARS for length in lengths
                )
            sheet.write("</sheetData></worksheet>")
    return stats


def _row(
    number: int, column_letters: Sequence[str], values: Sequence[str | None]
) -> str:
    cells = [
        f'<c r="{letter}{number}" t="inlineStr">'
        f'<is><t xml:space="preserve">{_SPECIAL.sub(_escape, text)}</t></is></c>'
        for letter, text in zip(column_letters, values)
        if text
    ]
    return f'<row r="{number}">{"".join(cells)}</row>'


def _escape(match: re.Match) -> str:
    return _ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_"


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)
