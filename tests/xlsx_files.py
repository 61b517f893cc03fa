"""Test helpers that build and read XLSX files independently of the library under test."""

import io
import re
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape
from zipfile import BadZipFile, ZipFile

from pandas._libs.parsers import STR_NA_VALUES

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style 1 is a built-in date, 2 a custom date, and 3 a number whose unit contains date format codes.
STYLES_XML = (
    f'<styleSheet {MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; mg/dl&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)
DATE_FORMAT_IDS = ("14", "22", "164")


def _links(*relationships: tuple[str, str]) -> str:
    entries = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{package_ns}">{entries}</Relationships>'


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", from_1904: bool = False
) -> bytes:
    """Build a workbook whose first sheet holds ``rows_xml`` and is stored after the second."""
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets><sheet name="A" r:id="r1"/>'
        '<sheet name="B" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData>"
        "</worksheet>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_text_row(*values: str | None) -> str:
    cells = (
        (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )
        for value in values
    )
    return f"<row>{''.join(cells)}</row>"


def workbook(*rows: list) -> bytes:
    """Build a workbook of text cells, with the headers in the first row."""
    return build_workbook("".join(build_text_row(*row) for row in rows))


def read_grid(content: bytes | None) -> dict[tuple[int, int], str] | None:
    """Read the first sheet's non-null cells by (row, column), assuming standard part names."""
    try:
        archive = ZipFile(io.BytesIO(content or b""))
    except BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        matches = element.getElementsByTagName(tag)
        return "".join(node.data for match in matches for node in match.childNodes)

    first_sheet_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    sheet_part = next(
        x.getAttribute("Target")
        for x in relationships
        if x.getAttribute("Id") == first_sheet_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        xf.getAttribute("numFmtId") for xf in find_elements("styles.xml", "xf")[1:]
    ] or ["0"]
    from_1904 = b'date1904="1"' in archive.read("xl/workbook.xml")

    grid = {}
    for cell in find_elements(sheet_part, "c"):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        if cell_type in ("s", "b"):
            value = (
                shared_strings[int(value)] if cell_type == "s" else str(value == "1")
            )
        elif cell_type in ("inlineStr", "e"):
            value = get_text(cell, "t")
        elif (
            cell_type == ""
            and value
            and format_ids[int(cell.getAttribute("s") or 0)] in DATE_FORMAT_IDS
        ):
            epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
            value = str(epoch + timedelta(seconds=round(float(value) * 86400)))
        elif cell_type == "" and value:
            value = str(float(value)).removesuffix(".0")
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        if value not in STR_NA_VALUES:
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(letters[::-1])
            )
            grid[int(row), column] = value
    return grid


def get_grid_headers(grid: dict) -> dict[int, str]:
    """Return the header name of every column in the used range, keyed by 1-based position."""
    width = max((column for _, column in grid), default=0)
    raw_headers = [grid.get((1, column)) for column in range(1, width + 1)]
    names = {}
    for index, header in enumerate(raw_headers):
        duplicate_count = raw_headers[:index].count(header)
        suffix = f".{duplicate_count}" if duplicate_count else ""
        names[index + 1] = f"Unnamed: {index}" if header is None else header + suffix
    return names


def get_grid_rows(
    grid: dict, header_aliases: dict[str, list[str]]
) -> tuple[list[str], list[dict]]:
    """Return the matched ``header_aliases`` columns and the data rows (None for missing columns)."""
    header_positions = {
        name: column for column, name in reversed(get_grid_headers(grid).items())
    }
    column_positions = {
        column: next(
            (
                header_positions[header]
                for header in aliases
                if header in header_positions
            ),
            None,
        )
        for column, aliases in header_aliases.items()
    }
    last_row = max((row for row, _ in grid), default=1)
    rows = [
        {c: grid.get((row, pos)) for c, pos in column_positions.items()}
        for row in range(2, last_row + 1)
    ]
    return [column for column, pos in column_positions.items() if pos], rows
